"""Find benchmark passages in documents by latent semantic retrieval, then check them word by word.

The benchmark's passages become TF-IDF vectors, with word frequencies counted
over the whole corpus. A randomised singular value decomposition, computed by
Spark over the passages, gives a latent space. Windows of every document are
projected into it and compared with all passages by cosine. Candidates are then
checked: the longest common subsequence of words must cover most of the passage.
A looser match, as of a paraphrase, counts only if the passage's closing words,
its answer, are there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.tokens import Words, words_of

DIMENSIONS = 256
OVERSAMPLE = 16
WINDOW, STRIDE = 32, 16
MIN_COSINE = 0.3
# Share of a passage's own weight that a window must cover, for a passage no longer than the window.
MIN_COVERED = 0.3
COPIED, PARAPHRASED = 0.8, 0.6
ANSWER_WORDS = 5
# Passages searched for in one pass over the documents; more take further passes.
ITEMS_PER_PASS = 20_000
# Passages that one task multiplies; every task sends the driver a matrix of fixed size.
ITEMS_PER_TASK = 1000
# Rows of that matrix in one piece, about 1 MB.
PIECE_WORDS = 512

LEAKS = "array<struct<item_id:long,cosine:double,shared:double,has_answer:boolean>>"


@dataclass
class PassageIndex:
    """The latent space and the passages in it."""

    vocabulary: np.ndarray  # sorted word hashes
    weight: np.ndarray  # inverse document frequency of each
    latent: np.ndarray  # (words, dimensions)
    item_ids: list[int]
    words: list[np.ndarray]  # hashed words of each passage
    vectors: np.ndarray  # their latent vectors, as columns
    pull: np.ndarray  # product of each word's and each passage's latent vector
    energy: np.ndarray  # squared weight of each word, 0 for words outside the vocabulary (last)
    least_energy: float  # what a window needs to hold half of some passage


def _hashed(column: pa.Array) -> list[np.ndarray]:
    """The hashed words of each text."""
    return [x for w in words_of(column) for x in np.split(w.hash, np.cumsum(w.counts())[:-1])]


def _places(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Position of each word in the vocabulary, -1 if absent."""
    if not len(vocabulary):
        return np.full(len(words), -1)
    # Most words share their first 16 bits with no vocabulary word.
    near = np.zeros(1 << 16, bool)
    near[vocabulary >> np.uint64(48)] = True
    out = np.full(len(words), -1)
    maybe = np.flatnonzero(near[words >> np.uint64(48)])
    at = np.minimum(np.searchsorted(vocabulary, words[maybe]), len(vocabulary) - 1)
    out[maybe] = np.where(vocabulary[at] == words[maybe], at, -1)
    return out


def _vocabulary(text: DataFrame) -> np.ndarray:
    """The distinct word hashes of all passages, sorted."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0)):
                yield pa.record_batch([pa.array(np.unique(words.hash).view(np.int64))], names=["word"])

    found = text.mapInArrow(distinct, "word long").distinct().toArrow().column("word").to_numpy()
    return np.sort(found.astype(np.int64).view(np.uint64))


def _document_frequencies(text: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each vocabulary word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            for words in words_of(batch.column(0)):
                place = _places(vocabulary, words.hash)
                held = place >= 0
                seen = np.unique(words.doc[held] * len(vocabulary) + place[held])
                found[:-1] += np.bincount(seen % max(len(vocabulary), 1), minlength=len(vocabulary))
                rows += words.n_docs
        found[-1] = rows
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array(some), pa.array(found[some])], names=["word", "n"])

    totals = np.zeros(len(vocabulary) + 1, np.int64)
    for r in text.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        totals[r["word"]] = r["n"]
    return int(totals[-1]), totals[:-1]


def _tf_idf(words: np.ndarray, vocabulary: np.ndarray, weight: np.ndarray) -> np.ndarray:
    place = _places(vocabulary, words)
    return np.bincount(place[place >= 0], minlength=len(vocabulary)) * weight


def _randomised_svd(passages: DataFrame, tasks: int, vocabulary: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix A.

    Each step multiplies A'A by a thin matrix: tasks sum their passages' part, and
    only those sums, of a size that does not depend on the number of passages, travel.
    """

    def product(thin: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(thin.shape)
            for batch in batches:
                for words in _hashed(batch.column(0)):
                    row = _tf_idf(words, vocabulary, weight)
                    used = np.flatnonzero(row)
                    total[used] += np.outer(row[used], row[used] @ thin[used])
            for at in range(0, len(total), PIECE_WORDS):
                yield pa.record_batch([pa.array([at]), pa.array([total[at : at + PIECE_WORDS].tobytes()], pa.binary())], names=["first", "rows"])

        total = np.zeros(thin.shape)
        for r in passages.coalesce(tasks).mapInArrow(part, "first long, rows binary").toLocalIterator():
            piece = np.frombuffer(r["rows"]).reshape(-1, thin.shape[1])
            total[r["first"] : r["first"] + len(piece)] += piece
        return total

    k = min(DIMENSIONS + OVERSAMPLE, len(vocabulary))
    basis = np.random.default_rng(17).normal(size=(len(vocabulary), k))
    for _ in range(2):
        # One name for both matrices: the driver lets go of each as soon as the next is there.
        basis = product(basis)
        basis = np.linalg.qr(basis)[0]
    small = basis.T @ product(basis)
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    return (basis @ vectors[:, np.argsort(-values)[:DIMENSIONS]]).astype(np.float32)


def build_index(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> list[PassageIndex]:
    """Index the benchmark's passages against the corpus they are searched in.

    Null, empty and blank passages are left out. All passages share one latent space. One
    index holds at most about ``ITEMS_PER_PASS`` of them; a larger benchmark gives several.
    """
    passages = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where(F.col("text").isNotNull())
    vocabulary = _vocabulary(passages.select("text"))
    if not len(vocabulary):
        return []
    n, found = _document_frequencies(docs.select(text_col), vocabulary)
    # Half a document keeps weights above zero for words that all documents hold.
    weight = np.log((n + 1) / (found + 0.5))
    n_passages = passages.count()
    latent = _randomised_svd(passages.select("text"), n_passages // ITEMS_PER_TASK + 1, vocabulary, weight)
    energy = np.append(weight**2, 0.0)
    out, parts = [], n_passages // ITEMS_PER_PASS + 1
    for part in range(parts):
        own = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = [(r["item_id"], r["text"]) for r in own.orderBy("item_id", "text").collect()]
        hashed = _hashed(pa.array([t for _, t in items], pa.string()))
        kept = [i for i, w in enumerate(hashed) if len(w)]
        if kept:
            words = [hashed[i] for i in kept]
            vectors = np.stack([_tf_idf(w, vocabulary, weight) @ latent for w in words], axis=1).astype(np.float32)
            least = 0.5 * min(energy[_places(vocabulary, w)].sum() * min(1, WINDOW / len(w)) for w in words)
            out.append(PassageIndex(vocabulary, weight, latent, [items[i][0] for i in kept], words, vectors, latent @ vectors, energy, least))
    return out


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        met = row & places.get(word, 0)
        row = ((row + met) | (row - met)) & full
    return len(a) - row.bit_count()


def _leaks(index: PassageIndex, words: Words) -> list[list[dict]]:
    """The passages found in each text of a slice."""
    rows: list[list[dict]] = [[] for _ in range(words.n_docs)]
    if not len(words.hash):
        return rows
    place = _places(index.vocabulary, words.hash)
    ends = np.cumsum(words.counts())
    first, last = (ends - words.counts())[words.doc], ends[words.doc]
    energy = np.concatenate([[0.0], np.cumsum(index.energy[place])])
    start = np.flatnonzero((np.arange(len(first)) - first) % STRIDE == 0)
    stop = np.minimum(start + WINDOW, last[start])
    rich = energy[stop] - energy[start] >= index.least_energy
    start, stop = start[rich], stop[rich]
    lengths = np.linalg.norm(index.vectors, axis=0)
    needed = MIN_COVERED * np.minimum(1, WINDOW / np.array([len(w) for w in index.words])) * lengths**2
    # Every window that may hold a passage, by text and passage.
    likely: dict[tuple[int, int], list[tuple[float, int, float]]] = {}
    for at in range(0, len(start), 512):
        some = start[at : at + 512]
        cells = some[:, None] + np.arange(WINDOW)
        inside = np.where(cells < stop[at : at + 512, None], place[np.minimum(cells, len(place) - 1)], -1)
        weights = np.append(index.weight, 0).astype(np.float32)[inside]
        products = np.matmul(weights[:, None, :], index.pull[inside])[:, 0]
        for row, item in np.argwhere(products >= needed).tolist():
            vector = weights[row] @ index.latent[inside[row]]
            cosine = float(products[row, item] / max(np.linalg.norm(vector) * lengths[item], 1e-12))
            if cosine >= MIN_COSINE:
                likely.setdefault((int(words.doc[some[row]]), item), []).append((float(products[row, item]), int(some[row]), cosine))
    for (doc, item), windows in sorted(likely.items()):
        passage, found = index.words[item], None
        for _, at, cosine in sorted(windows, reverse=True):
            region = words.hash[max(first[at], at - len(passage)) : min(last[at], at + WINDOW + len(passage))]
            shared = common_words(passage, region) / len(passage)
            if shared < PARAPHRASED or (found and shared <= found["shared"]):
                continue
            has_answer = _holds(region, passage[-ANSWER_WORDS:])
            if shared >= COPIED or has_answer:
                found = {"item_id": index.item_ids[item], "cosine": cosine, "shared": shared, "has_answer": has_answer}
            if shared == 1:
                break
        if found:
            rows[doc].append(found)
    return rows


def _holds(region: np.ndarray, answer: np.ndarray) -> bool:
    """Whether the words of ``answer`` stand together in the region."""
    starts = np.flatnonzero(region[: max(len(region) - len(answer) + 1, 0)] == answer[0])
    return any((region[i : i + len(answer)] == answer).all() for i in starts)


def leaked_passages(text: Column, indexes: list[PassageIndex]) -> Column:
    """The benchmark passages that a text holds: id, cosine, share of common words, and whether the answer is there.

    Null and empty texts, and an empty benchmark, give an empty array.
    """
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("shared", pa.float64()), ("has_answer", pa.bool_())]))

    def search(index: PassageIndex):
        def find(column: pa.Array) -> pa.Array:
            return pa.array([row for words in words_of(column) for row in _leaks(index, words)], kind)

        return F.arrow_udf(find, LEAKS)(text)

    return F.concat(F.array().cast(LEAKS), *[search(index) for index in indexes])
