"""Score texts with a language model that mixes bit predictors, as a compressor does.

A text is its lower-cased words, each spelled in bytes and closed by a space, then
an end mark. Every bit is predicted from four contexts: the previous word with all
bytes of this one so far, the bytes so far alone, the last three, and the last two. A
context's counts give a probability. Weights chosen by how much the two longest
contexts have seen mix the four in the logistic domain, and a table of past outcomes
refines the mix. Weights and table are learned online from every training word of each
block of text, the word's own count taken off, and averaged over the blocks. A text's
probability is the product over its bits, so it covers all that a decoder would need.

The middle contexts also know the document's kind: its most frequent short word,
hashed to a few values, which tells languages and styles apart. Naming the kind is
paid for in the score.

Counts of all contexts stand in one table, by the context's full hash and the byte that
followed. Each block of text is joined once with the contexts that occur in it. Within a
block, a word after the same word has one price, so each such pair is priced once, and
learned from once with its number of occurrences as weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.storage import stored
from cargoline.llm.tokens import Words, mix, salts, words_of

KINDS = 16
SHORT_WORD = 3
# Words of text that share one vocabulary; a longer document stands alone.
BLOCK_WORDS = 150_000
CONTEXTS = 4
# Word pairs whose bits are handled at once.
SLICE_WORDS = 16_384
# Rows in one batch of counts.
SENT_ROWS = 1 << 18
# Weight sets: steps of what the longest context has seen, times those of the next.
PAIR_GATES, WORD_GATES = 6, 12
GATES = PAIR_GATES * WORD_GATES
REFINED_STEPS = 96
# Distinct word pairs between two updates of the mixer.
LESSON_PAIRS = 64
LEARNING_RATE = 0.05
# How far one outcome moves its cell of the refinement table.
REFINING_RATE = 0.02

_BLOCK = (
    "block long, ids array<long>, places binary, ends binary, trained binary, hashes binary, spelled binary, word_ends binary, seen binary, "
    "pair_words binary, pair_before binary, pair_kinds binary, pair_seen binary"
)
_TYPES = {
    "places": np.int32, "ends": np.int64, "trained": np.uint8, "hashes": np.uint64, "spelled": np.uint8, "word_ends": np.int64, "seen": np.int64,
    "pair_words": np.int32, "pair_before": np.uint64, "pair_kinds": np.uint8, "pair_seen": np.int64,
}
# A block with all that the corpus knows about it: how often its words and its contexts occur in training texts.
_INFORMED = (
    "ids array<long>, places binary, ends binary, trained binary, spelled binary, word_ends binary, "
    "pair_words binary, pair_before binary, pair_kinds binary, pair_seen binary, known binary, keys binary, counts binary"
)
_TYPES_INFORMED = _TYPES | {"known": np.int64, "keys": np.int64, "counts": np.int64}
_END = np.uint64(1)


def _document_kinds(words: Words) -> np.ndarray:
    """The hashed most frequent word of at most SHORT_WORD bytes of each text; 0 without one."""
    short = np.flatnonzero(words.end - words.start <= SHORT_WORD)
    out = np.zeros(words.n_docs, np.int64)
    keys = np.sort((words.doc[short].astype(np.uint64) << np.uint64(52)) | (words.hash[short] >> np.uint64(12)))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    times = np.diff(np.append(first, len(keys)))
    doc = (keys[first] >> np.uint64(52)).astype(np.int64)
    best = np.lexsort((keys[first], times, doc))
    # The last entry of each document has the highest count.
    last = best[np.flatnonzero(np.diff(doc[best], append=-1))]
    out[doc[last]] = (keys[first[last]] % np.uint64(KINDS)).astype(np.int64)
    return out


def _block(number: int, parts: list[tuple]) -> pa.RecordBatch:
    """Pack documents into one row: their words as places among the distinct pairs of a word and the one before it."""
    ids = np.concatenate([p[0] for p in parts])
    trained, sizes, hashes, kinds, starts, lengths, texts = (np.concatenate(x) for x in list(zip(*parts))[1:])
    learned = np.repeat(trained, sizes)
    before = np.roll(hashes, 1)
    before[np.cumsum(sizes) - sizes] = 0
    _, first, words = np.unique(hashes, return_index=True, return_inverse=True)
    # A word of two kinds of documents has two prices.
    _, pair, places = np.unique(mix(hashes ^ mix(before ^ salts(KINDS, seed=44)[kinds])), return_index=True, return_inverse=True)
    count = lambda x, n: np.bincount(x, learned, minlength=n).astype(np.int64)
    begin, size = starts[first], lengths[first].astype(np.int64)
    ends = np.cumsum(size)
    spelled = texts[np.repeat(begin - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
    columns = {
        "places": places, "ends": np.cumsum(sizes), "trained": trained, "hashes": hashes[first], "spelled": spelled, "word_ends": ends, "seen": count(words, len(first)),
        "pair_words": words[pair], "pair_before": before[pair], "pair_kinds": kinds[pair], "pair_seen": count(places, len(pair)),
    }
    packed = [pa.array([columns[name].astype(kind).tobytes()], pa.binary()) for name, kind in _TYPES.items()]
    return pa.record_batch([pa.array([number]), pa.array([ids.tolist()], pa.list_(pa.int64())), *packed], names=["block", "ids", *_TYPES])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn (id, text, trained) batches into blocks of documents."""
    parts, held, size, number = [], 0, 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        at, rows, learned = 0, np.array(batch.column(0).to_pylist(), object), batch.column(2).to_numpy(zero_copy_only=False)
        for w in words_of(batch.column(1)):
            own = slice(at, at + w.n_docs)
            kinds = _document_kinds(w)
            texts = np.append(w.data, np.uint8(0))
            # The end mark follows each document's words as one more word.
            order = np.argsort(np.concatenate([w.doc, np.arange(w.n_docs)]), kind="stable")
            add = lambda a, b: np.concatenate([a, np.full(w.n_docs, b, a.dtype)])[order]
            starts, lengths = add(w.start, len(w.data)), add(w.end - w.start, 1)
            doc = np.concatenate([w.doc, np.arange(w.n_docs)])[order]
            parts.append((rows[own], learned[own], w.counts() + 1, add(w.hash, _END), kinds[doc].astype(np.uint8), starts + held, lengths.astype(np.int32), texts))
            held, size, at = held + len(texts), size + len(doc), at + w.n_docs
            if size >= BLOCK_WORDS:
                yield _block(number, parts)
                parts, held, size, number = [], 0, 0, number + 1
    if parts:
        yield _block(number, parts)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The blocks of a batch, one at a time; their arrays stay where Arrow holds them."""
    for i in range(len(batch)):
        cells = {name: batch.column(name)[i] for name in batch.schema.names}
        yield {k: v.as_buffer() if pa.types.is_binary(v.type) else v.as_py() for k, v in cells.items()}


def _unpack(row: dict) -> dict[str, np.ndarray]:
    return {k: np.frombuffer(row[k], t) for k, t in _TYPES_INFORMED.items() if k in row}


def _keys(b: dict[str, np.ndarray], pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For every byte of some pairs' words: the pair's position, the byte, and each context's hash with the byte as its last.

    Every word but the end mark is closed by a space.
    """
    spelled, ends = _spelling(b, b["pair_words"][pairs])
    sizes = np.diff(ends, prepend=0)
    is_end = (sizes == 1) & (spelled[ends - 1] == 0)
    closed = sizes + ~is_end
    stops = np.cumsum(closed)
    word = np.repeat(np.arange(len(ends)), closed)
    text = np.full(len(word), 0x20, np.uint8)
    text[np.repeat(stops - closed - (ends - sizes), sizes) + np.arange(len(spelled))] = spelled
    place = np.arange(len(word)) - np.repeat(stops - closed, closed)
    codes = salts(256, seed=41)[text]
    last = [np.where(place > k, np.roll(codes, k + 1), np.uint64(k)) for k in range(3)]
    kind = salts(KINDS, seed=42)[b["pair_kinds"][pairs]][word]
    # Hash of all bytes so far, from running sums of position-weighted codes.
    factors = salts(int(closed.max(initial=1)) + 1, seed=43)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * factors[place])])
    whole = sums[:-1] - np.repeat(sums[stops - closed], closed)
    near = last[0] * np.uint64(3) + last[1] * np.uint64(5)
    contexts = [whole + mix(b["pair_before"][pairs] + np.uint64(1))[word], whole + kind, near + last[2] * np.uint64(7) + kind, near]
    byte = text.astype(np.uint64)
    return word, text, [((mix(c ^ salt) & ~np.uint64(255)) | byte).view(np.int64) for c, salt in zip(contexts, salts(CONTEXTS, seed=45))]


class ContextCounts:
    """How often each byte followed each context, as a binary tree over the byte's bits."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        order = np.argsort(keys)
        self.keys, total = keys[order], np.concatenate([[0], np.cumsum(n[order])])
        self.shared = np.zeros((len(keys), 9), np.float32)
        # Keys that agree in all but their last bits stand next to each other.
        for bits in range(9):
            edges = np.concatenate([[0], np.flatnonzero(np.diff(self.keys >> bits)) + 1, [len(keys)]])
            self.shared[:, 8 - bits] = np.repeat(np.diff(total[edges]), np.diff(edges))

    def along(self, keys: np.ndarray) -> np.ndarray:
        """How often each key's context was seen, then how often with the first 1, 2, ... 8 bits of its byte."""
        if not len(self.keys):
            return np.zeros((9, len(keys)), np.float32)
        # Sorted keys are looked up in neighbouring memory.
        keys, places = np.unique(keys, return_inverse=True)
        # What shares most bits with a key stands right before or after it.
        after = np.searchsorted(self.keys, keys)
        out = np.zeros((len(keys), 9), np.float32)
        for near in (np.maximum(after - 1, 0), np.minimum(after, len(self.keys) - 1)):
            apart = (self.keys[near] ^ keys)[:, None] >> np.arange(8, -1, -1)
            np.copyto(out, self.shared[near], where=apart == 0)
        return np.ascontiguousarray(out[places].T)


def _bits(text: np.ndarray, seen: list[np.ndarray], own: int) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """For each of the 8 bits of every byte: the bit, each context's log odds of a 1, and the weight set; ``own`` counts are taken off."""
    for i in range(8):
        bit = (text >> (7 - i)) & 1
        sign = bit.astype(np.float32) * 2 - 1
        odds = [sign * np.log((np.maximum(s[i + 1] - own, 0) + np.float32(0.05)) / (s[i] - s[i + 1] + np.float32(0.05))) for s in seen]
        pair, word = (np.minimum(np.log2(np.maximum(s[i] - own, 0) + 1), most - 1).astype(np.int64) for s, most in zip(seen, (PAIR_GATES, WORD_GATES)))
        yield bit, odds, pair * WORD_GATES + word


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _steps() -> np.ndarray:
    return (np.arange(REFINED_STEPS) + 0.5) * (24 / REFINED_STEPS) - 12


@dataclass
class BitMixer:
    """What the online pass learned: weights of the contexts, and outcomes by mixed odds."""

    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, CONTEXTS), 0.3, np.float32))
    refined: np.ndarray = field(default_factory=lambda: np.tile(_sigmoid(_steps()), (GATES, 1)).astype(np.float32))

    def chance(self, inputs: list[np.ndarray], gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of a 1; also the mixed odds and the refinement cell."""
        odds = sum(self.weights[gate, i] * x for i, x in enumerate(inputs)).clip(-11.9, 11.9)
        cell = ((odds + 12) * (REFINED_STEPS / 24)).astype(np.int64)
        return ((_sigmoid(odds) + self.refined[gate, cell]) / 2).clip(1e-6, 1 - 1e-6), odds, cell

    def prices(self, b: dict[str, np.ndarray], counts: ContextCounts) -> np.ndarray:
        """log10 of the probability of each pair's word after the word before it."""
        out = np.zeros(len(b["pair_words"]))
        for at in range(0, len(out), SLICE_WORDS):
            pairs = np.arange(at, min(at + SLICE_WORDS, len(out)))
            word, text, keys = _keys(b, pairs)
            price = np.zeros(len(text))
            for bit, inputs, gate in _bits(text, [counts.along(k) for k in keys], own=0):
                p, _, _ = self.chance(inputs, gate)
                price += np.log10(np.where(bit, p, 1 - p))
            out[pairs] = np.bincount(word, price, minlength=len(pairs))
        return out

    def learn(self, b: dict[str, np.ndarray], counts: ContextCounts) -> tuple[np.ndarray, np.ndarray]:
        """Learn online from a block's training words, own counts taken off; returns the bits seen by each weight set and cell."""
        squares = np.full_like(self.weights, 1e-3)
        by_gate, by_cell = np.zeros(GATES), np.zeros(GATES * REFINED_STEPS)
        pairs = np.flatnonzero(b["pair_seen"])
        for at in range(0, len(pairs), SLICE_WORDS):
            own = pairs[at : at + SLICE_WORDS]
            word, text, keys = _keys(b, own)
            times = b["pair_seen"][own].astype(np.float32)[word]
            bits = list(_bits(text, [counts.along(k) for k in keys], own=1))
            stops = np.searchsorted(word, np.arange(0, len(own) + LESSON_PAIRS, LESSON_PAIRS))
            for start, stop in zip(stops[:-1], stops[1:]):
                part = slice(start, stop)
                bit, gate = (np.concatenate([x[i][part] for x in bits]) for i in (0, 2))
                inputs = [np.concatenate([x[1][i][part] for x in bits]) for i in range(CONTEXTS)]
                self._step(bit, inputs, gate, np.tile(times[part], 8), squares, by_gate, by_cell)
        return by_gate.astype(np.int64), by_cell.astype(np.int64)

    def _step(self, bit: np.ndarray, inputs: list[np.ndarray], gate: np.ndarray, times: np.ndarray, squares: np.ndarray, by_gate: np.ndarray, by_cell: np.ndarray) -> None:
        _, odds, cell = self.chance(inputs, gate)
        error = (bit - _sigmoid(odds)) * times
        # Each weight's step shrinks with the errors it has already answered for.
        slope = np.stack([np.bincount(gate, error * x, minlength=GATES) for x in inputs], axis=1)
        squares += slope**2
        self.weights += (LEARNING_RATE * slope / np.sqrt(squares)).astype(np.float32)
        by_gate += np.bincount(gate, times, minlength=GATES)
        # A cell moves as far as its outcomes would move it one after another.
        flat = gate * REFINED_STEPS + cell
        n, ones = (np.bincount(flat, x, minlength=len(by_cell)) for x in (times, times * bit))
        by_cell += n
        hit = np.flatnonzero(n)
        refined = self.refined.reshape(-1)
        refined[hit] += (1 - (1 - REFINING_RATE) ** n[hit]) * (ones[hit] / n[hit] - refined[hit])


def _context_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of every context and the byte after it, summed over a slice of a block's pairs."""
    for batch in batches:
        for row in _rows(batch):
            b = _unpack(row)
            learned = np.flatnonzero(b["pair_seen"])
            for at in range(0, len(learned), SLICE_WORDS):
                pairs = learned[at : at + SLICE_WORDS]
                word, _, contexts = _keys(b, pairs)
                times = b["pair_seen"][pairs][word]
                for keys in contexts:
                    order = np.argsort(keys)
                    keys = keys[order]
                    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                    yield pa.record_batch([pa.array(keys[first]), pa.array(np.add.reduceat(times[order], first))], names=["key", "n"])


def _wanted_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct contexts of each block."""
    for batch in batches:
        for row in _rows(batch):
            b = _unpack(row)
            n = len(b["pair_words"])
            parts = [np.unique(np.concatenate(_keys(b, np.arange(at, min(at + SLICE_WORDS, n)))[2]) >> 8) for at in range(0, n, SLICE_WORDS)]
            contexts = np.unique(np.concatenate([np.zeros(0, np.int64), *parts]))
            for at in range(0, len(contexts), SENT_ROWS):
                part = contexts[at : at + SENT_ROWS]
                yield pa.record_batch([pa.array(np.full(len(part), row["block"])), pa.array(part)], names=["block", "context"])


def _inform(blocks: pa.Table, found: pa.Table) -> pa.Table:
    """Pack what was counted in training texts into its block's row."""
    row = next(r for batch in blocks.to_batches() for r in _rows(batch))
    known = np.zeros(len(row["word_ends"]) // 8, np.int64)
    if row["known_places"] is not None:
        known[row["known_places"]] = row["known_n"]
    packed = {"known": known, "keys": found["key"].to_numpy(), "counts": found["n"].to_numpy()}
    for name, values in packed.items():
        blocks = blocks.append_column(name, pa.array([values.tobytes()], pa.binary()))
    return blocks.drop_columns(["block", "known_places", "known_n"])


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, learned from the rows where ``learn_from`` is true.

    Returns one row per input row: the id as a long, ``held_out`` (not learned from), ``n_tokens`` (words and one end mark),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (tokens
    counted with add-one smoothing), ``score`` (the mixed bit predictors) and
    ``bits_per_byte`` of the normalised text. Null texts count as empty and have only
    the end mark. Without training rows every token is unknown. An empty table gives
    an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    blocks = stored(texts.mapInArrow(_blocks, _BLOCK), "language_model/blocks")

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                b = _unpack(row)
                yield pa.record_batch([pa.array(np.full(len(b["seen"]), row["block"])), pa.array(np.arange(len(b["seen"]), dtype=np.int32)), pa.array(b["hashes"].view(np.int64)), pa.array(b["seen"])], names=["block", "place", "word", "n"])

    words = blocks.select("block", "hashes", "seen").mapInArrow(vocabulary, "block long, place int, word long, n long")
    counts = stored(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")), "language_model/words")
    distinct, total = (x or 0 for x in counts.agg(F.count("*"), F.sum("n")).first())
    contexts = stored(blocks.select("spelled", "word_ends", "pair_words", "pair_before", "pair_kinds", "pair_seen").mapInArrow(_context_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "language_model/contexts")

    known = words.drop("n").join(counts, "word").groupBy("block").agg(F.collect_list(F.struct("place", "n")).alias("w"))
    known = known.select("block", F.col("w.place").alias("known_places"), F.col("w.n").alias("known_n"))
    asked = blocks.select("block", "spelled", "word_ends", "pair_words", "pair_before", "pair_kinds").mapInArrow(_wanted_contexts, "block long, context long")
    found = asked.join(contexts.withColumn("context", F.shiftright("key", 8)), "context").select("block", "key", "n")
    rows = blocks.drop("hashes", "seen").join(known, "block", "left")
    informed = stored(rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_inform, _INFORMED), "language_model/informed")

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                mixer, b = BitMixer(), _unpack(row)
                by_gate, by_cell = mixer.learn(b, ContextCounts(b["keys"], b["counts"]))
                n = np.concatenate([np.repeat(by_gate, CONTEXTS), by_cell])
                # Whole numbers add up to the same sum in any order.
                value = np.rint(np.concatenate([mixer.weights.ravel(), mixer.refined.ravel()]).astype(float) * n * 2**16).astype(np.int64)
                yield pa.record_batch([pa.array(np.arange(len(n))), pa.array(value), pa.array(n)], names=["cell", "value", "n"])

    model = BitMixer()
    cells = np.concatenate([model.weights.ravel(), model.refined.ravel()])
    spelling = ("spelled", "word_ends", "pair_words", "pair_before", "pair_kinds")
    lessons = informed.select(*spelling, "pair_seen", "keys", "counts").mapInArrow(learned, "cell long, value long, n long")
    averages = lessons.groupBy("cell").agg((F.sum(F.col("value").cast("decimal(38,0)")) / F.sum("n")).cast("double").alias("value"), F.sum("n").alias("n"))
    for r in averages.where("n > 0").collect():
        cells[r["cell"]] = r["value"] / 2**16
    model = BitMixer(cells[: GATES * CONTEXTS].reshape(GATES, CONTEXTS), cells[GATES * CONTEXTS :].reshape(GATES, REFINED_STEPS))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                b = _unpack(row)
                price = model.prices(b, ContextCounts(b["keys"], b["counts"]))
                base = np.log10((b["known"] + 1) / (total + distinct + 1))
                size = np.diff(b["word_ends"], prepend=0) + 1
                begin = np.concatenate([[0], b["ends"][:-1]])
                words = b["pair_words"][b["places"]]
                add = lambda x: np.add.reduceat(x, begin)
                score = add(price[b["places"]]) - math.log10(KINDS)
                yield pa.record_batch(
                    [pa.array(row["ids"], pa.int64()), pa.array(b["trained"] == 0), pa.array(b["ends"] - begin), pa.array(add((b["known"] > 0).astype(np.int64)[words])), pa.array(add(base[words])), pa.array(score), pa.array(-score / math.log10(2) / add(size[words]))],
                    names=["id", "held_out", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"],
                )

    result = informed.select("ids", "places", "ends", "trained", *spelling, "known", "keys", "counts").mapInArrow(
        scored, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    )
    return result.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")


def _spelling(b: dict[str, np.ndarray], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some words of a block's vocabulary, one after another, and their ends."""
    begin = np.concatenate([[0], b["word_ends"]])[places]
    size = b["word_ends"][places] - begin
    ends = np.cumsum(size)
    return b["spelled"][np.repeat(begin - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)], ends
