"""Find long passages that documents share, with a sparse suffix array.

Texts are sequences of words. Instead of all suffixes, only those are kept that
begin at minimisers: in every window of word 8-grams, the one with the smallest
hash. The choice depends on content alone, so two copies of a passage keep the same
suffixes, and no passage of the wanted length goes without one. Suffixes whose first
words occur once are dropped. The rest are sorted by what follows; each is compared
with its neighbours from other documents, and matches are extended to the left and
right, word by word. Overlapping matches add up to whole passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoline.llm.storage import stored
from cargoline.llm.tokens import Words, mix, salts, words_of

MIN_WORDS = 50
SEED_WORDS = 8

_PLACES = "row long, key long, place int"
_SUFFIX = "key long, right binary, left binary, row long, place int"
_MATCH = "row long, start int, end int, other long"


def _seeds(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimisers of a slice: where they begin, and the hash of their words."""
    n = len(words.hash) - SEED_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    keys = np.zeros(n, np.uint64)
    for k, factor in enumerate(salts(SEED_WORDS, seed=31)):
        keys += words.hash[k : k + n] * factor
    keys = mix(keys)
    whole = words.doc[:n] == words.doc[SEED_WORDS - 1 :]
    # The low bits hold the place, so the smallest value also tells where it is.
    bits = np.uint64(max(n - 1, 1).bit_length())
    ranked = np.where(whole, keys >> bits << bits | np.arange(n, dtype=np.uint64), np.uint64(2**64 - 1))
    lowest, width = ranked, 1
    while width < window and len(lowest) > 1:
        step = min(width, window - width, len(lowest) - 1)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    chosen = lowest[np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))]
    places = np.unique((chosen[chosen != np.uint64(2**64 - 1)] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
    return places, keys[places]


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of rows; 0 marks the end of a text."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), a.shape[1], (~same).argmax(axis=1))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that another document also has, whole.

    Returns the id, ``start_word`` and ``end_word`` (exclusive, counted in words),
    ``n_words``, and ``other_id``, one document that shares it. A passage
    appears once for every document that has it. Passages that overlap or touch in a
    document are reported as one. Rows with the same id are different documents; null,
    empty and short texts have no passages. Letter case A-Z and white space don't count.
    """
    if min_words < 2 * SEED_WORDS:
        raise ValueError(f"min_words must be at least {2 * SEED_WORDS}")
    window, reach = min_words - SEED_WORDS + 1, min_words
    texts = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").withColumn("row", F.monotonically_increasing_id()),
        "repeated_passages/texts",
    )

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = 0, batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                place, keys = _seeds(words, window)
                doc, ends = words.doc[place], np.cumsum(words.counts())
                first = (ends - words.counts())[doc]
                yield pa.record_batch([pa.array(rows[at + doc]), pa.array(keys.view(np.int64)), pa.array((place - first).astype(np.int32))], names=["row", "key", "place"])
                at += words.n_docs

    seeds = stored(texts.select("row", "text").mapInArrow(places, _PLACES), "repeated_passages/seeds")
    shared = seeds.groupBy("key").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a < b").select("key")
    wanted = seeds.join(shared, "key").groupBy("row").agg(F.collect_list(F.struct("place", "key")).alias("seeds"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows, seeds = 0, batch.column(0).to_numpy(), batch.column(2)
            for words in words_of(batch.column(1)):
                own = seeds.slice(at, words.n_docs)
                sizes, flat = own.value_lengths().to_numpy(), own.flatten()
                place, keys = (flat.field(c).to_numpy() for c in ("place", "key"))
                doc, ends = np.repeat(np.arange(words.n_docs), sizes), np.cumsum(words.counts())
                first, last = (ends - words.counts())[doc], ends[doc]
                # Two bytes a word are enough to see where two copies part.
                codes = np.append((words.hash >> np.uint64(48)).astype(np.uint16) | np.uint16(1), np.uint16(0))
                around = {}
                for side, cells in (("right", SEED_WORDS + np.arange(reach)), ("left", -1 - np.arange(reach))):
                    cells = (first + place)[:, None] + cells
                    inside = (cells >= first[:, None]) & (cells < last[:, None])
                    # Most significant byte first, so that bytes sort as the words do.
                    around[side] = codes[np.where(inside, cells, len(codes) - 1)].astype(">u2")
                packed = lambda x: pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * reach), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))])
                binary = lambda x: packed(x).cast(pa.binary())
                yield pa.record_batch(
                    [pa.array(keys), binary(around["right"]), binary(around["left"]), pa.array(rows[at + doc]), pa.array(place)],
                    names=["key", "right", "left", "row", "place"],
                )
                at += words.n_docs

    order = ["key", "right", "left", "row", "place"]
    found = texts.select("row", "text").join(wanted, "row").select("row", "text", "seeds").mapInArrow(suffixes, _SUFFIX)
    array = stored(found, "repeated_passages/suffixes").repartitionByRange(*order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Longest match of each suffix with the nearest ones of other documents."""
        held: pa.RecordBatch | None = None
        for batch in batches:
            if not len(batch):
                continue
            # The end of the last batch stays in view of this one.
            both = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            key, row, place = (both.column(c).to_numpy() for c in ("key", "row", "place"))
            right, left = (np.frombuffer(b"".join(both.column(c).to_pylist()), ">u2").reshape(len(both), reach) for c in ("right", "left"))
            runs = np.flatnonzero(np.diff(row) != 0) + 1
            begin = np.concatenate([[0], runs])[np.searchsorted(runs, np.arange(len(row)), side="right")]
            end = np.concatenate([runs, [len(row)]])[np.searchsorted(runs, np.arange(len(row)), side="right")]
            for mine, other in ((np.flatnonzero(begin > 0), begin - 1), (np.flatnonzero(end < len(row)), end)):
                theirs = other[mine]
                some = key[mine] == key[theirs]
                mine, theirs = mine[some], theirs[some]
                after, before = _common(right[mine], right[theirs]), _common(left[mine], left[theirs])
                long = after + before + SEED_WORDS >= min_words
                mine, theirs, after, before = mine[long], theirs[long], after[long], before[long]
                yield pa.record_batch(
                    [pa.array(row[mine]), pa.array((place[mine] - before).astype(np.int32)), pa.array((place[mine] + SEED_WORDS + after).astype(np.int32)), pa.array(row[theirs])],
                    names=["row", "start", "end", "other"],
                )
            held = both.slice(int(begin[-1]) - (begin[-1] > 0))

    # Neighbours that a partition boundary parts meet among the first and last suffixes of all partitions.
    parted = stored(array.withColumn("part", F.spark_partition_id()), "repeated_passages/sorted")
    ends = parted.groupBy("part").agg(F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last"))
    edges = ends.select(F.explode(F.array("first", "last")).alias("s")).select("s.*").coalesce(1).sortWithinPartitions(*order)
    matches = parted.select(*order).mapInArrow(compare, _MATCH).unionByName(edges.mapInArrow(compare, _MATCH)).distinct()

    # Matches that overlap or touch are parts of one passage.
    by_start = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    groups = matches.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("passage", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    whole = groups.groupBy("row", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other").alias("other"))
    names = texts.select("row", "id")
    return (
        whole.join(names, "row")
        .join(names.select(F.col("row").alias("other"), F.col("id").alias("other_id")), "other")
        .select(F.col("id").alias(id_col), "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_id")
    )
