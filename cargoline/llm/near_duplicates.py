"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

Each document becomes a set of five-word shingles. Its sketch deals the hashed
shingles into buckets and keeps each bucket's smallest hash, compressed to a
leading-zero count and a few mantissa bits. Bands of registers find candidate
pairs; the registers that two sketches share, corrected for chance collisions,
estimate their similarity; survivors are confirmed on the full sets.

Little is compared where copies abound. Equal sets collapse first. In every band
bucket, all members are compared with one pivot only, the likely origin of a
group of copies, which joins most of a large group. Members of different groups that
still share buckets then meet in blocks of bounded size. There they are judged by
all their registers, so that only pairs close to the threshold leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.llm.components import connected_components
from cargoline.llm.storage import only_near, stored
from cargoline.llm.tokens import mix, salts, shingles, words_of

SHINGLE_WORDS = 5
BANDS = 64
# Two sets that are just similar enough share no band with at most this probability.
MISSED = 0.0001
MANTISSA_BITS = 10
# Registers kept for the estimate, whose standard error is then at most 0.045.
ESTIMATE_REGISTERS = 128
ESTIMATE_MARGIN = 0.18
# Members of a bucket that are compared with each other in one piece. They are judged by all
# registers, with fewer mantissa bits, so that each takes a byte.
BLOCK_ROWS = 512
MEETING_BITS = 3

# Texts that agree in these have equal shingle sets.
SAME_SET = ["n_shingles", "set_low", "set_high"]
_SKETCH = "row_id long, n_shingles long, set_low long, set_high long, registers binary, bands array<long>"


def chance_agreement(mantissa_bits: int = MANTISSA_BITS) -> float:
    """How often two unrelated registers agree: the integral of squared bucket odds."""
    return 0.25 * np.log(2) / 2**mantissa_bits


def band_registers(min_similarity: float) -> int:
    """The most registers that a band may have: 12 for a similarity of 0.85, 9 for 0.8."""
    return max(1, int(np.log(1 - MISSED ** (1 / BANDS)) / np.log(min_similarity))) if min_similarity < 1 else 12


def _registers(doc: np.ndarray, hashed: np.ndarray, n_docs: int, copies: int, n: int) -> np.ndarray:
    """``n`` HyperMinHash registers of each document, every shingle hashed under ``copies`` salts."""
    lowest = np.full(n_docs * n, 0xFFFFFFFF, np.uint32)
    for salt in salts(copies, seed=3):
        h = mix(hashed ^ salt)
        bucket = ((h >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
        np.minimum.at(lowest, doc * n + bucket.astype(np.int64), h.astype(np.uint32))
    # A float's exponent is the leading-zero count; its top mantissa bits follow.
    floats = (lowest.astype(np.float32) + np.float32(1)).view(np.uint32)
    return ((floats >> np.uint32(23 - MANTISSA_BITS)) - np.uint32(127 << MANTISSA_BITS)).astype(np.uint16).reshape(n_docs, n)


def _salt_copies(n: np.ndarray, registers: int) -> np.ndarray:
    """Salts that a set of ``n`` shingles needs to fill its registers about twice, as a power of two."""
    need = np.maximum(2 * registers / np.maximum(n, 1), 1)
    return 2 ** np.ceil(np.log2(need)).astype(np.int64)


def _band_keys(registers: np.ndarray, copies: int) -> np.ndarray:
    parts = registers.reshape(len(registers), BANDS, registers.shape[1] // BANDS).astype(np.uint64)
    keys = (parts * salts(parts.shape[2], seed=4)).sum(axis=2, dtype=np.uint64)
    return mix(keys ^ salts(BANDS, seed=5 + copies)).view(np.int64)


def _sketches(min_percent: int, estimate_registers: int = ESTIMATE_REGISTERS, mantissa_bits: int = MANTISSA_BITS):
    """Sketch texts; ``registers`` holds ``estimate_registers`` each under the set's own salts and a larger partner's."""
    kind = np.uint8 if mantissa_bits <= 3 else np.uint16
    min_similarity = min_percent / 100
    n_registers = BANDS * band_registers(min_similarity)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0), 0
            for words in words_of(batch.column(1)):
                doc, hashed = shingles(words, SHINGLE_WORDS)
                n = np.bincount(doc, minlength=words.n_docs)
                sums = [np.zeros(words.n_docs, np.uint64) for _ in range(2)]
                for total, salt in zip(sums, salts(2, seed=6)):
                    np.add.at(total, doc, mix(hashed ^ salt))
                own = _salt_copies(n, n_registers)
                # A slightly larger partner may use fewer salts: index this set under both.
                other = _salt_copies(np.ceil(n / min_similarity), n_registers)
                kept = np.zeros((words.n_docs, 2 * estimate_registers), kind)
                bands = [[] for _ in range(words.n_docs)]
                # Smaller sets are too far even from one with a single shingle more.
                linkable = n * (100 - min_percent) >= min_percent
                for copies in np.unique(np.concatenate([own[linkable], other[linkable]])):
                    rows = np.flatnonzero(linkable & ((own == copies) | (other == copies)))
                    place = np.full(words.n_docs, -1)
                    place[rows] = np.arange(len(rows))
                    mine = place[doc] >= 0
                    registers = _registers(place[doc[mine]], hashed[mine], len(rows), int(copies), n_registers)
                    for half, who in enumerate((own, other)):
                        here = who[rows] == copies
                        kept[rows[here], half * estimate_registers : (half + 1) * estimate_registers] = registers[here, :: n_registers // estimate_registers][:, :estimate_registers] >> (MANTISSA_BITS - mantissa_bits)
                    for row, keys in zip(rows, _band_keys(registers, int(copies))):
                        bands[row].append(keys)
                sizes = np.array([sum(map(len, x)) for x in bands])
                flat = np.concatenate([k for x in bands for k in x]) if sizes.any() else np.zeros(0, np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.record_batch(
                    [
                        ids.slice(at, words.n_docs),
                        pa.array(n),
                        *(pa.array(total.view(np.int64)) for total in sums),
                        pa.array([x.tobytes() for x in kept], pa.binary()),
                        pa.ListArray.from_arrays(offsets, flat),
                    ],
                    names=["row_id", "n_shingles", "set_low", "set_high", "registers", "bands"],
                )
                at += words.n_docs

    return sketch


def _estimated(min_similarity: float):
    """Keep pairs whose registers agree often enough, chance collisions taken off."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(len(batch), 2, -1)
                for i in (2, 3)
            )
            agree = np.stack([(a[:, i] == b[:, j]).mean(axis=1) for i in (0, 1) for j in (0, 1)]).max(axis=0)
            similarity = (agree - chance_agreement()) / (1 - chance_agreement())
            yield batch.select([0, 1]).filter(pa.array(similarity >= min_similarity - ESTIMATE_MARGIN))

    return keep


def _met(min_similarity: float):
    """Pairs of different groups within a block, or between two, whose registers agree often enough.

    A pair that shares several buckets leaves only the first: both rows name their ``earlier`` ones.
    """

    chance = chance_agreement(MEETING_BITS)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                flat = members.values
                row, group, block = (flat.field(c).to_numpy() for c in ("row_id", "group", "block"))
                registers = np.frombuffer(b"".join(flat.field("registers").to_pylist()), np.uint8).reshape(len(row), 2, -1)
                margin = 4 * np.sqrt(min_similarity * (1 - min_similarity) / registers.shape[2])
                least = (min_similarity - margin) * (1 - chance) + chance
                one_block = len(np.unique(block)) == 1
                earlier = flat.field("earlier")
                _, bands = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
                ends = np.cumsum(earlier.value_lengths().to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                for i in range(len(row)):
                    # A pair within one of two blocks meets where that block is alone.
                    others = np.flatnonzero((row > row[i]) & (group != group[i]) & (one_block | (block != block[i])))
                    theirs = registers[others]
                    agree = np.max([(theirs[:, x] == registers[i, y]).mean(axis=1) for x in (0, 1) for y in (0, 1)], axis=0) if len(others) else np.zeros(0)
                    near = others[agree >= least]
                    if len(near):
                        mine = np.zeros(len(bands) + 1, bool)
                        mine[bands[starts[i] : ends[i]]] = True
                        shared = np.concatenate([[0], np.cumsum(mine[bands])])
                        near = near[shared[ends[near]] == shared[starts[near]]]
                    if len(near):
                        yield pa.record_batch([pa.array(np.full(len(near), row[i])), pa.array(row[near])], names=["a", "b"])

    return meet


def _confirmed(min_percent: int):
    """Keep pairs of texts whose full shingle sets are similar enough, in whole numbers."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Both texts of a pair stand next to each other, so one pass sees both sets.
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = [
                    [x for w in words_of(part.column(i)) for x in np.split(*_by_row(w))]
                    for i in (2, 3)
                ]
                linked = []
                for x, y in zip(*sets):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= min_percent * (len(x) + len(y) - both))
                yield part.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return keep


def _by_row(words) -> tuple[np.ndarray, np.ndarray]:
    doc, hashed = shingles(words, SHINGLE_WORDS)
    return hashed, np.cumsum(np.bincount(doc, minlength=words.n_docs))[:-1]


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with the column of both rows."""
    table = only_near(table, "row_id", pairs.select(F.explode(F.array("a", "b")).alias("id")))
    left = table.select(F.col("row_id").alias("a"), F.col(column).alias("left"))
    right = table.select(F.col("row_id").alias("b"), F.col(column).alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")


def _meetings(open_keys: DataFrame, sets: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that share a band and look similar enough by all their registers."""
    # The few texts that only share a hash slot are dropped by the join with the open rows.
    wanted = only_near(texts, "row_id", open_keys.select("row_id").distinct())
    n_registers = BANDS * band_registers(min_percent / 100)
    # An id on several rows stands only for the texts that were compared before.
    own = ["row_id", *SAME_SET]
    sketches = wanted.mapInArrow(_sketches(min_percent, n_registers, MEETING_BITS), _SKETCH).join(sets.select(own), own, "left_semi")
    registers = stored(sketches.dropDuplicates(own).select("row_id", "registers"), "near_duplicates/registers")
    blocks = open_keys.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    dealt = open_keys.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("row_id"), "blocks"))
    # Of the open buckets that two rows share, the first one reports them.
    buckets = open_keys.groupBy("row_id").agg(F.collect_set("band").alias("bands"))
    known = registers.join(buckets, "row_id")
    # Every block meets itself and every other block of its bucket once.
    placed = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(known, "row_id")
    placed = placed.withColumn("earlier", F.filter("bands", lambda band: band < F.col("band")))
    met = placed.groupBy("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("row_id", "group", "block", "registers", "earlier")).alias("members")
    )
    return met.select("members").mapInArrow(_met(min_percent / 100), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_percent: int = 85) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``min_percent`` / 100.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id that can be reached over links, the row's own included) and
    ``kept`` (the row represents its group). Null, empty and blank texts have no
    shingles and link with nothing. Rows that repeat an id count as one document
    each and share its group; only ids are carried, so other columns never clash.
    A null id is kept apart: its row gets a null component and is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("row_id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(min_percent), _SKETCH), "near_duplicates/sketches")
    same = SAME_SET
    known = sketches.where("n_shingles > 0 and row_id is not null")
    groups = known.groupBy(*same).agg(F.min("row_id").alias("set_id"))
    # An id on several rows ties their sets together.
    members = stored(
        known.select("row_id", *same).join(groups, same).select("row_id", "set_id").distinct(),
        "near_duplicates/members",
    )
    first = groups.select(F.col("set_id").alias("row_id"), *same)
    sets = known.join(first, ["row_id", *same], "left_semi").dropDuplicates(["row_id", *same])
    keys = sets.select("row_id", F.explode("bands").alias("band"))
    # The text that a group of copies comes from shares more buckets with more of them than they share with
    # each other, so it is each bucket's pivot and links them all.
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    popular = stored(keys.join(shared, "band").groupBy("row_id").agg(F.sum("size").alias("popularity"), F.collect_list("band").alias("bands")), "near_duplicates/popularity")
    keys = popular.select("row_id", "popularity", F.explode("bands").alias("band"))
    pivots = keys.groupBy("band").agg(F.max_by("row_id", F.struct("popularity", -F.col("row_id"))).alias("pivot"))
    keys = stored(keys.drop("popularity").join(pivots, "band"), "near_duplicates/bands")

    stars = keys.where("pivot <> row_id").select(F.least("pivot", "row_id").alias("a"), F.greatest("pivot", "row_id").alias("b")).distinct()
    stars = stored(stars, "near_duplicates/pairs")
    confirmed = lambda pairs: stored(_with_both(pairs, texts, "text").mapInArrow(_confirmed(min_percent), "a long, b long"), "near_duplicates/links")
    likely = stored(_with_both(stars, sets, "registers").mapInArrow(_estimated(min_percent / 100), "a long, b long"), "near_duplicates/likely")
    linked = confirmed(likely)
    # Two steps over the links join a pivot's texts; groups only spare comparisons, so chains may wait.
    both = linked.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(linked.select(F.col("b").alias("node"), F.col("a").alias("other")))
    lowest = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("lowest"))
    star_groups = both.join(lowest.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("lowest").alias("component"))

    # Buckets that one group fills are done; elsewhere, members of different groups meet.
    grouped = keys.join(star_groups, keys["row_id"] == star_groups["node"], "left").select(
        "band", "row_id", F.coalesce("component", "row_id").alias("group")
    )
    mixed = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_keys = stored(grouped.join(mixed.select("band"), "band", "left_semi"), "near_duplicates/open_bands")
    across = stored(_meetings(open_keys, sets, texts, min_percent).join(stars, ["a", "b"], "left_anti"), "near_duplicates/pairs")
    more = confirmed(across)

    ties = members.where("row_id <> set_id").select(F.col("set_id").alias("a"), F.col("row_id").alias("b"))
    components = connected_components(linked.unionByName(more).unionByName(ties), "a", "b")
    return (
        sketches.select("row_id", "n_shingles")
        .join(components, F.col("row_id") == F.col("node"), "left")
        .select(
            F.col("row_id").alias(id_col),
            "n_shingles",
            F.coalesce("component", "row_id").alias("component_id"),
            (F.coalesce("component", "row_id").eqNullSafe(F.col("row_id"))).alias("kept"),
        )
    )
