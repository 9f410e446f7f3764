"""Mix sources to target weights by Sainte-Lague apportionment of equal blocks of words.

The mix has as many words as the corpus. Sources share it by weight, but no
source may be repeated more than a few times. The words are dealt out as equal
blocks: each next block goes to the source with the highest quotient
target / (2 * blocks + 1), which gives whole numbers of blocks. Each source's
quota is apportioned over its shards in the same way. Within a shard, documents
stand in a seeded random order, and the quota takes whole passes over the shard
and then its first blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cargoline.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_WORDS = 250_000
# The driver holds one row per shard; above this many, shards get larger instead.
SHARDS = 20_000
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the total size by weight; what exceeds a source's cap is shared again among the rest."""
    targets, left, open_sources = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_sources:
        share = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * share > max_repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else weights[i] * share
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in full]
    return targets


def sainte_lague(seats: int, votes: Sequence[float], caps: Sequence[int]) -> list[int]:
    """Deal ``seats`` to parties by the highest quotient votes / (2 * won + 1), up to each cap.

    The rounded shares of slightly fewer seats are always won, so the work grows
    with the number of parties and not with that of seats.
    """
    total = sum(votes)
    seats = min(seats, sum(c for v, c in zip(votes, caps) if v > 0))
    if total <= 0 or seats <= 0:
        return [0] * len(votes)
    sure = max(0.0, seats - len(votes) / 2) / total
    won = [min(cap, int(v * sure + 0.499)) for v, cap in zip(votes, caps)]
    heap = [(-v / (2 * w + 1), i) for i, (v, w, cap) in enumerate(zip(votes, won, caps)) if v > 0 and w < cap]
    heapq.heapify(heap)
    for _ in range(seats - sum(won)):
        _, i = heapq.heappop(heap)
        won[i] += 1
        if won[i] < caps[i]:
            heapq.heappush(heap, (-votes[i] / (2 * won[i] + 1), i))
    return won


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Sources in code-point order, null last, take ``weights`` in turn. Returns one
    row per input row: the id, ``size`` (words), ``source_size``, ``target`` (of
    the source), ``taken``, and how it is taken: ``passes`` over the whole text,
    then its first ``rest`` words. Null and empty texts have size 0 and are never
    taken. Rows that repeat an id are documents of their own. An empty table
    gives an empty result. Equal input and seed give equal results.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"),
        ),
        "source_mix/sizes",
    )
    # One row per source: a mix names its sources, so they fit on the driver.
    sources = [(r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    sources.sort(key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [size for _, size in sources]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)

    spark = docs.sparkSession
    shard_words = max(SHARD_WORDS, sum(sizes) // SHARDS)
    plan = [(s, size, target, size // shard_words + 1) for (s, size), target in zip(sources, targets)]
    of_source = spark.createDataFrame(plan, f"source {sized.schema['source'].dataType.simpleString()}, source_size long, target double, shards long")
    same_source = sized["source"].eqNullSafe(of_source["source"])
    dealt = sized.join(F.broadcast(of_source), same_source).drop(of_source["source"]).withColumn("shard", F.expr("pmod(draw, shards)"))

    shards: dict = {s: [] for s, _ in sources}
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("size")).orderBy("source", "shard").collect():
        shards[r["source"]].append((r["shard"], r["size"]))
    blocks = {s: [max(1, round(size / BLOCK_WORDS)) if size else 0 for _, size in of] for s, of in shards.items()}
    caps = [max_repeats * sum(blocks[s]) for s, _ in sources]
    quotas = sainte_lague(round(sum(sizes) / BLOCK_WORDS), targets, caps)
    rows = []
    for (source, _), quota in zip(sources, quotas):
        of, n = shards[source], blocks[source]
        won = sainte_lague(quota, [size for _, size in of], [max_repeats * k for k in n])
        for (shard, size), k, q in zip(of, n, won):
            rows.append((source, shard, q // k if k else 0, size * (q % k) // k if k else 0))
    of_shard = spark.createDataFrame(rows, f"source {sized.schema['source'].dataType.simpleString()}, shard long, passes long, more long")

    order = Window.partitionBy("source", "shard").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
    same_shard = placed["source"].eqNullSafe(of_shard["source"]) & (placed["shard"] == of_shard["shard"])
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.col("more") - F.col("before")))
    return placed.join(F.broadcast(of_shard), same_shard).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + rest).alias("taken"),
        "passes",
        rest.alias("rest"),
    )
