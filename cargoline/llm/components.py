"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.llm.storage import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest id that each linked id reaches, as rows (node, component).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest.
    Paths shorten at each round, so the rounds grow with the logarithm of the
    longest path. Each step only aggregates and joins, and its links are written
    to shared storage. Ids that have no link are absent; an empty table gives an
    empty result.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    edges = stored(edges, "components/links")
    state = _state(edges)
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest")).withColumn("lowest", F.least("node", "lowest"))
        large = both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        joined = large.join(lowest, "high")
        small = joined.select(F.col("low").alias("high"), F.col("lowest").alias("low")).where("high > low").unionByName(
            lowest.select("high", F.col("lowest").alias("low"))
        )
        edges = stored(small.distinct(), "components/links")
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            return roots.unionByName(roots.select(F.col("component").alias("node"), "component").distinct())


def _state(edges: DataFrame) -> tuple:
    """Figures that stay equal only once the links no longer change."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)
