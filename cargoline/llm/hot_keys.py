"""Joins on keys of which a few may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it has over one in this many rows, so there are never more hot keys than this.
HOT_KEYS = 500


def join_facts(rows: DataFrame, facts: DataFrame, key: str, n_rows: str) -> DataFrame:
    """Give every row the facts about its key; null equals null, rows without facts get nulls.

    ``facts`` is a written table with one row per key, and its column ``n_rows`` says how
    many rows have the key; it is part of the result. Hot keys are broadcast, so their rows stay where they
    are. Only rows with other keys move, and none of these keys fills a task.
    """
    total = facts.agg(F.sum(n_rows)).first()[0] or 0
    other = facts.withColumnRenamed(key, "__key")
    hot = F.broadcast(other.where(F.col(n_rows) * HOT_KEYS > total))
    same = F.col(key).eqNullSafe(F.col("__key"))
    marked = other.where(F.col(n_rows) * HOT_KEYS <= total)
    stay = rows.join(hot, same)
    move = rows.join(hot, same, "left_anti").join(marked, same, "left")
    return stay.unionByName(move).drop("__key")
