"""Intermediate tables of the corpus jobs, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargoline.functions import mark_near
from cargoline.sources.storage import written

# Hash slots of a row filter: one bit each is broadcast, 128 KB in all.
FILTER_SLOTS = 1 << 20


def only_near(df: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key shares a hash slot with one of the single column ``wanted``.

    Keeps every wanted row and few others, so that an exact join after it shuffles
    little. What is broadcast has the same small size however many keys are wanted.
    """
    return mark_near(df, key, wanted, FILTER_SLOTS, "__near").where("__near").drop("__near")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and return the written table.

    This cuts lineage: what follows reads files that outlive any executor.
    """
    return written(df, f"llm/{purpose}")
