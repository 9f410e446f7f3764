"""Vectors of whole numbers, packed one per row, and arithmetic on them without rounding."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Components at or beyond this size after scaling are not handled.
LIMIT = float(1 << 62)

# Sums over groups of vectors, one row per group and component.
SUMS = "group int, position int, total decimal(38,0), members long"


def whole_vector(vector: Column, scale: int) -> Column:
    """Components as doubles times ``scale``, rounded down.

    Null where the vector is null or empty or a component is null, not finite or
    2^62 or more after scaling.
    """
    x = F.transform(vector.cast("array<double>"), lambda v: F.floor(v * scale))
    usable = F.forall(vector.cast("array<double>"), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) * scale < LIMIT))
    return F.when(usable & (F.size(vector) > 0), x)


def packed(vectors: DataFrame, column: str) -> DataFrame:
    """Replace a column of whole vectors by their bytes, which tasks turn into matrices at once."""
    others = [f for f in vectors.schema.fields if f.name != column]
    names = [f.name for f in others]

    def pack(batches):
        for batch in batches:
            lists = batch.column(column)
            width = len(lists.flatten()) // max(len(lists), 1)
            rows = lists.flatten().to_numpy().reshape(len(lists), width)
            yield pa.record_batch([*(batch.column(n) for n in names), pa.array([r.tobytes() for r in rows], pa.binary())], names=[*names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return vectors.mapInArrow(pack, f"{fields}, `{column}` binary")


def matrix(column: pa.Array) -> np.ndarray:
    """The packed vectors of an Arrow column, one per row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """The arrays in the fastest number type that holds squared distances between their rows exactly."""
    largest = sum(max((abs(int(a.min())), abs(int(a.max()))), default=0) if a.size else 0 for a in arrays)
    bound = 4 * arrays[0].shape[-1] * largest**2
    kind = np.float64 if bound < 1 << 53 else np.int64 if bound < 1 << 63 else object
    return [a.astype(kind) for a in arrays]


def as_longs(values: np.ndarray) -> pa.Array:
    """Whole numbers of any type as 64-bit ones; null where they don't fit."""
    if values.dtype == object:
        return pa.array([int(v) if v < 1 << 63 else None for v in values], pa.int64())
    return pa.array(values.astype(np.int64))


def group_sums(rows: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of the rows of each of ``n`` groups."""
    if rows.size and max(abs(int(rows.min())), abs(int(rows.max()))) * len(rows) >= 1 << 53:
        total = np.zeros((n, rows.shape[1]), object)
        np.add.at(total, groups, rows.astype(object))
        return total
    return np.stack([np.bincount(groups, column, n) for column in rows.T], axis=1).astype(np.int64)


def sum_rows(totals: np.ndarray, members: Sequence[int]) -> pa.RecordBatch:
    """Totals by group and component as rows of ``SUMS``; groups without members have none."""
    used = np.flatnonzero(members)
    width = totals.shape[1]
    return pa.record_batch(
        [
            pa.array(np.repeat(used, width).astype(np.int32)),
            pa.array(np.tile(np.arange(width), len(used)).astype(np.int32)),
            pa.array([Decimal(int(t)) for t in totals[used].ravel()], pa.decimal128(38, 0)),
            pa.array(np.repeat(np.asarray(members)[used], width).astype(np.int64)),
        ],
        names=["group", "position", "total", "members"],
    )


def moved_to_means(centres: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Each centre replaced by its members' mean, rounded down by component; those without members stay."""
    out = centres.copy()
    for r in sums.groupBy("group", "position").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        out[r["group"], r["position"]] = int(r["total"]) // r["members"]
    return out


def summed(column: str) -> Column:
    """Sum of 64-bit numbers; null if one of them is null or the sum doesn't fit."""
    return F.when(F.count(column) == F.count(F.lit(1)), F.sum(F.col(column).cast("decimal(20,0)")).try_cast("bigint"))
