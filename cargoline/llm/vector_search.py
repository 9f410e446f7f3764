"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that makes all their lengths equal; the highest
inner product then belongs to the nearest vector. The index keys every vector by
its nearest pivot and its distance to it and cuts each pivot's vectors, sorted by
distance, into rings. A query first searches the rings around its own distance.
Its k-th best score so far bounds how near a better vector must be, and by the
triangle inequality a ring farther off than that can't hold one. What is left is
searched ring by ring. Rings are only skipped on proof, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cargoline.llm.storage import stored

PIVOTS = 64
RING_ROWS = 4096
# The driver holds one line per ring; rings of a larger index hold more rows.
RINGS = 20_000
# Rings that a query searches before its bound is set.
FIRST_RINGS = 2

_RING = "ring long, pivot int, low double, high double, rows binary, ids binary, vectors binary"
_HITS = "query_row long, vec_id long, score long"


def whole_components(vector: Column, scale: int = 64) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add the component that gives every vector the length ``longest``."""
    return np.hstack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))[:, None]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _products(a: np.ndarray, b: np.ndarray, most: float) -> np.ndarray:
    """Exact inner products of whole vectors, none beyond ``most``; what a long can't hold becomes its nearest end."""
    if most < 2**52:
        return a.astype(np.float64) @ b.T.astype(np.float64)
    if most < 2**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.T.astype(object), 1 - 2**63, 2**63 - 1).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= kth)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """For every query row, the ``k`` other rows with the highest inner products.

    Returns ``query_id``, ``rank`` from 1, the match's id and its ``score``; equal
    scores go to the smaller id. Vectors that are null or hold a null or non-finite
    component, and rows without an id, take no part. Rows that repeat an id are rows
    of their own: each is searched for and may be found. All vectors need one length.
    A score that a long can't hold becomes the nearest one that it can.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), whole_components(F.col(vector_col), scale).alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = stored(usable.where("v is not null and vec_id is not null").withColumn("row", F.monotonically_increasing_id()), "vector_search/rows")
    norm2 = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    n, most = rows.agg(F.count("*"), F.max(norm2)).first()
    if not n:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest = float(np.sqrt(most))
    whole = np.int32 if longest < 2**31 else np.int64
    # Pivots only steer the search; a few vectors drawn by hash do.
    drawn = rows.orderBy(F.xxhash64("vec_id", "v"), "row").limit(PIVOTS).select("v").collect()
    pivots = _lifted(np.array([r["v"] for r in drawn], float), longest)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = _distances(_lifted(_matrix(batch.column("v")), longest), pivots)
                near = away.argmin(axis=1)
                yield batch.append_column("pivot", pa.array(near.astype(np.int32))).append_column("distance", pa.array(away[np.arange(len(near)), near]))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(pivot)) + 1):
                if len(part):
                    a, own = int(part[0]), batch.slice(int(part[0]), len(part))
                    ids = [own.column(c).to_numpy() for c in ("row", "vec_id")]
                    yield pa.RecordBatch.from_pylist(
                        [{"ring": int(ids[0][0]), "pivot": int(pivot[a]), "low": float(distance[part].min()), "high": float(distance[part].max()), "rows": ids[0].tobytes(), "ids": ids[1].tobytes(), "vectors": own.column("v").flatten().to_numpy().astype(whole).tobytes()}],
                        pa.schema([("ring", pa.int64()), ("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("rows", pa.binary()), ("ids", pa.binary()), ("vectors", pa.binary())]),
                    )

    def rings(table: DataFrame, size: int) -> DataFrame:
        parts = int(min(max(size // RING_ROWS, 1), RINGS))
        dealt = table.repartitionByRange(parts, "pivot", "distance", "row").sortWithinPartitions("pivot", "distance")
        return dealt.mapInArrow(packed, _RING)

    spots = stored(rows.mapInArrow(keyed, "vec_id long, v array<long>, is_query boolean, row long, pivot int, distance double"), "vector_search/spots")
    index = stored(rings(spots, n), "vector_search/index")
    asked = spots.where("is_query")
    queries = stored(rings(asked, asked.count()), "vector_search/queries")
    outline = [tuple(r) for r in index.select("ring", "pivot", "low", "high").orderBy("pivot", "low", "ring").collect()]
    ring_ids, ring_pivot, low, high = (np.array(x) for x in zip(*outline))

    def unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(row["ids"], np.int64)
        return np.frombuffer(row["rows"], np.int64), ids, np.frombuffer(row["vectors"], whole).reshape(len(ids), -1).astype(np.int64)

    def gaps(vectors: np.ndarray) -> np.ndarray:
        """Least distance from each query to anything in each ring."""
        flat = np.hstack([vectors, np.zeros((len(vectors), 1))])
        away = _distances(flat, pivots)[:, ring_pivot]
        return np.maximum(np.maximum(low - away, away - high), 0)

    def routed(first: bool):
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    who, ids, v = unpacked(row)
                    gap = gaps(v.astype(float))
                    near = np.zeros(gap.shape, bool)
                    np.put_along_axis(near, np.argsort(gap, axis=1, kind="stable")[:, :FIRST_RINGS], True, axis=1)
                    if not first:
                        kth = dict(zip(row["known"] or [], row["kth"] or []))
                        # |q - x|^2 = |q|^2 + longest^2 - 2 q.x, with room for rounding.
                        reach = np.sqrt(np.maximum((v.astype(float) ** 2).sum(axis=1) + longest**2 - 2 * np.array([kth.get(w, -np.inf) for w in who.tolist()]), 0)) + 1e-3 + 1e-6 * longest
                        near = ~near & (gap <= reach[:, None])
                    for ring in np.flatnonzero(near.any(axis=0)):
                        use = near[:, ring]
                        yield pa.record_batch(
                            [pa.array([int(ring_ids[ring])]), *(pa.array([x[use].tobytes()], pa.binary()) for x in (who, ids, v.astype(whole)))],
                            names=["ring", "q_rows", "q_ids", "q_vectors"],
                        )

        return route

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, ids, v = unpacked(row)
                who, _, q = unpacked({"rows": row["q_rows"], "ids": row["q_ids"], "vectors": row["q_vectors"]})
                found = [np.zeros((3, 0), np.int64)]
                for i in range(0, len(who), 256):
                    for w, scores in zip(who[i : i + 256], _products(q[i : i + 256], v, most)):
                        # One more than k, for the query's own row may be among them.
                        best = _best(scores, ids, k + 1)
                        best = best[at[best] != w][:k]
                        found.append(np.stack([np.full(len(best), w), ids[best], scores[best].astype(np.int64)]))
                yield pa.record_batch(list(map(pa.array, np.hstack(found))), names=["query_row", "vec_id", "score"])

    asked_for = "ring long, q_rows binary, q_ids binary, q_vectors binary"
    search = lambda routes: routes.join(index.select("ring", "rows", "ids", "vectors"), "ring").select("rows", "ids", "vectors", "q_rows", "q_ids", "q_vectors").mapInArrow(matched, _HITS)
    ranked = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    top = lambda hits: hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    early = stored(top(search(queries.mapInArrow(routed(True), asked_for))), "vector_search/early")
    # A score cut off at a long's lowest end bounds nothing.
    bounds = early.where((F.col("rank") == k) & (F.col("score") > 1 - 2**63)).select("query_row", "score")
    owner = queries.select("ring", "rows").mapInArrow(_members, "ring long, query_row long").join(bounds, "query_row")
    known = owner.groupBy("ring").agg(F.collect_list(F.struct("query_row", "score")).alias("b")).select("ring", F.col("b.query_row").alias("known"), F.col("b.score").alias("kth"))
    late = search(queries.join(known, "ring", "left").mapInArrow(routed(False), asked_for))
    result = top(early.select("query_row", "vec_id", "score").unionByName(late))
    names = asked.select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"))
    return result.join(names, "query_row").select("query_id", "rank", F.col("vec_id").alias(id_col), "score")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The query rows of each packed ring of queries."""
    for batch in batches:
        for row in batch.to_pylist():
            members = np.frombuffer(row["rows"], np.int64)
            yield pa.record_batch([pa.array(np.full(len(members), row["ring"])), pa.array(members)], names=["ring", "query_row"])
