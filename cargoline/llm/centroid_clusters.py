"""Clusters of vectors around centroids, in exact whole numbers.

Which of two centroids is nearer to a vector depends on the side of their bisector
that it lies on: the sign of one linear expression, whose normal and threshold are
known beforehand. A vector's nearest centroid is found by a tournament. The
holder meets one rival after the other, and each test eliminates the loser, so k
centroids take k - 1 tests and no distance. On the bisector the smaller number stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.llm.storage import stored
from cargoline.llm.whole_vectors import SUMS, as_longs, exact, group_sums, matrix, moved_to_means, packed, sum_rows, summed, whole_vector

_RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normal and threshold for every pair of centroids: x is nearer to b than to a where x . normal[a, b] > threshold[a, b]."""
    (c,) = exact(centroids)
    length = (c * c).sum(axis=1)
    return 2 * (c[None] - c[:, None]), length[None] - length[:, None]


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centroid, ties to the smaller."""
    x, c = exact(vectors, centroids)
    normal, threshold = bisectors(c)
    holder = np.zeros(len(x), np.int64)
    for rival in range(1, len(c)):
        for held in range(rival):
            rows = np.flatnonzero(holder == held)
            if len(rows):
                holder[rows[x[rows] @ normal[held, rival].astype(x.dtype) > threshold[held, rival]]] = rival
    return holder


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector of ``size`` components to one of ``k`` clusters.

    Components times ``scale``, rounded down, are the numbers compared. The first
    centroids are the vectors whose ids have the smallest hashes; each round
    assigns all vectors and moves every centroid to its members' mean, rounded down.
    A cluster without members keeps its centroid.

    Returns the id, ``cluster`` from 0, squared ``distance``, the distances summed over
    the cluster and over all vectors, and a hash of the centroid. Vectors that are null,
    have another size or hold a null, non-finite or huge component (2^62 or more) are
    left out; rows with a null or repeated id take part like any other. With fewer
    than ``k`` vectors there are as many clusters as vectors. A distance or sum that
    needs more than 64 bits is null. Memory grows with k squared times ``size``.
    """
    whole = vectors.select(F.col(id_col).alias("id"), whole_vector(F.col(vector_col), scale).alias("v")).where(F.size("v") == size)
    rows = stored(packed(whole, "v"), "centroid_clusters/vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "v").limit(k).select("v").collect()
    id_type = rows.schema["id"].dataType.simpleString()
    if not first:
        return rows.sparkSession.createDataFrame([], f"`{id_col}` {id_type}, {_RESULT}")
    centroids = np.stack([np.frombuffer(r["v"], np.int64) for r in first])

    def sums(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, members = np.zeros(centroids.shape, object), np.zeros(len(centroids), np.int64)
            for batch in batches:
                x = matrix(batch.column("v")) if len(batch) else np.zeros((0, size), np.int64)
                cluster = nearest_centroid(x, centroids)
                total = total + group_sums(x, cluster, len(centroids))
                members += np.bincount(cluster, minlength=len(centroids))
            yield sum_rows(total, members)

        return run

    for _ in range(rounds):
        centroids = moved_to_means(centroids, rows.select("v").mapInArrow(sums(centroids), SUMS))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, c = exact(matrix(batch.column("v")), centroids)
                cluster = nearest_centroid(matrix(batch.column("v")), centroids)
                away = ((x - c[cluster]) ** 2).sum(axis=1)
                yield pa.record_batch([batch.column("id"), pa.array(cluster.astype(np.int32)), as_longs(away)], names=["id", "cluster", "distance"])

    found = stored(rows.mapInArrow(assigned, f"id {id_type}, cluster int, distance long"), "centroid_clusters/assigned")
    per_cluster = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(summed("distance").alias("s")).collect()}
    inertia = None if None in per_cluster.values() else sum(per_cluster.values())
    inertia = inertia if inertia is not None and inertia < 1 << 63 else None
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    # One row per cluster.
    facts = rows.sparkSession.createDataFrame([(i, s, inertia, digest(centroids[i])) for i, s in per_cluster.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
