"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Every part position has a codebook, fitted by k-means in exact whole numbers. An entry
and the parts assigned to it form a ball. By the triangle inequality another entry can
only be nearer to a part if it lies within twice the part's distance to its own
entry. So the radius of a ball tells which entries are its neighbours at all, parts in
its core keep their entry without another look, and a part in an outer ring is
compared only with the neighbours that reach this ring.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.llm.hot_keys import join_facts
from cargoline.llm.storage import stored
from cargoline.llm.whole_vectors import SUMS, as_longs, exact, group_sums, matrix, moved_to_means, packed, sum_rows, summed, whole_vector


# Each ring around a ball's core meets up to this many times the neighbours of the ring inside it.
RING_GROWTH = 4


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def first_guess(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """An entry near each part, the closest by the sum of components; any entry would do."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    return order[np.minimum(np.searchsorted(entries.sum(axis=1)[order], parts.sum(axis=1)), len(order) - 1)]


def nearest_entry(parts: np.ndarray, entries: np.ndarray, ball: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, ties to the lower number, and its squared distance.

    ``ball`` is an entry for every part, from an earlier assignment or a guess. It decides only how much is compared.
    """
    gaps = _distances(entries[:, None], entries[None])
    order = np.argsort(gaps, axis=1, kind="stable")
    lengths = (entries**2).sum(axis=1)
    reach = 4 * _distances(parts, entries[ball])
    best, members = ball.copy(), np.argsort(ball, kind="stable")
    for rows in np.split(members, np.flatnonzero(np.diff(ball[members])) + 1):
        if not len(rows):
            continue
        home = ball[rows[0]]
        # Entries that lie within reach of each part, its own included.
        within = np.searchsorted(gaps[home, order[home]], reach[rows], side="right")
        inner = 1
        while inner < within.max():
            outer = inner * RING_GROWTH
            ring = rows[(within > inner) & (within <= outer)]
            if len(ring):
                near = np.sort(order[home, :outer])
                best[ring] = near[(lengths[near] - 2 * parts[ring] @ entries[near].T).argmin(axis=1)]
            inner = outer
    return best, _distances(parts, entries[best])


def _coded(vectors: np.ndarray, history: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances by part under the last of the codebooks, by way of the earlier ones."""
    positions, _, width = history[-1].shape
    codes, away = np.zeros((len(vectors), positions), np.int64), None
    for p in range(positions):
        x, *books = exact(vectors[:, p * width : (p + 1) * width], *(books[p] for books in history))
        ball = first_guess(x, books[0])
        for entries in books:
            ball, least = nearest_entry(x, entries, ball)
        codes[:, p] = ball
        away = least if away is None else away.astype(object) + least if least.dtype == object else away + least
    return codes, away


def encode_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Fit a codebook for each of ``parts`` equal parts and encode every vector by it.

    Components times ``scale``, rounded down, are the numbers compared. A codebook starts
    as that part of the vectors with the smallest ids and moves its entries to their
    members' means, rounded down, in each round. Entries without members stay.

    Returns the id, ``code`` (two hex digits a part), ``error`` (squared distance between
    the vector and its code's entries), ``label_error`` (errors summed over equal labels,
    nulls together) and ``codebooks_sha256``. Vectors that are null or hold a null,
    non-finite or huge component (2^62 or more) are left out, and so are those whose
    size differs from that of the first by id or can't be cut into equal parts. Rows with a
    null or repeated id take part like any other. With fewer vectors than ``entries``, all of
    them start the codebooks. An error or sum that needs more than 64 bits is null.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits a part, so there are 1 to 256 entries")
    spark = vectors.sparkSession
    whole = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_vector(F.col(vector_col), scale).alias("v"))
    whole = whole.where((F.size("v") > 0) & (F.size("v") % parts == 0))
    by_id = F.struct(F.col("id").isNull(), "id", "v")
    size = whole.agg(F.min_by(F.size("v"), by_id)).first()[0]
    types = {f.name: f.dataType.simpleString() for f in whole.schema.fields}
    if size is None:
        return spark.createDataFrame([], f"`{id_col}` {types['id']}, code string, error long, label_error long, codebooks_sha256 string")
    whole = whole.where(F.size("v") == size)
    rows = stored(packed(whole, "v"), "vector_codes/vectors")
    first = whole.orderBy(by_id).limit(entries).select("v").collect()
    start = np.array([r["v"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    history = [start]
    flat = lambda books: books.reshape(-1, books.shape[-1])

    def sums(history: list[np.ndarray]):
        shape = history[-1].shape

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, members = np.zeros((shape[0] * shape[1], shape[2]), object), np.zeros(shape[0] * shape[1], np.int64)
            for batch in batches:
                if len(batch):
                    x = matrix(batch.column("v"))
                    groups = (_coded(x, history)[0] + np.arange(shape[0]) * shape[1]).ravel()
                    total = total + group_sums(x.reshape(-1, shape[2]), groups, len(total))
                    members += np.bincount(groups, minlength=len(members))
            yield sum_rows(total, members)

        return run

    for _ in range(rounds):
        moved = moved_to_means(flat(history[-1]), rows.select("v").mapInArrow(sums(history), SUMS))
        history.append(moved.reshape(start.shape))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, away = _coded(matrix(batch.column("v")), history)
                texts = pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)])
                yield pa.record_batch([batch.column("id"), batch.column("label"), texts, as_longs(away)], names=["id", "label", "code", "error"])

    found = stored(rows.mapInArrow(encoded, f"id {types['id']}, label {types['label']}, code string, error long"), "vector_codes/codes")
    labels = stored(found.groupBy("label").agg(summed("error").alias("label_error"), F.count(F.lit(1)).alias("n_rows")), "vector_codes/labels")
    digest = hashlib.sha256(",".join(map(str, history[-1].ravel().tolist())).encode()).hexdigest()
    return join_facts(found, labels, "label", "n_rows").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
