"""Score document quality by the votes of labelled neighbours in a latent space.

A text is described by the shapes of its character runs: letters, digits and
spaces stand for their kind, punctuation for itself. Shares of hashed shape
4-grams, weighted by rarity, are projected onto their leading singular vectors.
The labelled vectors go to every task, which multiplies blocks of documents with
all of them; the most similar ones vote, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.tokens import row_slices, salts, text_buffers

BUCKETS = 2048
GRAM = 4
DIMENSIONS = 64
NEIGHBOURS = 25
# Votes weigh as this power of the cosine.
SHARPNESS = 8
# Labelled rows that vote, drawn by a hash of the row; each is DIMENSIONS numbers.
MAX_LABELLED = 4000

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[list(b"abcdefghijklmnopqrstuvwxyz")] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = ord("A")
_SHAPE[list(b"0123456789")] = ord("0")


def _histograms(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Damped counts of each text's hashed shape 4-grams."""
    out = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
    for at, to in row_slices(offsets):
        bounds = offsets[at : to + 1] - offsets[at]
        codes = salts(256, seed=21)[_SHAPE[data[offsets[at] : offsets[to]]]]
        size = max(len(codes) - GRAM + 1, 0)
        hashed = np.zeros(size, np.uint64)
        for k, factor in enumerate(salts(GRAM, seed=22)):
            hashed += codes[k : k + size] * factor
        doc = np.repeat(np.arange(to - at), np.diff(bounds))
        whole = doc[:size] == doc[len(codes) - size :]
        cells = doc[:size][whole] * BUCKETS + (hashed[whole] >> np.uint64(53)).astype(np.int64)
        out[at:to] = np.bincount(cells, minlength=(to - at) * BUCKETS).reshape(to - at, BUCKETS)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1))


@dataclass
class QualityModel:
    projection: np.ndarray  # shape 4-grams to latent dimensions, rarity included
    vectors: np.ndarray  # unit vectors of the labelled documents
    labels: np.ndarray

    def scores(self, histograms: np.ndarray) -> np.ndarray:
        """Share of similarity-weighted votes for label 1; 0 for a text without any 4-gram."""
        if not len(self.labels):
            return np.zeros(len(histograms))
        unit = _unit(histograms @ self.projection)
        cosines = np.maximum(unit @ self.vectors.T, 0)
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(cosines, near, axis=1) ** SHARPNESS
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-30), 0.0).clip(0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from the documents whose id has a label of 0 or 1.

    At most about ``MAX_LABELLED`` labelled documents vote. An id with several labels
    counts once for each distinct one. Null ids, labels and texts take no part;
    without labelled documents every score is 0.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").distinct()
    rate = MAX_LABELLED / max(marks.count(), 1)
    drawn = marks.where(F.xxhash64(F.lit(9), "id") / F.lit(2.0**64) + 0.5 < rate)

    def histogram(column: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in _histograms(*text_buffers(column))], pa.binary())

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = texts.join(drawn, "id").select("id", "label", F.arrow_udf(histogram, "binary")("text").alias("shapes")).collect()
    rows.sort(key=lambda r: (r["id"], r["label"], r["shapes"]))
    if not rows:
        return QualityModel(np.zeros((BUCKETS, 1)), np.zeros((0, 1)), np.zeros(0))
    shapes = np.stack([np.frombuffer(r["shapes"], np.float32) for r in rows])
    rarity = np.log((len(rows) + 1) / ((shapes > 0).sum(axis=0) + 0.5)).clip(0.1)
    weighted = shapes * rarity
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    projection = (rarity[:, None] * vectors[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return QualityModel(projection, _unit(shapes @ projection), np.array([r["label"] for r in rows]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """How likely a text is labelled 1, from 0 to 1; 0 for null and empty texts."""

    def score(column: pa.Array) -> pa.Array:
        offsets, data = text_buffers(column)
        # Blocks of documents keep the table of cosines small.
        blocks = range(0, len(column), 512)
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(_histograms(offsets[i : i + 513], data)) for i in blocks)]), pa.float64())

    return F.arrow_udf(score, "double")(text)
