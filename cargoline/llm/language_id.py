"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its byte 2-, 3- and 4-grams within
words, hashed into a fixed number of buckets; a linear softmax on top gives the
language. Embeddings and softmax are trained together by stochastic gradient
descent in numpy. A held-back part of the training rows calibrates the scores
and sets the score below which a prediction is rejected.

Because the model is linear in the average, scoring needs one small table:
each bucket's contribution to each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.tokens import LOWER, SPACE, row_slices, salts, text_buffers

BUCKETS = 4096
GRAMS = (2, 3, 4)
DIMENSIONS = 16
EPOCHS = 40
# Training rows per language, drawn by a hash of the row; the driver holds one
# vector of BUCKETS numbers for each.
ROWS_PER_LANGUAGE = 400
# Share of correct held-back predictions that rejection may cost.
REJECTED_SHARE = 0.001
UNKNOWN = "und"


def _gram_buckets(text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each gram length: the bucket of the gram that starts at each byte, -1 across words."""
    codes = salts(256, seed=11)[text]
    inside = ~SPACE[text]
    for n in GRAMS:
        size = len(text) - n + 1
        if size <= 0:
            continue
        hashed, whole = np.zeros(size, np.uint64), np.ones(size, bool)
        for k, factor in enumerate(salts(n, seed=11 + n)):
            hashed += codes[k : k + size] * factor
            whole &= inside[k : k + size]
        bucket = (hashed >> np.uint64(52)).astype(np.int16)
        bucket[~whole] = -1
        yield n, bucket


def _sums(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Per text, the sum of ``table`` over its subword buckets, with their number last."""
    offsets, data = text_buffers(column)
    # Bucket -1 falls on the last row, which adds nothing.
    weights = np.vstack([np.hstack([table, np.ones((len(table), 1))]), np.zeros(table.shape[1] + 1)])
    out = np.zeros((len(column), weights.shape[1]))
    for at, to in row_slices(offsets):
        bounds = offsets[at : to + 1] - offsets[at]
        text = LOWER[data[offsets[at] : offsets[to]]]
        for n, bucket in _gram_buckets(text):
            # Grams that reach into the next text do not count.
            for back in range(1, n):
                ends = bounds[1:-1] - back
                bucket[ends[(ends >= 0) & (ends < len(bucket))]] = -1
            limits = np.minimum(bounds, len(bucket))
            for j in range(weights.shape[1]):
                running = np.concatenate([[0.0], np.cumsum(weights[bucket, j])])
                out[at:to, j] += running[limits[1:]] - running[limits[:-1]]
    return out


def _histograms(column: pa.Array) -> list[bytes]:
    """Per text, its share of subwords in each bucket."""
    offsets, data = text_buffers(column)
    rows = []
    for i in range(len(column)):
        counts = np.zeros(BUCKETS, np.float32)
        for _, bucket in _gram_buckets(LOWER[data[offsets[i] : offsets[i + 1]]]):
            counts += np.bincount(bucket[bucket >= 0], minlength=BUCKETS)
        rows.append((counts / max(counts.sum(), 1)).tobytes())
    return rows


@dataclass
class LanguageModel:
    """``table`` holds each bucket's contribution to each language's score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    reject_below: float = 0.0

    def scores(self, averages: np.ndarray) -> np.ndarray:
        return softmax((averages + self.bias) * self.sharpness)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, labels: np.ndarray, n_languages: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and softmax on bucket shares; returns their product and the bias."""
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = np.zeros((DIMENSIONS, n_languages), np.float32)
    bias = np.zeros(n_languages, np.float32)
    steps = [np.zeros_like(p) for p in (embed, out, bias)]
    for _ in range(EPOCHS):
        order = rng.permutation(len(shares))
        for at in range(0, len(order), 32):
            rows = order[at : at + 32]
            x = shares[rows]
            mean = x @ embed
            error = softmax(mean @ out + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            gradients = (x.T @ (error @ out.T), mean.T @ error, error.sum(axis=0))
            # Each parameter's step shrinks with the gradients it has already seen.
            for p, g, seen in zip((embed, out, bias), gradients, steps):
                seen += g * g
                p -= 0.1 * g / (np.sqrt(seen) + 1e-6)
    return embed @ out, bias


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the rows that have a language and a text.

    At most about ``ROWS_PER_LANGUAGE`` rows of each language are used, chosen by a
    hash of id and text. Without any such row, the model knows no language.
    """
    draw = F.xxhash64(F.lit(3), F.col(id_col), F.col(text_col)) / F.lit(2.0**64) + 0.5
    rows = docs.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col)))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, ROWS_PER_LANGUAGE / sizes[lang])])

    def histogram(column: pa.Array) -> pa.Array:
        return pa.array(_histograms(column), pa.binary())

    chosen = rows.where(draw < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), draw.alias("draw"), F.col(text_col).alias("text"))
    sample = chosen.select("lang", "draw", F.arrow_udf(histogram, "binary")("text").alias("shares")).toArrow()
    names, draws = sample["lang"].to_pylist(), sample["draw"].to_pylist()
    order = sorted(range(len(names)), key=lambda i: (draws[i] / ROWS_PER_LANGUAGE * sizes[names[i]], names[i]))
    # Every fifth row is held back; those rows come last.
    held = order[4::5]
    order = [row for i, row in enumerate(order) if i % 5 != 4] + held
    taught = len(order) - len(held)
    shares = np.empty((len(order), BUCKETS), np.float32)
    for place, row in enumerate(order):
        shares[place] = np.frombuffer(sample["shares"][row].as_buffer(), np.float32)
    del sample
    labels = np.array([languages.index(names[row]) for row in order], int)
    table, bias = fit(shares[:taught], labels[:taught], len(languages))
    model = LanguageModel(languages, table, bias)
    if held:
        logits = shares[taught:] @ table + bias
        truth = labels[taught:]
        loss = lambda t: -np.log(softmax(logits * t)[np.arange(len(truth)), truth] + 1e-12).mean()
        # Beyond 8 times as sharp, a few hundred rows can't tell scores apart.
        model.sharpness = min(np.geomspace(0.25, 8, 21), key=loss)
        scores = softmax(logits * model.sharpness)
        right = np.sort(scores.max(axis=1)[scores.argmax(axis=1) == truth])
        if len(right):
            # Mixed texts score lower than any held-back row: leave them half of its margin.
            even = 1 / len(languages)
            model.reject_below = float(even + 0.5 * (right[int(REJECTED_SHARE * len(right))] - even))
    return model


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` (a learned language), ``score`` (0 to 1) and ``accepted``.

    Texts that are null or have no letter, and any text under a model without
    languages, get ``und`` with score 0 and are not accepted.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))

    def predict(column: pa.Array) -> pa.Array:
        sums = _sums(column, model.table)
        scores = model.scores(sums[:, :-1] / np.maximum(sums[:, -1:], 1))
        best = scores.argmax(axis=1) if len(scores) else np.zeros(0, int)
        top = scores.max(axis=1) if len(scores) else np.zeros(0)
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(top), pa.array(top >= model.reject_below)], names=["lang", "score", "accepted"])

    found = F.arrow_udf(predict, "lang string, score double, accepted boolean")(text)
    known = has_letter(text)
    return F.struct(
        F.when(known, found["lang"]).otherwise(UNKNOWN).alias("lang"),
        F.when(known, found["score"]).otherwise(0.0).alias("score"),
        (known & found["accepted"]).alias("accepted"),
    )
