"""Vector codes and clusters against brute force over whole Python numbers; all vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargoline.llm.centroid_clusters import cluster_vectors
from cargoline.llm.hot_keys import join_facts
from cargoline.llm.vector_codes import encode_vectors, nearest_entry

SCHEMA = "vec_id long, embedding array<double>, label int, id string, v int, code string, cluster int, distance int"


def table(spark, vectors, labels=(0,)):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, v, labels[i % len(labels)], "x", 1, "x", 1, 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def whole(vectors, scale):
    return {i: [math.floor(x * scale) for x in v] for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v)}


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(x, centres):
    return min(range(len(centres)), key=lambda c: (squared(x, centres[c]), c))


def moved(centres, members):
    return [[sum(x) // len(own) for x in zip(*own)] if own else c for c, own in zip(centres, members)]


def odd_vectors(size, large):
    """Ties, repeats, a vector far from the rest and unusable ones among random vectors."""
    rng = random.Random(size + large)
    vectors = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(120)]
    vectors += [vectors[3]] * 6 + [[rng.choice([0.0, 0.5]) for _ in range(size)] for _ in range(60)]
    return vectors + [[float(large)] * size, None, [], [math.nan] * size, [None] * size, [math.inf] + [0.0] * (size - 1), [1e300] * size]


@pytest.mark.parametrize("large", [3, 40_000_000])
def test_clusters_equal_brute_force(spark, large):
    vectors = odd_vectors(8, large)
    x = {i: v for i, v in whole(vectors, 16).items() if max(map(abs, v)) < 1 << 62}
    centres = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]]
    for _ in range(4):
        near = {i: nearest(v, centres) for i, v in x.items()}
        centres = moved(centres, [[x[i] for i in x if near[i] == c] for c in range(5)])
    near = {i: nearest(v, centres) for i, v in x.items()}
    away = {i: squared(x[i], centres[near[i]]) for i in x}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    expected = {(i, near[i], away[i], sum(away[j] for j in x if near[j] == near[i]), sum(away.values()), digest[near[i]]) for i in x}
    found = cluster_vectors(table(spark, vectors), k=5, rounds=4, size=8, scale=16)
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("large", [3, 40_000_000])
def test_codes_equal_brute_force(spark, large):
    vectors, labels = odd_vectors(8, large), [1, None, 2, 1]
    x = {i: [v[:4], v[4:]] for i, v in whole(vectors, 16).items() if max(map(abs, v)) < 1 << 62}
    books = [[x[i][p] for i in sorted(x)[:20]] for p in range(2)]
    for r in range(3):
        code = {i: [nearest(v[p], books[p]) for p in range(2)] for i, v in x.items()}
        if r < 2:
            books = [moved(books[p], [[x[i][p] for i in x if code[i][p] == e] for e in range(20)]) for p in range(2)]
    error = {i: sum(squared(x[i][p], books[p][code[i][p]]) for p in range(2)) for i in x}
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    per_label = lambda i: sum(error[j] for j in x if labels[j % 4] == labels[i % 4])
    expected = {(i, bytes(code[i]).hex(), error[i], per_label(i), digest) for i in x}
    found = encode_vectors(table(spark, vectors, labels), parts=2, entries=20, scale=16)
    assert {tuple(r) for r in found.collect()} == expected


def test_any_guess_leads_to_the_nearest_entry():
    rng = np.random.default_rng(5)
    parts, entries = rng.integers(-9, 9, (500, 3)), rng.integers(-9, 9, (30, 3))
    entries[7] = entries[2]
    away = ((parts[:, None] - entries) ** 2).sum(axis=2)
    for _ in range(5):
        best, least = nearest_entry(parts, entries, rng.integers(0, 30, 500))
        assert (best == away.argmin(axis=1)).all() and (least == away.min(axis=1)).all()


def test_empty_and_single_row_tables(spark):
    none = table(spark, [None, [math.nan] * 16])
    one = table(spark, [[0.5] * 16])
    assert cluster_vectors(none, size=16).count() == encode_vectors(none).count() == encode_vectors(none.where("false")).count() == 0
    assert [r["distance"] for r in cluster_vectors(one, size=16).collect()] == [r["error"] for r in encode_vectors(one).collect()] == [0]


def test_facts_reach_rows_of_hot_and_rare_keys(spark):
    # One key holds a third of the rows, 900 keys hold one each.
    rows = spark.range(1350).select(F.when(F.col("id") < 900, F.col("id")).when(F.col("id") < 1340, F.lit(-1)).alias("k"), "id")
    facts = rows.groupBy("k").agg(F.max("id").alias("top"), F.count("*").alias("n")).where("k is null or k != 5")
    found = {r["id"]: (r["k"], r["top"]) for r in join_facts(rows, facts, "k", "n").collect()}
    assert found == {i: (i, None if i == 5 else i) if i < 900 else (-1, 1339) if i < 1340 else (None, 1349) for i in range(1350)}
