"""Column expressions and distributed helpers against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from cargoline.functions import (
    cumulative_counts,
    dense_sorted_ids,
    normalize_space,
    parse_minute_timestamp,
    round_half_even,
    trim_space,
)
from cargoline.operators.profiling import exact_quantiles


def test_round_half_even_matches_numpy(spark):
    values = [20.125, 8.345, 2.675, -0.004, 0.005, 1.005, 59.99000168, -2.5e-3, 1234.5650000001, 0.0, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in values]
    assert all(str(g) != "-0.0" for g in got)


def test_normalize_space_handles_unicode_white_space(spark):
    # Made-up labels with tabs, no-break spaces, separators and line breaks.
    values = ["  Cameras ", "San  Juan", "a  b", "x\t\ny", "\x1c lead", "ok", "", "   ", None, " em "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_space("v")).collect()]
    assert got == [None if v is None else " ".join(v.split()) for v in values]
    trimmed = [r[0] for r in df.select(trim_space("v")).collect()]
    assert trimmed == [None if v is None else v.strip() for v in values]


def test_parse_minute_timestamp(spark):
    cases = {
        "1/4/2015 7:05": dt.datetime(2015, 1, 4, 7, 5),
        "12/31/2017 23:59": dt.datetime(2017, 12, 31, 23, 59),
        "01/04/2015 07:05": dt.datetime(2015, 1, 4, 7, 5),
        "31/12/2017 25:00": None,
        "2/30/2016 1:00": None,
        "1/4/2015 7:5": None,
        "2015-01-04 07:05": None,
        " 1/4/2015 7:05": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = dict(df.select("v", parse_minute_timestamp("v").alias("t")).collect())
    assert got == cases
    assert dict(df.select(parse_minute_timestamp("v").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_cumulative_counts_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(2000):
            v = 7 if rng.random() < 0.33 else rng.randint(-50, 500)  # a third of rows share one value
            rows.append((g, float(v) if rng.random() > 0.01 else None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): (r.n, r.cum_n, r.total_n) for r in cumulative_counts(df, "v", ["g"], n_buckets=16).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        for v in set(vals):
            want = (vals.count(v), sum(1 for x in vals if x <= v), len(vals))
            assert got[(g, v)] == want
    ungrouped = cumulative_counts(df, "v").collect()
    assert max(r.cum_n for r in ungrouped) == sum(1 for _, v in rows if v is not None)


def test_dense_sorted_ids_follow_sorted_order_with_nulls_last(spark):
    rng = random.Random(5)
    combos = {(rng.choice(["M1", "M2", None, "Ávila", "Zurich"]), rng.choice(["r1", "r2", None]), rng.randint(0, 30))
              for _ in range(400)}
    df = spark.createDataFrame(sorted(combos, key=str), "a string, b string, c int")
    got = {(r.a, r.b, r.c): r.id for r in dense_sorted_ids(df, ["a", "b", "c"], "id").collect()}

    def key(row):
        # Nulls after all values; strings by code point.
        return tuple((x is None, x if x is not None else 0) for x in row)

    want = {row: i + 1 for i, row in enumerate(sorted(combos, key=key))}
    assert got == want


def test_exact_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(11)
    data = {"x": rng.normal(size=1001), "y": np.round(rng.exponential(size=40), 1), "z": np.array([4.0])}
    rows = [(k, float(v)) for k, arr in data.items() for v in arr]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    for k, arr in data.items():
        want = np.percentile(arr, [25, 50, 75], method="linear")
        assert np.allclose(got[k], want, rtol=1e-12, atol=1e-12), (k, got[k], want)


def test_year_month_and_flags(spark):
    from cargoline.functions import flag, pct, year_month

    df = spark.createDataFrame([(dt.date(2017, 11, 3), 1, 3), (None, None, 0)], "d date, x int, n int")
    rows = df.select(year_month("d").alias("ym"), flag(F.col("x") == 1).alias("f"), pct("x", "n").alias("p")).collect()
    assert [tuple(r) for r in rows] == [("2017-11", 1, 33.33), (None, 0, None)]
