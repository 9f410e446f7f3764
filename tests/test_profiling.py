"""Profiling checks whose answers pandas can state directly."""

from __future__ import annotations

import math

import pandas as pd

from cargoline.plans import queries as Q
from cargoline.sources.tables import table_path


def test_column_profile_and_null_counts_match_pandas(spark, data_dir):
    folder = data_dir("odd")
    raw = pd.read_parquet(table_path(folder, "order_export"))
    profile = {r.column_name: (r.data_type, r.non_null) for r in Q.column_profile(spark, folder).collect()}
    assert list(profile) == list(raw.columns)
    for c in raw.columns:
        assert profile[c][1] == int(raw[c].notna().sum()), c
    nulls = {r.column_name: (r.nulls, r.pct_null) for r in Q.null_counts(spark, folder).collect()}
    want = {c: int(raw[c].isna().sum()) for c in raw.columns if raw[c].isna().any()}
    assert {c: v[0] for c, v in nulls.items()} == want
    for c, (n, p) in nulls.items():
        assert math.isclose(p, round(100 * n / len(raw), 2))


def test_distinct_and_duplicates_match_pandas(spark, data_dir):
    folder = data_dir("odd")
    raw = pd.read_parquet(table_path(folder, "order_export"))
    dup = Q.duplicate_row_count(spark, folder).collect()[0].duplicates
    assert dup == len(raw) - len(raw.drop_duplicates())
    key = Q.key_uniqueness(spark, folder).collect()[0]
    assert key.n_rows == len(raw) and key.n_distinct == raw["order_item_id"].nunique(dropna=False)


def test_status_crosstab_is_zero_filled(spark, data_dir):
    folder = data_dir("odd")
    raw = pd.read_parquet(table_path(folder, "order_export"))
    got = {(r.order_status, r.delivery_status): r.n_lines for r in Q.status_crosstab(spark, folder).collect()}
    s, d = raw["order_status"].dropna().unique(), raw["delivery_status"].dropna().unique()
    assert len(got) == len(s) * len(d)
    counts = raw.dropna(subset=["order_status", "delivery_status"]).groupby(["order_status", "delivery_status"]).size()
    for (a, b), n in got.items():
        assert n == int(counts.get((a, b), 0))


def test_approx_reports_meet_their_error_bounds(spark, data_dir):
    from cargoline.plans.star import star_from_export

    folder = data_dir("sf0.01")
    fact = star_from_export(spark, folder).fact.toPandas()
    fact["ym"] = pd.to_datetime(fact["order_date"]).dt.strftime("%Y-%m")
    exact = fact.dropna(subset=["order_date"]).groupby("ym")["customer_id"].nunique()
    for r in Q.approx_distinct_customers_by_month(spark, folder).collect():
        assert abs(r.customers_approx - exact[r.year_month]) <= 0.05 * exact[r.year_month]
    counts = fact.groupby("product_id").size().sort_values(ascending=False)
    top = Q.approx_top_products(spark, folder).collect()
    n = len(fact)
    assert len(top) == 10 and top[0].product_id == counts.index[0]
    for r in top:
        assert abs(r.lines_approx - counts[r.product_id]) <= 0.005 * n
    must = counts[counts > counts.iloc[9] + 0.01 * n].index
    assert set(must) <= {r.product_id for r in top}


def _within_rank(values, v, q, tol=0.01) -> bool:
    """Some position of v in the sorted values lies within tol * n of q * n (one extra for 0- or 1-based counting)."""
    ordered = sorted(values)
    n = len(ordered)
    positions = [i for i, x in enumerate(ordered) if x == v]
    return bool(positions) and any(abs(i - q * n) <= tol * n + 1 for i in positions)


def test_quantile_sketches_meet_their_rank_bounds(spark, data_dir):
    from cargoline.plans.star import star_from_export

    folder = data_dir("sf0.01")
    star = star_from_export(spark, folder)
    fact = star.fact.toPandas()
    modes = dict(star.dim_shipping.select("shipping_id", "shipping_mode").collect())
    lines = fact[(fact.is_cancelled == 0) & fact.delay_days.notna()]
    for r in Q.approx_delay_quantiles(spark, folder).collect():
        delays = lines[lines.shipping_id.map(modes) == r.shipping_mode].delay_days.tolist()
        assert r.n == len(delays)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(delays, v, q), (r.shipping_mode, q, v)
    categories = dict(star.dim_product.select("product_id", "category").collect())
    fact["category"] = fact.product_id.map(categories)
    for r in Q.approx_profit_quantiles(spark, folder).collect():
        group = fact[fact.category == r.category] if r.category is not None else fact[fact.category.isna()]
        profits = [float(p) for p in group.profit.dropna()]
        assert r.n == len(profits)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _within_rank(profits, v, q), (r.category, q, v)
