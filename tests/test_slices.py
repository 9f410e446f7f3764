"""Any-slice metrics agree with the fixed reports that compute the same slice."""

from __future__ import annotations

from pyspark.sql import functions as F

from cargoline.operators import reports
from cargoline.operators.measures import summarize
from cargoline.plans.star import star_from_export
from tests.compare import assert_same_rows


def test_slice_by_segment_matches_segment_report(spark, data_dir):
    star = star_from_export(spark, data_dir("odd"))
    measures = ["lines", "orders", "customers", "units", "gross", "net", "profit", "margin"]
    sliced = reports.sliced_metrics(star.fact, star.dims(), by=["segment"], measures=measures)
    fixed = reports.customer_segment_performance(star.fact, star.dim_customer)
    assert_same_rows([tuple(r) for r in sliced.collect()], [tuple(r) for r in fixed.collect()], "segment slice")


def test_slice_with_filters_matches_filtered_facts(spark, data_dir):
    star = star_from_export(spark, data_dir("odd"))
    modes = [r["shipping_mode"] for r in star.dim_shipping.orderBy("shipping_id").limit(2).collect()]
    sliced = reports.sliced_metrics(
        star.fact, star.dims(), by=["year", "payment_type"], filters={"shipping_mode": modes},
        measures=["lines", "eligible", "late", "late_pct"],
    )
    ids = star.dim_shipping.where(F.col("shipping_mode").isin(*modes)).select("shipping_id")
    filtered = star.fact.join(ids, "shipping_id").withColumn("year", F.year("order_date"))
    expected = summarize(filtered, ["year", "payment_type"], ["lines", "eligible", "late", "late_pct"])
    # Years come from the calendar dimension, so order dates outside it have no year in the slice.
    dated = expected.where(F.col("year").between(2015, 2018))
    got = {(r.year, r.payment_type): tuple(r)[2:] for r in sliced.collect()}
    want = {(r.year, r.payment_type): tuple(r)[2:] for r in dated.collect()}
    assert {k: v for k, v in got.items() if k[0] is not None} == want
