"""Jobs that write: reruns give the same tables, violations leave the warehouse alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cargoline.plans import jobs
from cargoline.plans.star import STAGING_TABLE, WAREHOUSE_TABLES, star_from_export
from cargoline.sources.storage import run_folder
from cargoline.sources.tables import read_export


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, v) for v in r])


def test_refresh_twice_gives_same_tables_and_checks(spark, data_dir):
    folder = data_dir("sf0.001")
    first = rows(jobs.refresh_warehouse(spark, folder))
    fact_first = rows(spark.table("dw.fact_order_lines"))
    second = rows(jobs.refresh_warehouse(spark, folder))
    assert first == second
    assert rows(spark.table("dw.fact_order_lines")) == fact_first
    checks = dict((r[0], r[1]) for r in first)
    assert checks["fact_key_duplicates"] == 0 and checks["orphan_customer"] == 0
    lazy = star_from_export(spark, folder)
    assert rows(spark.table("dw.dim_geography")) == rows(lazy.dim_geography)
    assert spark.table("reports.late_rate_by_shipping_mode").count() == 5


def test_published_clean_lines_and_report_replace_earlier_ones(spark, data_dir):
    whole = read_export(spark, data_dir("sf0.001"))
    some = whole.where("order_item_id <= 100").dropDuplicates()
    twice = some.unionByName(some.where("order_item_id <= 30"))
    cancelled = F.trim("order_status").isin("CANCELED", "SUSPECTED_FRAUD")
    for export, repeats in ((whole, whole.count() - whole.distinct().count()), (twice, some.where("order_item_id <= 30").count())):
        lines = jobs.publish_clean_export(spark, export)
        report = spark.table(jobs.CLEANING_REPORT_TABLE).collect()
        assert [(r.rows_read, r.rows_written, r.repeats_removed) for r in report] == [(export.count(), lines.count(), repeats)]
        assert report[0].cancelled_lines == export.distinct().where(cancelled).count()
        assert rows(spark.table(jobs.CLEAN_LINES_TABLE)) == rows(lines)


def test_load_staging_counts_and_blank_text(spark, data_dir):
    run = jobs.clean_export(spark, read_export(spark, data_dir("sf0.001")), run_folder(spark, "clean_lines"))
    assert run.rows_read - run.rows_written == run.repeats_removed
    clean = jobs.read_clean(spark, run.path).withColumn("order_city", F.lit(""))
    report = jobs.load_staging(spark, clean).collect()[0]
    assert report.source_rows == report.loaded_rows == run.rows_written
    assert spark.table(STAGING_TABLE).where(F.col("order_city").isNotNull()).count() == 0


def test_merge_into_staging_upserts_and_is_idempotent(spark, data_dir):
    run = jobs.clean_export(spark, read_export(spark, data_dir("sf0.001")), run_folder(spark, "clean_lines"))
    clean = jobs.read_clean(spark, run.path)
    base = clean.where(F.col("order_item_id") <= 600)
    increment = clean.where(F.col("order_item_id") > 400).withColumn(
        "order_status", F.when(F.col("order_item_id") <= 600, F.lit("CLOSED")).otherwise(F.col("order_status"))
    )
    jobs.load_staging(spark, base)
    first = jobs.merge_into_staging(spark, increment)
    total = clean.count()
    assert (first.n_rows, first.n_distinct) == (total, total)
    assert first.matched == increment.where(F.col("order_item_id") <= 600).count()
    assert first.inserted == increment.count() - first.matched
    after_first = rows(spark.table(STAGING_TABLE))
    second = jobs.merge_into_staging(spark, increment)
    assert (second.n_rows, second.inserted) == (total, 0)
    assert rows(spark.table(STAGING_TABLE)) == after_first
    closed = spark.table(STAGING_TABLE).where(F.col("order_item_id").between(401, 600))
    assert closed.where(F.col("order_status") != "CLOSED").count() == 0


def star_rows(spark):
    return {name: rows(spark.table(f"dw.{name}")) for name in WAREHOUSE_TABLES}


def test_update_keeps_numbers_and_equals_a_full_build(spark, data_dir, monkeypatch):
    run = jobs.clean_export(spark, read_export(spark, data_dir("sf0.001")), run_folder(spark, "clean_lines"))
    clean = jobs.read_clean(spark, run.path)
    # Lines 401 to 600 come again, moved to a place that sorts first; their customers and products have other values now.
    moved = F.col("order_item_id") <= 600
    increment = clean.where(F.col("order_item_id") > 400).withColumns(
        {c: F.when(moved, F.lit(f"Aa {c}")).otherwise(F.col(c)) for c in ("market", "customer_city", "product_name", "shipping_mode")}
    )
    jobs.load_staging(spark, clean.where(moved))
    jobs.build_star_schema(spark, spark.table(STAGING_TABLE))
    before = star_rows(spark)
    jobs.merge_into_staging(spark, increment)

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "point_tables", lambda *_: (_ for _ in ()).throw(RuntimeError("catalog is away")))
        with pytest.raises(RuntimeError):
            jobs.update_star_schema(spark, increment)
    assert star_rows(spark) == before

    report = jobs.update_star_schema(spark, increment).collect()
    after = star_rows(spark)
    for name in ("dim_geography", "dim_shipping"):
        # Old members keep their numbers; new ones follow without gaps, in sorted order.
        assert after[name][: len(before[name])] == before[name]
        new = after[name][len(before[name]) :]
        assert new and [r[0] for r in after[name]] == list(range(1, len(after[name]) + 1))
        assert [r[1:] for r in new] == sorted((r[1:] for r in new), key=lambda r: [(v is None, v) for v in r])
    assert {r.geography_id for r in report if not r.is_new} == {r[0] for r in before["dim_geography"]}
    assert sum(r.fact_lines for r in report) == len(after["fact_order_lines"])

    jobs.update_star_schema(spark, increment)
    assert star_rows(spark) == after

    def without_numbers():
        fact = spark.table("dw.fact_order_lines").join(spark.table("dw.dim_geography"), "geography_id").join(spark.table("dw.dim_shipping"), "shipping_id")
        return rows(fact.drop("geography_id", "shipping_id"))

    updated = without_numbers()
    jobs.build_star_schema(spark, spark.table(STAGING_TABLE))
    assert without_numbers() == updated
    assert all(rows(spark.table(f"dw.{name}")) == after[name] for name in ("dim_customer", "dim_product", "dim_date"))
