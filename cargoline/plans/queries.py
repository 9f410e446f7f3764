"""Ready-to-run reports: each takes a session and a folder of source tables.

These functions assemble the plans of :mod:`cargoline.operators` over the
tables in ``data_dir`` and return the result DataFrame without running it.
Reports over clean lines or the star schema read it from
:func:`cargoline.plans.star.built_star`, which writes the star once per
export and reuses it, so each report scans only the columns it needs of
ready tables. A deployment that keeps a catalog warehouse passes
:func:`cargoline.plans.star.star_from_catalog` tables to the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoline.operators import analysis, approx, profiling, reports, updates, warehouse
from cargoline.plans import jobs
from cargoline.plans.star import STAGING_TABLE, built_star, star_from_catalog
from cargoline.schema import ORDER_UPDATES
from cargoline.sources.steps import stream_folder
from cargoline.sources.storage import run_folder
from cargoline.sources.tables import read_catalog, read_export, read_promises, read_updates
from cargoline.streaming.store import BatchStore
from cargoline.streaming.updates import (
    dedup_updates,
    late_rate_by_day,
    read_current_status,
    read_quarantine,
    read_update_stream,
    upsert_current_status,
)

UPDATES_TABLE = "order_updates"

# Raw export profiling.


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(read_export(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_rows(read_export(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(read_export(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(read_export(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_row_count(read_export(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.key_uniqueness(read_export(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_counts(read_export(spark, data_dir))


def columns_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.columns_equal(read_export(spark, data_dir))


def max_abs_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.max_abs_diff(read_export(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(read_export(spark, data_dir))


def delivery_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.delivery_status_counts(read_export(spark, data_dir))


def status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.status_crosstab(read_export(spark, data_dir))


def late_rule_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_rule_crosstab(read_export(spark, data_dir))


def first_distinct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.first_distinct_prices(read_export(spark, data_dir))


def loss_line_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.loss_line_rate(read_export(spark, data_dir))


def whitespace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.whitespace_variants(read_export(spark, data_dir))


# Clean-line checks.


def line_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.line_late_rate(built_star(spark, data_dir).staging)


def timestamp_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.timestamp_sanity(built_star(spark, data_dir).staging)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cleaning_summary(built_star(spark, data_dir).staging)


def order_level_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.order_level_conflicts(built_star(spark, data_dir).staging)


# Star schema tables.


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_star(spark, data_dir).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_star(spark, data_dir).dim_product


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_star(spark, data_dir).dim_geography


def dim_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_star(spark, data_dir).dim_shipping


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return built_star(spark, data_dir).fact


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_customer_history(built_star(spark, data_dir).staging)


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_product_history(read_catalog(spark, data_dir))


def price_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.price_drift_check(built_star(spark, data_dir).staging, read_catalog(spark, data_dir))


def fact_order_lines_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines under the customer and product versions of their time."""
    star = built_star(spark, data_dir)
    return warehouse.fact_order_lines_history(star.fact, star.staging, warehouse.dim_product_history(read_catalog(spark, data_dir)))


# Warehouse validation.


# Delivery service and profit reports.


def service_level_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_level_kpis(built_star(spark, data_dir).fact)


def late_rate_by_shipping_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.late_rate_by_shipping_mode(star.fact, star.dim_shipping)


def promised_vs_actual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.promised_vs_actual_days(star.fact, star.dim_shipping)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_summary(built_star(spark, data_dir).fact)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(built_star(spark, data_dir).fact)


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.period_comparison(star.fact, star.dim_date)


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seasonality(built_star(spark, data_dir).fact)


def lines_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lines_per_order(built_star(spark, data_dir).fact)


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.category_pareto(star.fact, star.dim_product)


def profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.profit_distribution(star.fact, star.dim_product, "category")


def profit_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.profit_distribution(star.fact, star.dim_product, "department")


def profit_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.profit_distribution(star.fact, star.dim_product, "product")


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_effectiveness(built_star(spark, data_dir).fact)


def customer_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.customer_segment_performance(star.fact, star.dim_customer)


def geography_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.geography_performance(star.fact, star.dim_geography)


def margin_vs_service(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.margin_vs_service(star.fact, star.dim_product)


def status_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_delivery_audit(built_star(spark, data_dir).fact)


def sliced_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A standing slice: every measure per market and shipping mode for completed and closed orders."""
    star = built_star(spark, data_dir)
    return reports.sliced_metrics(
        star.fact,
        star.dims(),
        by=["market", "shipping_mode"],
        filters={"order_status": ["COMPLETE", "CLOSED"]},
    )


def late_rate_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.late_rate_by_customer_segment(star.fact, star.dim_customer)


def late_rate_by_market_month(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.late_rate_by_market_month(star.fact, star.dim_geography)


def late_rate_by_mode_region(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.late_rate_by_mode_region(star.fact, star.dim_shipping, star.dim_geography)


def repeat_purchase_after_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_purchase_after_late(built_star(spark, data_dir).fact)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_rfm(built_star(spark, data_dir).fact)


def top_loss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.top_loss_products(star.fact, star.dim_product)


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.delay_distribution(star.fact, star.dim_shipping)


def fraud_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.fraud_rate_by_payment_type(star.fact, star.dim_geography)


def promise_gap_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return reports.promise_gap_by_mode(star.fact, star.dim_geography, star.dim_shipping, read_promises(spark, data_dir))


# Analyses of backlog, lateness, sales and retention.


def daily_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return analysis.daily_open_orders(star.fact, star.dim_date)


def late_delivery_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return analysis.late_delivery_factors(star.fact, star.dims())


def sales_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.sales_change_drivers(built_star(spark, data_dir).fact)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.customer_cohorts(built_star(spark, data_dir).fact)


# Approximate reports.


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(built_star(spark, data_dir).fact)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return approx.approx_delay_quantiles(star.fact, star.dim_shipping)


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    star = built_star(spark, data_dir)
    return approx.approx_profit_quantiles(star.fact, star.dim_product)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(built_star(spark, data_dir).fact)


# Status feed.


def update_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.update_arrival_lag(read_updates(spark, data_dir))


def order_line_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each line reached which status, from its valid feed messages."""
    staging = built_star(spark, data_dir).staging
    checked = updates.check_messages(read_updates(spark, data_dir).dropDuplicates(["update_id"]), updates.known_lines(staging))
    return updates.order_line_lifecycle(updates.valid_messages(checked), staging)



# Jobs that write their outputs under the shared folder and the catalog.


def clean_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, store the lines and a report of the run as tables, and return the lines read back."""
    return jobs.publish_clean_export(spark, read_export(spark, data_dir))


def _loaded_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    run = jobs.clean_export(spark, read_export(spark, data_dir), run_folder(spark, "clean_lines"))
    return jobs.load_staging(spark, jobs.read_clean(spark, run.path))


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, replace the staging table with it, and report row counts."""
    return _loaded_staging(spark, data_dir)


def _staged_from_shared_clean_lines(spark: SparkSession, data_dir: str) -> None:
    # The shared star already holds this export's clean lines as written files.
    jobs.load_staging(spark, built_star(spark, data_dir).staging)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the clean lines and build the warehouse; returns the key check per table."""
    _staged_from_shared_clean_lines(spark, data_dir)
    return jobs.build_star_schema(spark, spark.table(STAGING_TABLE))


def validate_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the export and report every check on it."""
    _staged_from_shared_clean_lines(spark, data_dir)
    jobs.build_star_schema(spark, spark.table(STAGING_TABLE))
    return jobs.validate_star_schema(spark, star_from_catalog(spark))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from export to validated warehouse and service report."""
    return jobs.refresh_warehouse(spark, data_dir)


def export_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines that contradict themselves, with every reason, stored as a table."""
    return jobs.store_line_faults(spark, built_star(spark, data_dir).staging)


# Streams over the status feed, read from the feed table as it lands. A stopped stream resumes when it is called again.


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # Written as a pattern, the path may name a single file or a folder of part files.
    return read_update_stream(spark, f"{data_dir.rstrip('/')}/{{{UPDATES_TABLE}.parquet}}")


def dedup_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct status message once, written by a restartable stream."""
    root = stream_folder(spark, "dedup_order_updates", read_updates(spark, data_dir))
    dedup_updates(_feed_stream(spark, data_dir), f"{root}/messages", f"{root}/checkpoint")
    return spark.read.schema(ORDER_UPDATES).parquet(f"{root}/messages")


def _status_run(spark: SparkSession, data_dir: str) -> tuple[BatchStore, str]:
    root = stream_folder(spark, "order_status", read_updates(spark, data_dir), read_export(spark, data_dir))
    known = updates.known_lines(built_star(spark, data_dir).staging)
    table = upsert_current_status(
        _feed_stream(spark, data_dir), known, f"{root}/current", f"{root}/quarantine", f"{root}/checkpoint"
    )
    return table, f"{root}/quarantine"


def stream_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status per line, upserted by a stream over the feed."""
    store, _ = _status_run(spark, data_dir)
    return read_current_status(store).select(*updates.CURRENT_STATUS_COLUMNS)


def quarantine_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the status stream kept out of the current-status table, with the reason."""
    _, quarantine_dir = _status_run(spark, data_dir)
    return read_quarantine(spark, quarantine_dir)


def stream_late_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery reports and late reports per event day, late messages included."""
    root = stream_folder(spark, "late_rate_by_day", read_updates(spark, data_dir), read_export(spark, data_dir))
    known = updates.known_lines(built_star(spark, data_dir).staging)
    return late_rate_by_day(
        _feed_stream(spark, data_dir), known, read_updates(spark, data_dir), f"{root}/days", f"{root}/checkpoint"
    )


def apply_updates_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, run the status stream, and merge current statuses into the fact table."""
    _staged_from_shared_clean_lines(spark, data_dir)
    jobs.build_star_schema(spark, spark.table(STAGING_TABLE))
    store, _ = _status_run(spark, data_dir)
    return jobs.apply_status_to_fact(spark, read_current_status(store))


# Models.


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipping outcome field, fact lines whose value the status feed has since changed."""
    star = built_star(spark, data_dir)
    current = updates.stream_status(read_updates(spark, data_dir), read_export(spark, data_dir))
    return updates.feed_reconciliation(star.fact, current)
