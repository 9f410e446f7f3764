"""Jobs that write: clean files, the staging table, the warehouse and its checks.

Every job writes to a new folder and switches readers to it only when the
write is complete (see :mod:`cargoline.sources.catalog`). Running a job again,
or after a stop at any point, replaces its outputs with the same content and
never appends to an earlier output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoline.operators import cleaning, reports, updates, validation, warehouse
from cargoline.plans.star import STAGING_TABLE, WAREHOUSE_NAMESPACE, WAREHOUSE_TABLES, Star, star_from_catalog
from cargoline.schema import CLEAN_COLUMNS, GEOGRAPHY_COLUMNS, ORDER_EXPORT
from cargoline.sources.catalog import new_locations, point_tables, replace_tables, table_location
from cargoline.sources.csv import infer_types, read_text_csv
from cargoline.sources.steps import finished_step, input_fingerprint, record_step
from cargoline.sources.storage import new_run_id, run_folder, write_parquet_all
from cargoline.sources.tables import read_export

CHECK_REPORT_TABLE = "audit.star_schema_checks"
SHIPPING_REPORT_TABLE = "reports.late_rate_by_shipping_mode"
LINE_FAULTS_TABLE = "audit.export_line_faults"
RAW_EXPORT_TABLE = "staging.order_export"
CLEAN_LINES_TABLE = "staging.clean_order_lines"
CLEANING_REPORT_TABLE = "audit.cleaning_run"


class KeyViolation(RuntimeError):
    """A warehouse table has a null or repeated primary key."""


@dataclass(frozen=True)
class CleanRun:
    path: str
    rows_read: int
    rows_written: int
    repeats_removed: int
    cancelled_lines: int


def clean_schema(spark: SparkSession) -> StructType:
    """Types of the clean lines, taken from the cleaning plan itself."""
    return cleaning.clean_order_lines(spark.createDataFrame([], ORDER_EXPORT)).schema


def clean_export(spark: SparkSession, export: DataFrame, out_root: str) -> CleanRun:
    """Clean the export and write the lines to a new folder under ``out_root``.

    The report counts rows in the export and in the written folder; both
    counts read little more than Parquet footers and one column.
    """
    path = f"{out_root.rstrip('/')}/{new_run_id()}"
    cleaning.clean_order_lines(export).write.mode("errorifexists").parquet(path)
    read_n = export.count()
    written = spark.read.parquet(path).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("is_cancelled"), F.lit(0)).alias("cancelled")
    ).collect()[0]
    return CleanRun(path, read_n, written["n"], read_n - written["n"], written["cancelled"])


def publish_clean_export(spark: SparkSession, export: DataFrame) -> DataFrame:
    """Clean the export, make the clean lines and the run's report the current tables, and return the lines.

    ``CLEAN_LINES_TABLE`` and ``CLEANING_REPORT_TABLE`` (one row: rows read and written,
    repeats removed, cancelled lines, and the folder) replace those of the run before, together.
    """
    run = clean_export(spark, export, run_folder(spark, "clean_lines"))
    report = spark.createDataFrame(
        [(run.rows_read, run.rows_written, run.repeats_removed, run.cancelled_lines, run.path)],
        "rows_read long, rows_written long, repeats_removed long, cancelled_lines long, path string",
    )
    locations = new_locations(spark, [CLEANING_REPORT_TABLE, CLEAN_LINES_TABLE]) | {CLEAN_LINES_TABLE: run.path}
    report.write.mode("errorifexists").parquet(locations[CLEANING_REPORT_TABLE])
    point_tables(spark, locations)
    return read_clean(spark, run.path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Clean lines read back from a folder written by :func:`clean_export`."""
    return spark.read.schema(clean_schema(spark)).parquet(path).select(*CLEAN_COLUMNS)


def blank_text_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become null in every string column."""
    strings = [c for c, t in df.dtypes if t == "string"]
    return df.withColumns({c: F.when(F.col(c) != F.lit(""), F.col(c)) for c in strings})


def load_staging(spark: SparkSession, clean: DataFrame, table: str = STAGING_TABLE) -> DataFrame:
    """Replace the staging table with the clean lines; returns source and loaded row counts."""
    replace_tables(spark, {table: blank_text_to_null(clean)})
    return validation.load_row_check(clean, spark.table(table))


def build_star_schema(
    spark: SparkSession, staging: DataFrame, namespace: str = WAREHOUSE_NAMESPACE
) -> DataFrame:
    """Build the six warehouse tables, check their keys, and only then replace them.

    The tables are written once, to new folders that no reader sees; keys are
    checked on those files, and the catalog entries move to the new folders
    only if every key is present and unique. On a violation the job fails and
    the previous warehouse stays in place. The fact table is built from the
    staged geography and shipping dimensions, so its keys match them exactly.
    """
    dims = {
        "dim_customer": warehouse.dim_customer(staging),
        "dim_product": warehouse.dim_product(staging),
        "dim_geography": warehouse.dim_geography(staging),
        "dim_shipping": warehouse.dim_shipping(staging),
        "dim_date": warehouse.dim_date(spark),
    }
    return _replace_star(spark, dims, lambda geography, shipping: warehouse.fact_order_lines(staging, geography, shipping), namespace)


def _replace_star(
    spark: SparkSession, dims: Mapping[str, DataFrame], fact: Callable[[DataFrame, DataFrame], DataFrame], namespace: str
) -> DataFrame:
    """Write all six tables, check their keys on the written files, then switch readers to them.

    ``fact`` makes the fact table from the written geography and shipping dimensions.
    """
    locations = new_locations(spark, [f"{namespace}.{name}" for name in WAREHOUSE_TABLES])
    folder = {name: locations[f"{namespace}.{name}"] for name in WAREHOUSE_TABLES}
    write_parquet_all({folder[name]: df for name, df in dims.items()})
    tables = {name: spark.read.parquet(folder[name]) for name in dims}
    fact(tables["dim_geography"], tables["dim_shipping"]).write.mode("errorifexists").parquet(folder["fact_order_lines"])
    tables["fact_order_lines"] = spark.read.parquet(folder["fact_order_lines"])
    report = warehouse.key_violations(tables)
    rows = report.collect()
    bad = [r for r in rows if r["null_keys"] or r["duplicate_keys"]]
    if bad:
        raise KeyViolation(f"primary keys violated, warehouse left unchanged: {[r.asDict() for r in bad]}")
    point_tables(spark, locations)
    return spark.createDataFrame(rows, report.schema)


def update_star_schema(
    spark: SparkSession, increment: DataFrame, staging_table: str = STAGING_TABLE, namespace: str = WAREHOUSE_NAMESPACE
) -> DataFrame:
    """Bring the warehouse up to date with the clean lines of a later export.

    ``staging_table`` must hold the increment already (see :func:`merge_into_staging`).
    Surrogate keys that were given out stay, also those that no line needs any more;
    new destinations and shipping modes get the next numbers. Fact lines whose id is in
    the increment are replaced. Customers and products are worked out again only where
    the increment or a replaced line names them. All six tables change together, or none
    does. Updating again with the same increment changes nothing.

    Returns the updated destinations, with ``is_new`` and the fact lines of each.
    """
    old = {name: spark.read.parquet(table_location(spark, f"{namespace}.{name}")) for name in WAREHOUSE_TABLES}
    increment = blank_text_to_null(increment)
    staging = spark.read.parquet(table_location(spark, staging_table))
    old_fact = old["fact_order_lines"]
    replaced = old_fact.join(increment.select(F.col("order_item_id").alias("line_id")), "line_id", "left_semi")

    def attributes(name: str, build: Callable[[DataFrame], DataFrame], key: str, staging_key: str) -> DataFrame:
        touched = increment.select(F.col(staging_key).alias(key)).union(replaced.select(key)).distinct()
        lines = staging.join(touched.withColumnRenamed(key, staging_key), staging_key, "left_semi")
        return old[name].join(touched, key, "left_anti").unionByName(build(lines))

    dims = {
        "dim_customer": attributes("dim_customer", warehouse.dim_customer, "customer_id", "customer_id"),
        "dim_product": attributes("dim_product", warehouse.dim_product, "product_id", "product_card_id"),
        "dim_geography": warehouse.with_new_members(old["dim_geography"], warehouse.dim_geography(increment), "geography_id"),
        "dim_shipping": warehouse.with_new_members(old["dim_shipping"], warehouse.dim_shipping(increment), "shipping_id"),
        "dim_date": warehouse.dim_date(spark),
    }

    def fact(geography: DataFrame, shipping: DataFrame) -> DataFrame:
        kept = old_fact.join(increment.select(F.col("order_item_id").alias("line_id")), "line_id", "left_anti")
        return kept.unionByName(warehouse.fact_order_lines(increment, geography, shipping))

    _replace_star(spark, dims, fact, namespace)
    lines = spark.table(f"{namespace}.fact_order_lines").groupBy("geography_id").agg(F.count(F.lit(1)).alias("fact_lines"))
    known = old["dim_geography"].select("geography_id", F.lit(False).alias("is_new"))
    return (
        spark.table(f"{namespace}.dim_geography")
        .join(known, "geography_id", "left")
        .join(lines, "geography_id", "left")
        .select("geography_id", *GEOGRAPHY_COLUMNS, F.coalesce("is_new", F.lit(True)).alias("is_new"), F.coalesce("fact_lines", F.lit(0)).alias("fact_lines"))
    )


def validate_star_schema(spark: SparkSession, star: Star, report_table: str = CHECK_REPORT_TABLE) -> DataFrame:
    """Run every warehouse check, store the report as a table, and return it."""
    report = validation.check_report(star.staging, star.fact, star.dims())
    replace_tables(spark, {report_table: report})
    return spark.table(report_table)


def store_line_faults(spark: SparkSession, clean: DataFrame, table: str = LINE_FAULTS_TABLE) -> DataFrame:
    """List the clean lines' faults in a table of their own and return it; the lines stay as they are."""
    replace_tables(spark, {table: validation.export_line_faults(clean)})
    return spark.table(table)


def load_raw_export(spark: SparkSession, path: str, table: str = RAW_EXPORT_TABLE) -> DataFrame:
    """Write a delivered CSV export as a table with the types that its values have; returns these types.

    One row per column: its name, ``data_type`` and ``non_null``, the number of values present.
    """
    text = read_text_csv(spark, path)
    types = infer_types(text)
    replace_tables(spark, {table: text.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind, _ in types])})
    return spark.createDataFrame(types, "column_name string, data_type string, non_null bigint")


def refresh_warehouse(spark: SparkSession, export_dir: str, resume_key: str | None = None) -> DataFrame:
    """Export to validated warehouse and shipping-mode report, resumable after a stop.

    Steps: clean files, staging table, six warehouse tables (behind the key
    check), the check report and the service report. Each finished step leaves
    a record in an append-only step log under the shared folder, keyed by the
    export's fingerprint; a run started again after a stop reuses the clean
    files it already wrote and rebuilds the tables from them, so no output is
    appended twice.
    """
    export = read_export(spark, export_dir)
    key = resume_key or input_fingerprint(export)
    clean_path = finished_step(spark, key, "clean")
    if clean_path is None:
        clean_path = clean_export(spark, export, run_folder(spark, "clean_lines")).path
        record_step(spark, key, "clean", clean_path)
    load_staging(spark, read_clean(spark, clean_path))
    build_star_schema(spark, spark.table(STAGING_TABLE))
    star = star_from_catalog(spark)
    checks = validate_star_schema(spark, star)
    replace_tables(spark, {SHIPPING_REPORT_TABLE: reports.late_rate_by_shipping_mode(star.fact, star.dim_shipping)})
    return checks


@dataclass(frozen=True)
class MergeResult:
    base_rows: int
    increment_rows: int
    matched: int
    inserted: int
    n_rows: int
    n_distinct: int


def merge_into_staging(
    spark: SparkSession, increment: DataFrame, table: str = STAGING_TABLE, key: str = "order_item_id"
) -> MergeResult:
    """Upsert ``increment`` into ``table`` by line id: matched lines replaced, new ones inserted.

    The merged table is written to a new folder and the table is switched to
    it in one catalog step, so a failure midway leaves the table unchanged.
    Merging the same increment twice gives the same table.
    """
    base = spark.read.parquet(table_location(spark, table))
    inc = blank_text_to_null(increment.select(*base.columns))
    kept = base.join(inc.select(key), key, "left_anti")
    replace_tables(spark, {table: kept.unionByName(inc)})
    # Line ids are unique in both, so the counts of the three tables tell the rest.
    base_rows, increment_rows = base.count(), inc.count()
    after = spark.table(table).agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d")).collect()[0]
    inserted = after["n"] - base_rows
    return MergeResult(base_rows, increment_rows, increment_rows - inserted, inserted, after["n"], after["d"])


def apply_status_to_fact(
    spark: SparkSession, current: DataFrame, fact_table: str = f"{WAREHOUSE_NAMESPACE}.fact_order_lines"
) -> DataFrame:
    """Merge each line's current status into the fact table; returns the changed fields per line.

    The merged fact table goes to a new folder and the catalog switches to it
    in one step; if anything fails first, the fact table is unchanged.
    """
    before = spark.read.parquet(table_location(spark, fact_table))
    merged = updates.apply_updates_to_fact(before, current)
    replace_tables(spark, {fact_table: merged.drop("updated").select(*before.columns)})
    return merged.select(
        "line_id", "order_status", "delivery_status", "actual_days", "ship_date", "delay_days",
        "is_late", "is_cancelled", "is_fraud", "updated",
    )
