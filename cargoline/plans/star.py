"""The star schema as one object: staging lines, five dimensions and the fact table.

A :class:`Star` is either assembled lazily from an export (every table is a
plan over the same scan, so Catalyst prunes each report down to the columns it
reads) or read from the catalog tables a warehouse build wrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cargoline.operators import cleaning, warehouse
from cargoline.schema import CALENDAR_END, CALENDAR_START
from cargoline.sources.steps import finished_step, input_fingerprint, record_step
from cargoline.sources.storage import run_folder, write_parquet_all
from cargoline.sources.tables import read_export

STAGING_TABLE = "staging.order_lines"
WAREHOUSE_NAMESPACE = "dw"
WAREHOUSE_TABLES = ("dim_customer", "dim_product", "dim_geography", "dim_shipping", "dim_date", "fact_order_lines")


@dataclass(frozen=True)
class Star:
    staging: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_geography: DataFrame
    dim_shipping: DataFrame
    dim_date: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The six warehouse tables by name."""
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_geography": self.dim_geography,
            "dim_shipping": self.dim_shipping,
            "dim_date": self.dim_date,
            "fact_order_lines": self.fact,
        }

    def dims(self) -> dict[str, DataFrame]:
        """Dimensions under the short names the reports use."""
        return {
            "customer": self.dim_customer,
            "product": self.dim_product,
            "geography": self.dim_geography,
            "shipping": self.dim_shipping,
            "date": self.dim_date,
        }


def star_from_staging(
    staging: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    attributes: DataFrame | None = None,
) -> Star:
    """Build all six warehouse tables as plans over the staging lines.

    Dimensions take distinct values or maxima, which repeated copies of a line
    cannot change, so ``attributes`` may supply the same lines before repeats
    are removed; the dimensions then skip that shuffle and combine map-side.
    """
    spark = staging.sparkSession
    source = staging if attributes is None else attributes
    geography = warehouse.dim_geography(source)
    shipping = warehouse.dim_shipping(source)
    return Star(
        staging=staging,
        dim_customer=warehouse.dim_customer(source),
        dim_product=warehouse.dim_product(source),
        dim_geography=geography,
        dim_shipping=shipping,
        dim_date=warehouse.dim_date(spark, start, end),
        fact=warehouse.fact_order_lines(staging, geography, shipping),
    )


def staging_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines straight from the export in ``data_dir``."""
    return cleaning.clean_order_lines(read_export(spark, data_dir))


def star_from_export(spark: SparkSession, data_dir: str) -> Star:
    """The star schema as plans over the export in ``data_dir``."""
    raw = read_export(spark, data_dir)
    return star_from_staging(
        cleaning.clean_order_lines(raw), attributes=cleaning.clean_order_lines(raw, keep_repeats=True)
    )


# Stars opened by this process, by folder; a written star folder never changes.
_opened: dict[str, Star] = {}


def star_from_folder(spark: SparkSession, root: str) -> Star:
    """The star schema written under ``root`` by :func:`built_star`."""
    if root in _opened and _opened[root].fact.sparkSession is spark:
        return _opened[root]
    t = {name: spark.read.parquet(f"{root}/{name}") for name in ("staging", *WAREHOUSE_TABLES)}
    _opened[root] = Star(
        staging=t["staging"],
        dim_customer=t["dim_customer"],
        dim_product=t["dim_product"],
        dim_geography=t["dim_geography"],
        dim_shipping=t["dim_shipping"],
        dim_date=t["dim_date"],
        fact=t["fact_order_lines"],
    )
    return _opened[root]


def write_star(spark: SparkSession, data_dir: str) -> str:
    """Build the star schema of the export in ``data_dir`` into a new folder and record it.

    The clean lines are written first; the dimensions read those written
    lines, and the fact table joins them with the written dimensions.
    """
    raw = read_export(spark, data_dir)
    key = input_fingerprint(raw)
    root = run_folder(spark, "star")
    cleaning.clean_order_lines(raw).write.mode("errorifexists").parquet(f"{root}/staging")
    # Dimensions read the written clean lines: the text work is already done.
    staging = spark.read.parquet(f"{root}/staging")
    write_parquet_all(
        {
            f"{root}/dim_customer": warehouse.dim_customer(staging),
            f"{root}/dim_product": warehouse.dim_product(staging),
            f"{root}/dim_geography": warehouse.dim_geography(staging),
            f"{root}/dim_shipping": warehouse.dim_shipping(staging),
            f"{root}/dim_date": warehouse.dim_date(spark),
        }
    )
    geography = spark.read.parquet(f"{root}/dim_geography")
    shipping = spark.read.parquet(f"{root}/dim_shipping")
    fact = warehouse.fact_order_lines(staging, geography, shipping)
    fact.write.mode("errorifexists").parquet(f"{root}/fact_order_lines")
    record_step(spark, key, "star", root)
    return root


def built_star(spark: SparkSession, data_dir: str) -> Star:
    """The star schema of the export in ``data_dir``, written once and then reused.

    Reports share one build per export: the clean lines, dimensions and fact
    table are written under the shared folder and recorded in the step log,
    keyed by the export's fingerprint (files, sizes, times, rows and this
    code). Later reports read the Parquet tables, pruned to the columns they
    need. A build that stops before it is recorded is simply done again.
    """
    root = finished_step(spark, input_fingerprint(read_export(spark, data_dir)), "star")
    if root is None:
        root = write_star(spark, data_dir)
    return star_from_folder(spark, root)


def star_from_catalog(spark: SparkSession, namespace: str = WAREHOUSE_NAMESPACE, staging: str = STAGING_TABLE) -> Star:
    """The star schema as written by a warehouse build."""
    t = {name: spark.table(f"{namespace}.{name}") for name in WAREHOUSE_TABLES}
    return Star(
        staging=spark.table(staging),
        dim_customer=t["dim_customer"],
        dim_product=t["dim_product"],
        dim_geography=t["dim_geography"],
        dim_shipping=t["dim_shipping"],
        dim_date=t["dim_date"],
        fact=t["fact_order_lines"],
    )
