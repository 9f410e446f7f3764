"""Star schema: five dimensions and one fact table built from staging lines.

Dimensions come from grouped aggregates, which Spark combines map-side before
the shuffle, so a product that holds a tenth of all lines costs no more than
any other. Surrogate numbering ranks within markets and adds offsets instead
of sorting the whole dimension in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoline.functions import dense_sorted_ids, number_runs, trim_space
from cargoline.schema import CALENDAR_END, CALENDAR_START, DESTINATION_COLUMNS, GEOGRAPHY_COLUMNS

# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_geography": "geography_id",
    "dim_shipping": "shipping_id",
    "dim_date": "date",
    "fact_order_lines": "line_id",
}


def dim_customer(staging: DataFrame) -> DataFrame:
    """One row per customer; each attribute is its own largest non-null value."""
    # Distinct attribute rows first: maxima of text sort their input, and these are few.
    attributes = staging.select(
        "customer_id", "customer_segment", "customer_city", "customer_state", "customer_country"
    ).distinct()
    return attributes.groupBy("customer_id").agg(
        F.max("customer_segment").alias("segment"),
        F.max("customer_city").alias("city"),
        F.max("customer_state").alias("state"),
        F.max("customer_country").alias("country"),
    )


def dim_product(staging: DataFrame) -> DataFrame:
    """One row per product; name, category, department and price each take their largest value."""
    attributes = staging.select(
        "product_card_id", "product_name", "category_name", "department_name", "product_price"
    ).distinct()
    return attributes.groupBy(F.col("product_card_id").alias("product_id")).agg(
        F.max("product_name").alias("product"),
        F.max("category_name").alias("category"),
        F.max("department_name").alias("department"),
        F.max("product_price").alias("price"),
    )


def dim_geography(staging: DataFrame) -> DataFrame:
    """Distinct destinations, numbered densely in sorted order with nulls last."""
    distinct = staging.select(
        *[F.col(src).alias(dst) for src, dst in zip(DESTINATION_COLUMNS, GEOGRAPHY_COLUMNS)]
    ).distinct()
    return dense_sorted_ids(distinct, GEOGRAPHY_COLUMNS, "geography_id")


def dim_shipping(staging: DataFrame) -> DataFrame:
    """Distinct shipping modes numbered alphabetically, a null mode last."""
    distinct = staging.select("shipping_mode").distinct()
    return dense_sorted_ids(distinct, ["shipping_mode"], "shipping_id")


def with_new_members(dimension: DataFrame, members: DataFrame, id_col: str) -> DataFrame:
    """A numbered dimension with those of ``members`` that it lacks, under the next numbers in sorted order.

    The numbers of ``members`` themselves don't matter. Null equals null.
    """
    columns = [c for c in dimension.columns if c != id_col]
    known = dimension.select(*[F.col(c).alias(f"__{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns])
    new = dense_sorted_ids(members.select(*columns).join(known, same, "left_anti"), columns, id_col)
    last = dimension.agg(F.max(id_col)).first()[0] or 0
    return dimension.unionByName(new.withColumn(id_col, F.col(id_col) + last))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
    )


def fact_order_lines(staging: DataFrame, geography: DataFrame, shipping: DataFrame) -> DataFrame:
    """Staging lines with their destination and shipping keys, dates, labels and measures.

    The key lookups are plain equi-joins, so a line with a null destination
    part or a null mode has no match and is left out. Both dimensions are
    small relative to the lines; adaptive execution broadcasts them once their
    real size is known and keeps a shuffle join otherwise.
    """
    geo = geography.select(
        "geography_id", *[F.col(dst).alias(src) for src, dst in zip(DESTINATION_COLUMNS, GEOGRAPHY_COLUMNS)]
    )
    lines = staging.join(geo, list(DESTINATION_COLUMNS), "inner").join(
        shipping.select("shipping_id", "shipping_mode"), "shipping_mode", "inner"
    )

    def money(c: str) -> F.Column:
        return F.round(F.col(c).cast("decimal(18,2)"), 2).cast("decimal(18,2)")

    return lines.select(
        F.col("order_item_id").alias("line_id"),
        "order_id",
        "customer_id",
        F.col("product_card_id").alias("product_id"),
        "geography_id",
        "shipping_id",
        F.to_date("order_ts").alias("order_date"),
        F.to_date("ship_ts").alias("ship_date"),
        F.col("type").alias("payment_type"),
        "order_status",
        "delivery_status",
        F.col("order_item_quantity").alias("quantity"),
        money("sales").alias("gross_sales"),
        money("order_item_discount").alias("discount"),
        "discount_pct",
        money("order_item_total").alias("net_sales"),
        money("order_profit_per_order").alias("profit"),
        "margin",
        "actual_days",
        "scheduled_days",
        "delay_days",
        "is_late",
        "is_cancelled",
        "is_fraud",
        "is_loss",
    )


def key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Per table: rows, null keys, and repeated non-null keys (non-null minus distinct)."""
    parts = []
    for name, df in tables.items():
        key = F.col(keys[name])
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(key.isNull()).alias("null_keys"),
                (F.count(key) - F.count_distinct(key)).alias("duplicate_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        F.col("n_rows").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        F.col("duplicate_keys").cast("bigint"),
    )


CUSTOMER_ATTRIBUTES = ("customer_segment", "customer_city", "customer_state", "customer_country")


def customer_versions(staging: DataFrame) -> DataFrame:
    """Every line with an order time, its customer's attributes then and the number of their version."""
    lines = staging.where(F.col("order_ts").isNotNull()).select("customer_id", "order_ts", "order_item_id", *CUSTOMER_ATTRIBUTES)
    return number_runs(lines, ["customer_id"], ["order_ts", "order_item_id"], CUSTOMER_ATTRIBUTES, F.to_date("order_ts"), "version")


def dim_customer_history(staging: DataFrame) -> DataFrame:
    """Type 2 customer dimension: one row per run of unchanged segment and home place.

    Lines are ordered by order time then line id within each customer. A new
    version starts wherever the attribute tuple differs from the previous
    line's (null equal to null), including a return to earlier values.
    """
    runs = customer_versions(staging).groupBy("customer_id", "version").agg(
        F.min_by(F.struct(*CUSTOMER_ATTRIBUTES), F.struct("order_ts", "order_item_id")).alias("__a"),
        F.min("order_ts").alias("valid_from"),
    )
    per_customer = Window.partitionBy("customer_id").orderBy("version")
    return runs.select(
        "customer_id",
        F.col("version").cast("int").alias("version"),
        F.col("__a.customer_segment").alias("segment"),
        F.col("__a.customer_city").alias("city"),
        F.col("__a.customer_state").alias("state"),
        F.col("__a.customer_country").alias("country"),
        "valid_from",
        F.lead("valid_from").over(per_customer).alias("valid_to"),
        F.lead("version").over(per_customer).isNull().alias("is_current"),
    )


def dim_product_history(catalog: DataFrame) -> DataFrame:
    """Type 2 product dimension from the catalog with gap-free, non-overlapping ranges.

    Each version ends the day before the next one starts; the catalog's own
    end dates are ignored because some of them overlap.
    """
    by_start = Window.partitionBy("product_card_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(by_start)
    return catalog.select(
        F.col("product_card_id").alias("product_id"),
        F.row_number().over(by_start).cast("int").alias("version"),
        "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"),
        trim_space("product_name").alias("product_name"),
        trim_space("category_name").alias("category_name"),
        trim_space("department_name").alias("department_name"),
        F.col("product_price").alias("price"),
        F.col("product_status").alias("status"),
        nxt.isNull().alias("is_current"),
    )


def fact_order_lines_history(fact: DataFrame, staging: DataFrame, product_history: DataFrame) -> DataFrame:
    """Fact lines with the customer and product versions that were valid when they were ordered.

    A line belongs to the customer version whose run contains it; its order time alone
    could not tell versions apart that start together. The product version is the
    latest that started on or before the order date. A line without such a version
    stays, with nulls. ``staging`` holds the clean lines that the fact table came from.
    """
    customer = customer_versions(staging).select(
        F.col("order_item_id").alias("line_id"),
        F.col("version").cast("int").alias("customer_version"),
        *[F.col(c).alias(c.removeprefix("customer_")) for c in CUSTOMER_ATTRIBUTES],
    )
    product = product_history.select(
        F.col("product_id").alias("__product"), F.col("version").alias("product_version"), "valid_from", "valid_to",
        F.col("category_name").alias("category"), F.col("price").alias("list_price"),
    )
    valid = (F.col("valid_from") <= F.col("order_date")) & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to")))
    lines = fact.select("line_id", "order_date", "customer_id", "product_id", "net_sales", "profit")
    return (
        lines.join(product, (F.col("product_id") == F.col("__product")) & valid, "left")
        .join(customer, "line_id", "left")
        .select(
            "line_id", "order_date", "customer_id", "customer_version", "segment", "city", "state", "country",
            "product_id", "product_version", "category", "list_price", "net_sales", "profit",
        )
    )


def price_drift_check(staging: DataFrame, catalog: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare each line's unit price with the catalog price valid on its order date.

    A line's version is the catalog row of its product with the latest start
    on or before the order date. The catalog is turned into half-open ranges
    [start, next start), so each line matches at most one range in a join with
    the catalog. Spark broadcasts it while it is small, so the lines stay in place.
    """
    by_start = Window.partitionBy("product_card_id").orderBy("valid_from")
    ranges = catalog.select(
        F.col("product_card_id").alias("__pid"),
        F.col("valid_from").alias("__from"),
        F.lead("valid_from").over(by_start).alias("__until"),
        F.col("product_price").alias("__catalog_price"),
    )
    lines = staging.select("product_card_id", F.to_date("order_ts").alias("__date"), "product_price")
    cond = (
        (lines["product_card_id"] == F.col("__pid"))
        & (F.col("__from") <= lines["__date"])
        & (F.col("__until").isNull() | (lines["__date"] < F.col("__until")))
    )
    matched = lines.join(ranges, cond, "left")
    diff = F.abs(F.col("product_price") - F.col("__catalog_price"))
    has_version = F.col("__pid").isNotNull()
    return matched.groupBy(F.col("product_card_id").alias("product_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(~has_version).cast("bigint").alias("no_version_lines"),
        F.count_if(has_version & (diff > F.lit(tolerance))).cast("bigint").alias("mismatched_lines"),
        F.max(F.when(has_version, diff)).alias("max_abs_diff"),
    )
