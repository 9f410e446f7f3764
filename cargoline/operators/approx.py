"""Approximate reports: sketches where an exact answer would cost a shuffle of every value.

Distinct customers use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries; both merge map-side, so a group's size never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoline.functions import year_month

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact lines and estimated distinct customers per order month."""
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("year_month", year_month("order_date"))
    return dated.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_approx"),
    )


def approx_delay_quantiles(fact: DataFrame, shipping: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of delay per shipping mode, non-cancelled lines."""
    lines = fact.where((F.col("is_cancelled") == 0) & F.col("delay_days").isNotNull())
    lines = lines.join(shipping.select("shipping_id", "shipping_mode"), "shipping_id", "left")
    out = lines.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return out.select(
        "shipping_mode",
        "n",
        *[F.col("__q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_profit_quantiles(fact: DataFrame, product: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """10th, 50th and 90th percentile of line profit per product category."""
    lines = fact.where(F.col("profit").isNotNull()).join(product.select("product_id", "category"), "product_id", "left")
    out = lines.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(F.col("profit").cast("double"), [0.1, 0.5, 0.9], accuracy).alias("__q"),
    )
    return out.select(
        "category",
        "n",
        *[F.col("__q")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))],
    )


def approx_top_products(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most lines.

    Per-product counts combine map-side, so they cost no more than a sketch
    and are exact; the top ``n`` is taken per partition and then merged.
    """
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("lines_approx"))
    return counts.orderBy(F.col("lines_approx").desc(), F.col("product_id").asc()).limit(n)
