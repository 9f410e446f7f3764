"""Why sales and deliveries develop as they do: backlog, lateness factors, sales drivers and retention.

Each analysis first brings the fact lines down to orders, customers or months with
aggregates that combine map-side; later steps work on these.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoline.functions import flag, join_null_safe, year_month

# Stands for the day on which something that is still open ends.
NEVER = dt.date(9999, 12, 31)


def daily_open_orders(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders under way at the end of each calendar day, those past their scheduled days, and their net sales.

    A line is open from its order date to the day before it ships. The open periods of an
    order's lines may overlap; each adds only the days that earlier ones leave free,
    so an order counts once a day. Days then add up openings and closings: no row is
    ever made per order and day. Lines without a ship date stay open and are also
    counted as undated. Cancelled lines and lines without an order date never count.
    """
    ends = F.coalesce("ship_date", F.lit(NEVER))
    lines = fact.where((F.col("is_cancelled") == 0) & (F.col("order_date") < ends)).withColumn("until", ends)
    due = F.greatest("order_date", F.date_add("order_date", F.col("scheduled_days").cast("int")))
    period = lambda kind, since, holds: F.when(holds, F.struct(F.lit(kind).alias("kind"), since.alias("since"), F.col("until")))
    periods = F.array_compact(
        F.array(
            period("open_orders", F.col("order_date"), F.lit(True)),
            period("overdue_orders", due, F.col("scheduled_days").isNotNull() & (due < F.col("until"))),
            period("undated_orders", F.col("order_date"), F.col("ship_date").isNull()),
        )
    )
    per_order = lines.select("order_id", F.explode(periods).alias("p")).select("order_id", "p.*").distinct()
    earlier = Window.partitionBy("order_id", "kind").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    added = per_order.withColumn("covered", F.max("until").over(earlier)).where(F.col("covered").isNull() | (F.col("until") > F.col("covered")))
    orders = added.select("kind", F.greatest("since", F.coalesce("covered", "since")).alias("since"), "until", F.lit(1).cast("decimal(18,2)").alias("n"))
    money = lines.select(F.lit("open_net").alias("kind"), F.col("order_date").alias("since"), "until", F.col("net_sales").alias("n"))

    # What was open before the calendar starts opens on its first day.
    start = calendar.agg(F.min("date")).first()[0]
    change = F.explode(F.array(F.struct(F.col("since").alias("date"), F.col("n")), F.struct(F.col("until").alias("date"), (-F.col("n")).alias("n"))))
    changes = orders.unionByName(money).select("kind", change.alias("c")).select("kind", F.greatest("c.date", F.lit(start)).alias("date"), "c.n")
    kinds = ("open_orders", "overdue_orders", "undated_orders", "open_net")
    by_day = changes.groupBy("date").agg(*[F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in kinds])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    level = lambda kind: F.coalesce(F.sum(kind).over(so_far), F.lit(0))
    return calendar.select("date").join(by_day, "date", "left").select(
        "date", *[level(k).cast("bigint").alias(k) for k in kinds[:3]], level("open_net").cast("decimal(38,2)").alias("open_net")
    )


def late_delivery_factors(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """How strongly each factor known at order time goes with late delivery, over eligible orders.

    An order counts once under each value found on its lines that aren't cancelled. The
    chi-squared statistic of value by lateness gives the strength from 0 to 1 (Cramér's V
    for two outcomes), less what a factor with so many values would reach by chance.
    """
    lines = fact.where(F.col("is_cancelled") == 0)
    for name, key, columns in (
        ("shipping", "shipping_id", ["shipping_mode"]),
        ("geography", "geography_id", ["market", "region", "country"]),
        ("customer", "customer_id", ["segment"]),
        ("product", "product_id", ["category", "department"]),
    ):
        lines = lines.join(dims[name].select(key, *columns), key, "left")
    lines = lines.withColumns({"order_month": F.month("order_date"), "order_weekday": F.dayofweek("order_date")})
    factors = ("shipping_mode", "market", "region", "country", "payment_type", "segment", "category", "department", "order_month", "order_weekday")
    # Sets skip nulls, but not structs that hold one.
    values = [F.collect_set(F.struct(F.col(f).cast("string").alias("value"))).alias(f) for f in factors]
    orders = lines.groupBy("order_id").agg(F.max(flag(F.col("is_late") == 1)).alias("late"), *values)
    named = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("values")) for f in factors]))
    pairs = orders.select("late", named.alias("f")).select("late", "f.factor", F.explode("f.values").alias("value"))
    counts = pairs.groupBy("factor", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("late").alias("late"))
    whole = Window.partitionBy("factor")
    share = F.sum("late").over(whole) / F.sum("n").over(whole)
    expected = F.col("n") * F.col("share")
    # Both columns of the table together: late and not late miss their expectation by the same number.
    part = F.try_divide((F.col("late") - expected) ** 2, expected * (1 - F.col("share")))
    found = counts.withColumn("share", share).groupBy("factor").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_values"), F.sum("n").cast("bigint").alias("n"), F.sum(part).alias("chi2")
    )
    excess = F.col("chi2") / F.col("n") - F.try_divide(F.col("n_values") - 1, F.col("n") - 1)
    return found.withColumn("strength", F.when(excess < 0, F.lit(0.0)).otherwise(F.sqrt(excess)))


def sales_change_drivers(fact: DataFrame) -> DataFrame:
    """Each month's change in net sales on a year earlier, split into orders, lines per order and value per line.

    The effects build on each other in this order, so they add up to the change.
    """
    month = F.trunc("order_date", "month")
    per_order = fact.where(F.col("order_date").isNotNull()).groupBy(month.alias("month"), "order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("net_sales").alias("net"))
    months = per_order.groupBy("month").agg(
        F.count(F.lit(1)).cast("double").alias("orders"), F.sum("lines").cast("double").alias("lines"), F.sum("net").cast("double").alias("net")
    )
    before = months.select(F.add_months("month", 12).alias("month"), *[F.col(c).alias(f"prev_{c}") for c in ("orders", "lines", "net")])
    per_order_then, per_line_then = F.col("prev_lines") / F.col("prev_orders"), F.col("prev_net") / F.col("prev_lines")
    return months.join(before, "month").select(
        year_month("month").alias("year_month"),
        "net",
        "prev_net",
        ((F.col("orders") - F.col("prev_orders")) * per_order_then * per_line_then).alias("orders_effect"),
        (F.col("orders") * (F.col("lines") / F.col("orders") - per_order_then) * per_line_then).alias("lines_effect"),
        (F.col("lines") * (F.col("net") / F.col("lines") - per_line_then)).alias("value_effect"),
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many buy in each later month, and for how much.

    Cancelled lines and lines without an order date don't count.
    """
    lines = fact.where((F.col("is_cancelled") == 0) & F.col("order_date").isNotNull())
    months = lines.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("net_sales").alias("net"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    cells = (
        join_null_safe(months, first, ["customer_id"])
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"), F.sum("net").cast("double").alias("net"))
    )
    # All customers of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        year_month("cohort").alias("cohort"), "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "net",
    )
