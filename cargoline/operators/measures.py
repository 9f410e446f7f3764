"""Shared commercial and service measures over fact lines.

Commercial measures are sums over lines. Service measures are counted per
order: an order is eligible when one of its lines is not cancelled, and late
when one of those lines is late. Both start with one aggregation per (group,
order), which Spark combines map-side. For plain grouping the second step
sums those order rows; for a rollup it counts distinct orders instead, which
stays exact at every level, so subtotals are recomputed rather than summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.functions import flag, join_null_safe, pct, round_half_up

COMMERCIAL = ("lines", "orders", "customers", "units", "gross", "discount", "net", "profit", "margin", "loss_lines")
SERVICE = ("eligible", "late", "on_time", "late_pct")
ALL_MEASURES = COMMERCIAL + SERVICE



def _line_sums() -> dict[str, Column]:
    """Line-level sums carried through the order-grain step."""
    return {
        "lines": F.count(F.lit(1)),
        "units": F.sum("quantity"),
        "gross": F.sum("gross_sales"),
        "discount": F.sum("discount"),
        "net": F.sum("net_sales"),
        "profit": F.sum("profit"),
        "loss_lines": F.sum("is_loss"),
    }


def money(c: Column) -> Column:
    """An exact decimal sum shown as a double."""
    return c.cast("double")


def margin(profit: Column, net: Column) -> Column:
    """Profit over net sales, 4 decimals, null when net is 0."""
    return round_half_up(F.try_divide(profit.cast("double"), net.cast("double")), 4)


def _needs(measures: Sequence[str]) -> set[str]:
    need = set(measures)
    if "margin" in need:
        need |= {"profit", "net"}
    if "on_time" in need or "late_pct" in need:
        need |= {"eligible", "late"}
    return need


def summarize(
    fact: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = ALL_MEASURES,
    rollup: bool = False,
) -> DataFrame:
    """One row per group of ``keys`` (or per rollup level) with the requested measures.

    ``keys`` name columns of ``fact``; add derived keys with ``withColumn``
    first. With ``rollup`` the result also has subtotal rows and a ``__gid``
    column holding Spark's grouping id of the row.
    """
    unknown = set(measures) - set(ALL_MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    need = _needs(measures)
    names = list(keys)
    out = _rollup_measures(fact, names, need) if rollup else _grouped_measures(fact, names, need)

    derived = {}
    for k in ("gross", "discount", "net", "profit"):
        if k in need:
            derived[k] = money(F.col(k))
    if "margin" in need:
        derived["margin"] = margin(F.col("profit"), F.col("net"))
    if "on_time" in need:
        derived["on_time"] = F.col("eligible") - F.col("late")
    if "late_pct" in need:
        derived["late_pct"] = pct("late", "eligible", 2)
    out = out.withColumns(derived)
    extra = ["__gid"] if rollup else []
    return out.select(*names, *[m for m in measures], *extra)


def _order_flags() -> list[Column]:
    eligible_line = F.col("is_cancelled") == 0
    return [
        F.max(flag(eligible_line)).alias("__eligible"),
        F.max(flag(eligible_line & (F.col("is_late") == 1))).alias("__late"),
    ]


def _line_sum_columns(need: set[str]) -> list[Column]:
    out = []
    for k in ("lines", "units", "loss_lines"):
        if k in need:
            out.append(F.sum(k).cast("bigint").alias(k))
    for k in ("gross", "discount", "net", "profit"):
        if k in need:
            out.append(F.sum(k).alias(k))
    return out


def _grouped_measures(fact: DataFrame, names: list[str], need: set[str]) -> DataFrame:
    """Plain grouping: one row per (group, order) first, so orders and flagged orders are sums.

    Distinct customers are a single distinct aggregate joined on the group
    keys; no aggregation needs Spark's multi-distinct expansion.
    """
    pre = [v.alias(k) for k, v in _line_sums().items() if k in need] + _order_flags()
    per_order = fact.groupBy(*names, "order_id").agg(*pre)
    final = _line_sum_columns(need)
    if "orders" in need:
        final.append(F.count(F.lit(1)).cast("bigint").alias("orders"))
    if "eligible" in need:
        final.append(F.sum("__eligible").cast("bigint").alias("eligible"))
    if "late" in need:
        final.append(F.sum("__late").cast("bigint").alias("late"))
    if not final:
        final.append(F.count(F.lit(1)).alias("__orders"))
    out = per_order.groupBy(*names).agg(*final)
    if "customers" in need:
        customers = fact.groupBy(*names).agg(F.count_distinct("customer_id").cast("bigint").alias("customers"))
        if names:
            out = join_null_safe(out, customers, names, "left")
        else:
            # Both sides are one row: join them on a constant key.
            out = out.withColumn("__all", F.lit(0)).join(customers.withColumn("__all", F.lit(0)), "__all").drop("__all")
    return out


def _rollup_measures(fact: DataFrame, names: list[str], need: set[str]) -> DataFrame:
    """Rollup: distinct counts over (group, order, customer) rows stay exact at every level."""
    pre = [v.alias(k) for k, v in _line_sums().items() if k in need] + _order_flags()
    per_order = fact.groupBy(*names, "order_id", "customer_id").agg(*pre)
    final = _line_sum_columns(need)
    if "orders" in need:
        final.append(F.count_distinct("order_id").cast("bigint").alias("orders"))
    if "customers" in need:
        final.append(F.count_distinct("customer_id").cast("bigint").alias("customers"))
    if "eligible" in need:
        final.append(F.count_distinct(F.when(F.col("__eligible") == 1, F.col("order_id"))).cast("bigint").alias("eligible"))
    if "late" in need:
        final.append(F.count_distinct(F.when(F.col("__late") == 1, F.col("order_id"))).cast("bigint").alias("late"))
    final.append(F.grouping_id().alias("__gid"))
    return per_order.rollup(*names).agg(*final)
