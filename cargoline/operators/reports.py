"""Business reports over the star schema: delivery service and profit.

Every report is a grouped aggregate over fact lines, joined only to the
dimensions it names. Grouped results are small, so the few windows here run
over them, never over lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoline.functions import (
    cumulative_counts,
    flag,
    join_null_safe,
    pct,
    round_half_up,
    year_month,
)
from cargoline.operators.measures import ALL_MEASURES, margin, summarize
from cargoline.schema import DELIVERY_OUTCOMES, DISCOUNT_BAND_EDGES, OPEN_STATUSES, RECENCY_REFERENCE_DATE


def _with_dim(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Fact lines with some dimension columns; lines without a match keep nulls."""
    return fact.join(dim.select(key, *cols), key, "left")


def service_level_kpis(fact: DataFrame) -> DataFrame:
    """Orders, eligible, late and on-time orders and the late rate, counted by unique order."""
    return summarize(fact, [], ["orders", "eligible", "late", "on_time", "late_pct"])


def late_rate_by_shipping_mode(fact: DataFrame, shipping: DataFrame) -> DataFrame:
    """Service level per shipping mode plus a ``Total`` row recomputed over all lines."""
    lines = _with_dim(fact, shipping, "shipping_id", ["shipping_mode"])
    out = summarize(lines, ["shipping_mode"], ["eligible", "late", "late_pct"], rollup=True)
    label = F.when(F.col("__gid") == 1, F.lit("Total")).otherwise(F.col("shipping_mode"))
    ordered = out.orderBy("__gid", "shipping_mode")
    return ordered.select(label.alias("shipping_mode"), "eligible", "late", "late_pct")


def promised_vs_actual_days(fact: DataFrame, shipping: DataFrame) -> DataFrame:
    """Eligible orders per shipping mode, promised days and actual days."""
    lines = _with_dim(fact.where(F.col("is_cancelled") == 0), shipping, "shipping_id", ["shipping_mode"])
    out = lines.groupBy("shipping_mode", "scheduled_days", "actual_days").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders")
    )
    return out.withColumn("is_late", flag(F.col("actual_days") > F.col("scheduled_days")))


def executive_summary(fact: DataFrame) -> DataFrame:
    """One row of headline commercial and service measures."""
    return summarize(
        fact,
        [],
        ["lines", "orders", "customers", "units", "gross", "discount", "net", "profit", "margin", "loss_lines",
         "eligible", "late", "late_pct"],
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Commercial and service measures per order month."""
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("year_month", year_month("order_date"))
    return summarize(
        dated,
        ["year_month"],
        ["lines", "orders", "customers", "units", "gross", "net", "profit", "margin", "eligible", "late", "late_pct"],
    )


def _monthly_money(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("year_month", year_month("order_date"))
    return dated.groupBy("year_month").agg(
        F.sum("net_sales").cast("double").alias("net_sales"),
        F.sum("profit").cast("double").alias("profit"),
    )


def period_comparison(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Net sales and profit per calendar month against the previous month and a year earlier."""
    months = calendar.select("year_month").distinct()
    joined = months.join(_monthly_money(fact), "year_month", "left").select(
        "year_month",
        F.coalesce("net_sales", F.lit(0.0)).alias("net_sales"),
        F.coalesce("profit", F.lit(0.0)).alias("profit"),
    )
    # The calendar has one row per month, so this window sees a few dozen rows.
    w = Window.orderBy("year_month")
    out = joined.select(
        "year_month",
        "net_sales",
        "profit",
        F.lag("net_sales", 1).over(w).alias("prev_net"),
        F.lag("profit", 1).over(w).alias("prev_profit"),
        F.lag("net_sales", 12).over(w).alias("yoy_net"),
        F.lag("profit", 12).over(w).alias("yoy_profit"),
    )
    return out.withColumns(
        {
            "mom_pct": pct(F.col("net_sales") - F.col("prev_net"), "prev_net", 2),
            "yoy_pct": pct(F.col("net_sales") - F.col("yoy_net"), "yoy_net", 2),
        }
    )


def seasonality(fact: DataFrame) -> DataFrame:
    """Mean monthly net sales per calendar month, indexed to the mean over all months."""
    monthly = _monthly_money(fact).withColumn("month", F.substring("year_month", 6, 2).cast("int"))
    per_month = monthly.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_months"),
        F.avg("net_sales").alias("avg_net_sales"),
        F.sum("net_sales").alias("__sum"),
    )
    # Twelve rows at most.
    everything = Window.partitionBy(F.lit(0))
    overall = F.sum("__sum").over(everything) / F.sum("n_months").over(everything)
    return per_month.select(
        "month",
        (F.floor((F.col("month") - 1) / 3) + 1).cast("int").alias("quarter"),
        "n_months",
        "avg_net_sales",
        pct("avg_net_sales", overall, 2).alias("season_index"),
    )


def lines_per_order(fact: DataFrame) -> DataFrame:
    """Lines, orders and lines per order per order month."""
    dated = fact.where(F.col("order_date").isNotNull()).withColumn("year_month", year_month("order_date"))
    out = summarize(dated, ["year_month"], ["lines", "orders"])
    return out.withColumn("ratio", round_half_up(F.try_divide(F.col("lines").cast("double"), F.col("orders")), 4))


def category_pareto(fact: DataFrame, product: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """Profit concentration by category: rank, share, running share, and the core set."""
    lines = _with_dim(fact, product, "product_id", ["category"])
    per_cat = lines.groupBy("category").agg(F.sum("profit").alias("__profit"))
    # One row per category: the ranking window runs over a small grouped table.
    order = Window.orderBy(F.col("__profit").desc(), F.col("category").asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("__profit").over(Window.partitionBy(F.lit(0)))
    ranked = per_cat.select(
        "category",
        F.col("__profit").cast("double").alias("profit"),
        F.row_number().over(order).cast("int").alias("rank"),
        F.try_divide(F.col("__profit").cast("double"), total.cast("double")).alias("share"),
        F.try_divide(F.sum("__profit").over(running).cast("double"), total.cast("double")).alias("cum_share"),
    )
    return ranked.withColumn("in_core", (F.col("cum_share") - F.col("share")) < F.lit(cutoff))


def profit_distribution(fact: DataFrame, product: DataFrame, by: str) -> DataFrame:
    """Gains, losses, loss lines, profit, net and margin per product attribute ``by``."""
    lines = _with_dim(fact, product, "product_id", ["category", "department", "product"])
    keys = ["product_id", "product"] if by == "product" else [by]
    p = F.col("profit")
    out = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(p > 0, p)), F.lit(0)).alias("__gains"),
        F.coalesce(F.sum(F.when(p < 0, p)), F.lit(0)).alias("__losses"),
        F.sum("is_loss").cast("bigint").alias("loss_lines"),
        F.sum("net_sales").alias("__net"),
    )
    return out.select(
        *keys,
        "lines",
        F.col("__gains").cast("double").alias("gains"),
        F.col("__losses").cast("double").alias("losses"),
        "loss_lines",
        (F.col("__gains") + F.col("__losses")).cast("double").alias("profit"),
        F.col("__net").cast("double").alias("net"),
        margin(F.col("__gains") + F.col("__losses"), F.col("__net")).alias("margin"),
    )


def discount_band(discount_pct: Column, edges: Sequence[float] = DISCOUNT_BAND_EDGES) -> Column:
    """'0', then '(a,b]' bands between the edges, then '>last'; null stays null."""
    band = F.when(discount_pct == edges[0], F.lit(str(edges[0])))
    for lo, hi in zip(edges[:-1], edges[1:]):
        band = band.when((discount_pct > lo) & (discount_pct <= hi), F.lit(f"({lo},{hi}]"))
    return band.when(discount_pct > edges[-1], F.lit(f">{edges[-1]}"))


def discount_effectiveness(fact: DataFrame) -> DataFrame:
    """Volume, sales, profit and margin per discount band."""
    banded = fact.withColumn("band", discount_band(F.col("discount_pct")))
    return summarize(banded, ["band"], ["lines", "orders", "units", "gross", "discount", "net", "profit", "margin"])


def customer_segment_performance(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Commercial measures per customer segment."""
    lines = _with_dim(fact, customer, "customer_id", ["segment"])
    return summarize(lines, ["segment"], ["lines", "orders", "customers", "units", "gross", "net", "profit", "margin"])


_GEO_LEVELS = {0: "country", 1: "region", 3: "market", 7: "total"}


def geography_performance(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Commercial measures per market, region and country, with subtotals and a grand total."""
    lines = _with_dim(fact, geography, "geography_id", ["market", "region", "country"])
    out = summarize(
        lines, ["market", "region", "country"], ["lines", "orders", "customers", "net", "profit", "margin"], rollup=True
    )
    level = F.lit(None).cast("string")
    for gid, name in _GEO_LEVELS.items():
        level = F.when(F.col("__gid") == gid, F.lit(name)).otherwise(level)
    return out.select(level.alias("level"), "market", "region", "country", "lines", "orders", "customers", "net",
                      "profit", "margin")


def margin_vs_service(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Margin beside the late rate per category, both over non-cancelled lines."""
    lines = _with_dim(fact.where(F.col("is_cancelled") == 0), product, "product_id", ["category"])
    out = summarize(lines, ["category"], ["lines", "net", "profit", "margin", "eligible", "late", "late_pct"])
    return out.select(
        "category", "lines", "net", "profit", "margin",
        F.col("eligible").alias("orders"), F.col("late").alias("late_orders"), "late_pct",
    )


def status_delivery_audit(fact: DataFrame) -> DataFrame:
    """Orders per order status and delivery status, flagging open orders with a delivery outcome."""
    out = fact.groupBy("order_status", "delivery_status").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders")
    )
    inconsistent = F.col("order_status").isin(*OPEN_STATUSES) & F.col("delivery_status").isin(*DELIVERY_OUTCOMES)
    return out.withColumn("is_inconsistent", F.coalesce(inconsistent, F.lit(False)))


# Dimension that provides each slicer column, with the fact key that reaches it.
SLICER_COLUMNS = {
    "segment": ("customer", "customer_id"),
    "city": ("customer", "customer_id"),
    "state": ("customer", "customer_id"),
    "country": ("customer", "customer_id"),
    "product": ("product", "product_id"),
    "category": ("product", "product_id"),
    "department": ("product", "product_id"),
    "market": ("geography", "geography_id"),
    "region": ("geography", "geography_id"),
    "shipping_mode": ("shipping", "shipping_id"),
    "year": ("date", "order_date"),
    "quarter": ("date", "order_date"),
    "month": ("date", "order_date"),
    "year_month": ("date", "order_date"),
}


def sliced_metrics(
    fact: DataFrame,
    dims: Mapping[str, DataFrame],
    by: Sequence[str] = (),
    filters: Mapping[str, Sequence[object]] | None = None,
    measures: Sequence[str] = ALL_MEASURES,
) -> DataFrame:
    """Any measure under any dimension filter and grouping.

    ``by`` and the keys of ``filters`` are fact columns (such as
    ``payment_type`` or ``order_status``) or dimension columns listed in
    ``SLICER_COLUMNS``; each filter keeps the listed values. Only the
    dimensions that are named get joined. Destination country and city are
    reached as ``geo_country``, ``geo_state`` and ``geo_city``.
    """
    filters = dict(filters or {})
    wanted = list(dict.fromkeys([*by, *filters]))
    lines = fact
    joined: dict[str, list[str]] = {}
    geo_aliases = {"geo_country": "country", "geo_state": "state", "geo_city": "city"}
    for col in wanted:
        if col in fact.columns:
            continue
        if col in geo_aliases:
            joined.setdefault("geography", []).append(col)
        elif col in SLICER_COLUMNS:
            joined.setdefault(SLICER_COLUMNS[col][0], []).append(col)
        else:
            raise ValueError(f"unknown slicer column {col!r}")
    keys_of = {"customer": "customer_id", "product": "product_id", "geography": "geography_id",
               "shipping": "shipping_id"}
    for dim_name, cols in joined.items():
        dim = dims[dim_name]
        if dim_name == "date":
            dim = dim.withColumnRenamed("date", "order_date")
            lines = lines.join(dim.select("order_date", *cols), "order_date", "left")
        elif dim_name == "geography":
            picked = [F.col(geo_aliases.get(c, c)).alias(c) for c in cols]
            lines = lines.join(dim.select("geography_id", *picked), "geography_id", "left")
        else:
            lines = lines.join(dim.select(keys_of[dim_name], *cols), keys_of[dim_name], "left")
    for col, values in filters.items():
        lines = lines.where(F.col(col).isin(*values))
    return summarize(lines, list(by), measures)


def late_rate_by_customer_segment(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Service level by unique order per customer segment, to see whether some buyers wait longer."""
    lines = _with_dim(fact, customer, "customer_id", ["segment"])
    return summarize(lines, ["segment"], ["orders", "eligible", "late", "on_time", "late_pct"])


def late_rate_by_market_month(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Service level per destination market and order month."""
    lines = _with_dim(fact.where(F.col("order_date").isNotNull()), geography, "geography_id", ["market"])
    lines = lines.withColumn("year_month", year_month("order_date"))
    return summarize(lines, ["market", "year_month"], ["eligible", "late", "late_pct"])


def late_rate_by_mode_region(fact: DataFrame, shipping: DataFrame, geography: DataFrame) -> DataFrame:
    """Service level and mean delay per shipping mode and destination region."""
    lines = _with_dim(fact, shipping, "shipping_id", ["shipping_mode"])
    lines = _with_dim(lines, geography, "geography_id", ["region"])
    service = summarize(lines, ["shipping_mode", "region"], ["eligible", "late", "late_pct"])
    delay = lines.groupBy("shipping_mode", "region").agg(
        round_half_up(F.avg(F.when(F.col("is_cancelled") == 0, F.col("delay_days"))), 2).alias("avg_delay_days")
    )
    return join_null_safe(service, delay, ["shipping_mode", "region"], "left")


def repeat_purchase_after_late(fact: DataFrame, window_days: int = 90) -> DataFrame:
    """Repeat-purchase rate within ``window_days`` of a customer's first delivered order, late vs on time."""
    orders = fact.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max(flag(F.col("is_cancelled") == 0)).alias("eligible"),
        F.max(flag((F.col("is_cancelled") == 0) & (F.col("is_late") == 1))).alias("late"),
    )
    first = (
        orders.where((F.col("eligible") == 1) & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min_by(F.struct("order_date", "order_id", "late"), F.struct("order_date", "order_id")).alias("f"))
        .select("customer_id", F.col("f.order_date").alias("first_date"), F.col("f.late").alias("first_order_late"))
    )
    later = orders.where(F.col("order_date").isNotNull()).select("customer_id", F.col("order_date").alias("d"))
    repeaters = (
        first.join(later, "customer_id")
        .where((F.col("d") > F.col("first_date")) & (F.col("d") <= F.date_add("first_date", window_days)))
        .select("customer_id")
        .distinct()
        .withColumn("repeat", F.lit(1))
    )
    scored = first.join(repeaters, "customer_id", "left")
    per_group = scored.groupBy("first_order_late").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count("repeat").cast("bigint").alias("repeat_customers"),
    )
    both = fact.sparkSession.range(2).select(F.col("id").cast("int").alias("first_order_late"))
    out = both.join(per_group, "first_order_late", "left").select(
        "first_order_late",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("repeat_customers", F.lit(0)).cast("bigint").alias("repeat_customers"),
    )
    return out.withColumn("repeat_pct", pct("repeat_customers", "customers", 2))


def customer_rfm(fact: DataFrame, reference_date: dt.date = RECENCY_REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-to-5 scores.

    A score is ceil(5 * c), where c is the share of customers whose value is at
    most this customer's. The shares come from exact distributed cumulative
    counts, not from a window over all customers.
    """
    lines = fact.where((F.col("is_cancelled") == 0) & F.col("order_date").isNotNull())
    per_customer = lines.groupBy("customer_id").agg(
        F.datediff(F.lit(reference_date), F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_id").cast("bigint").alias("frequency"),
        F.sum("net_sales").cast("double").alias("monetary"),
    )
    long = per_customer.select(
        "customer_id",
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("measure"), (-F.col("recency_days")).cast("double").alias("value")),
                F.struct(F.lit("f").alias("measure"), F.col("frequency").cast("double").alias("value")),
                F.struct(F.lit("m").alias("measure"), F.col("monetary").alias("value")),
            )
        ).alias("kv"),
    ).select("customer_id", "kv.measure", "kv.value")
    shares = cumulative_counts(long, "value", ["measure"])
    scored = long.join(shares, ["measure", "value"], "left").select(
        "customer_id",
        "measure",
        F.ceil(F.lit(5.0) * F.col("cum_n") / F.col("total_n")).cast("int").alias("score"),
    )
    wide = scored.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("score"))).alias(f"{m}_score") for m in ("r", "f", "m")]
    )
    out = per_customer.join(wide, "customer_id")
    return out.withColumn("rfm", F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score"))


def top_loss_products(fact: DataFrame, product: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products that lose the most on loss-making lines."""
    p = F.col("profit")
    per_product = fact.groupBy("product_id").agg(
        F.sum(F.when(p < 0, p)).alias("__loss"),
        F.count_if(p < 0).cast("bigint").alias("loss_lines"),
        F.sum(p).alias("__total"),
    )
    top = per_product.where(F.col("loss_lines") > 0).orderBy(F.col("__loss").asc(), F.col("product_id").asc()).limit(n)
    named = top.join(product.select("product_id", "product"), "product_id", "left")
    w = Window.orderBy(F.col("__loss").asc(), F.col("product_id").asc())
    return named.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "product",
        "loss_lines",
        F.col("__loss").cast("double").alias("loss_total"),
        F.col("__total").cast("double").alias("profit_total"),
    )


def delay_distribution(fact: DataFrame, shipping: DataFrame) -> DataFrame:
    """Share and cumulative share of non-cancelled lines per delay, per shipping mode."""
    lines = fact.where((F.col("is_cancelled") == 0) & F.col("delay_days").isNotNull())
    lines = _with_dim(lines, shipping, "shipping_id", ["shipping_mode"])
    counts = lines.groupBy("shipping_mode", "delay_days").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    # One row per (mode, delay value): a few dozen rows per mode.
    mode = Window.partitionBy("shipping_mode")
    upto = mode.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("lines").over(mode)
    return counts.select(
        "shipping_mode",
        "delay_days",
        "lines",
        round_half_up(F.col("lines") / total, 4).alias("share"),
        round_half_up(F.sum("lines").over(upto) / total, 4).alias("cum_share"),
    )


def fraud_rate_by_payment_type(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Share of orders flagged as suspected fraud per payment type and market."""
    lines = _with_dim(fact, geography, "geography_id", ["market"])
    fraud = F.col("is_fraud") == 1
    out = lines.groupBy("payment_type", "market").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct(F.when(fraud, F.col("order_id"))).cast("bigint").alias("fraud_orders"),
        F.coalesce(F.sum(F.when(fraud, F.col("net_sales"))), F.lit(0)).cast("double").alias("fraud_net"),
    )
    return out.select("payment_type", "market", "orders", "fraud_orders",
                      pct("fraud_orders", "orders", 2).alias("fraud_pct"), "fraud_net")


def promise_gap_by_mode(
    fact: DataFrame, geography: DataFrame, shipping: DataFrame, promises: DataFrame
) -> DataFrame:
    """Actual delivery days against the commercial promise valid on the order date.

    The promise table holds a few rows per market and mode. Spark broadcasts it
    while it is small, so lines are matched to it without being shuffled by market
    and mode, which would put every line of a busy market in one task.
    """
    lines = fact.where(F.col("is_cancelled") == 0)
    lines = _with_dim(lines, geography, "geography_id", ["market"])
    lines = _with_dim(lines, shipping, "shipping_id", ["shipping_mode"])
    prom = promises.select(
        F.col("market").alias("__p_market"),
        F.col("shipping_mode").alias("__p_mode"),
        F.col("valid_from").alias("__p_from"),
        F.col("valid_to").alias("__p_to"),
        "promised_days",
    )
    cond = (
        (F.col("market") == F.col("__p_market"))
        & (F.col("shipping_mode") == F.col("__p_mode"))
        & (F.col("__p_from") <= F.col("order_date"))
        & (F.col("__p_to").isNull() | (F.col("order_date") <= F.col("__p_to")))
    )
    matched = lines.join(prom, cond, "left")
    order = F.col("order_id")
    lacking = F.col("promised_days").isNull() | F.col("actual_days").isNull()
    out = matched.groupBy("market", "shipping_mode").agg(
        F.count_distinct(order).cast("bigint").alias("orders"),
        F.count_distinct(F.when(lacking, order)).cast("bigint").alias("no_promise_orders"),
        F.count_distinct(F.when(F.col("is_late") == 1, order)).cast("bigint").alias("late_vs_schedule"),
        F.count_distinct(F.when(F.col("actual_days") > F.col("promised_days"), order)).cast("bigint").alias(
            "late_vs_promise"
        ),
    )
    return out.withColumn("late_vs_promise_pct", pct("late_vs_promise", "orders", 2))
