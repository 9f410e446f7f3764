"""Profiling and data-quality checks over the raw export and the clean lines.

Each check is one distributed aggregate that returns a small DataFrame. Checks
over many columns compute all of them in one pass and unpivot the one-row
result, instead of scanning the table once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.functions import cumulative_counts, flag, normalize_space, round_half_up

# Raw columns profiled by the fixed checks below.
DISTINCT_COUNT_COLUMNS = ("order_id", "customer_id", "customer_city", "order_city")
COPY_ID_PAIRS = (
    ("order_customer_id", "customer_id"),
    ("product_category_id", "category_id"),
    ("order_item_cardprod_id", "product_card_id"),
)
COPY_MONEY_PAIRS = (
    ("benefit_per_order", "order_profit_per_order"),
    ("order_item_product_price", "product_price"),
    ("sales_per_customer", "order_item_total"),
)
DESCRIBED_COLUMNS = (
    "sales",
    "order_item_discount_rate",
    "order_item_total",
    "order_profit_per_order",
    "product_price",
    "longitude",
)
ORDER_LEVEL_FIELDS = (
    "customer_id",
    "order_ts",
    "ship_ts",
    "shipping_mode",
    "scheduled_days",
    "actual_days",
    "order_status",
    "delivery_status",
    "type",
    "market",
    "order_region",
    "order_country",
    "order_state",
    "order_city",
)


def _missing(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    col = F.col(f"`{c}`")
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _unpivot_row(row: DataFrame, names: Sequence[str], prefix: str, value_name: str) -> DataFrame:
    """Turn a one-row frame with columns ``prefix + name`` into (column_name, value) rows."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"{prefix}{n}").alias(value_name)) for n in names])
    )
    return row.select(stacked.alias("kv")).select("kv.column_name", f"kv.{value_name}")


def table_shape(raw: DataFrame) -> DataFrame:
    """Rows and columns of the table."""
    return raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(len(raw.columns)).cast("int").alias("n_columns"),
    )


def preview_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest line id, a few columns as stored."""
    return (
        raw.select("order_item_id", "order_id", F.col("order_date").alias("order_date_text"), "shipping_mode", "sales")
        .orderBy("order_item_id")
        .limit(n)
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Every column with its type and its count of values that are not null (nor NaN)."""
    names = raw.columns
    row = raw.agg(*[F.count_if(~_missing(raw, c)).alias(f"__nn_{c}") for c in names])
    types = raw.sparkSession.createDataFrame(
        [(i, c, t) for i, (c, t) in enumerate(raw.dtypes)], "pos int, column_name string, data_type string"
    )
    counts = _unpivot_row(row, names, "__nn_", "non_null")
    return (
        types.join(counts, "column_name")
        .orderBy("pos")
        .select("column_name", "data_type", F.col("non_null").cast("bigint"))
    )


def null_counts(raw: DataFrame) -> DataFrame:
    """Columns with missing values: how many, and their percentage of all rows."""
    names = raw.columns
    row = raw.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(_missing(raw, c)).alias(f"__na_{c}") for c in names])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"__na_{n}").alias("nulls")) for n in names])
    )
    long = row.select("__rows", stacked.alias("kv")).select("kv.column_name", "kv.nulls", "__rows")
    return long.where(F.col("nulls") > 0).select(
        "column_name",
        F.col("nulls").cast("bigint"),
        round_half_up(F.col("nulls") * 100.0 / F.col("__rows"), 2).alias("pct_null"),
    )


def duplicate_row_count(raw: DataFrame) -> DataFrame:
    """Rows minus distinct rows over all columns; null equals null."""
    groups = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def key_uniqueness(raw: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Whether ``key`` identifies a row; a null counts as one value."""
    k = F.col(key)
    out = raw.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        (F.count_distinct(k) + F.max(flag(k.isNull()))).cast("bigint").alias("n_distinct"),
    )
    return out.select(
        F.lit(key).alias("column_name"),
        "n_rows",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
    ).withColumn("is_unique", F.col("n_rows") == F.col("n_distinct"))


def distinct_counts(raw: DataFrame, cols: Sequence[str] = DISTINCT_COUNT_COLUMNS) -> DataFrame:
    """Exact distinct non-null values per column, text compared as stored."""
    row = raw.agg(*[F.count_distinct(c).alias(f"__d_{c}") for c in cols])
    return _unpivot_row(row, cols, "__d_", "n_distinct").withColumn("n_distinct", F.col("n_distinct").cast("bigint"))


def columns_equal(raw: DataFrame, pairs: Sequence[tuple[str, str]] = COPY_ID_PAIRS) -> DataFrame:
    """Whether each pair of columns has one type and equal values on every row (null equals null)."""
    types = dict(raw.dtypes)
    aggs = []
    for left, right in pairs:
        if types[left] == types[right]:
            aggs.append(F.coalesce(F.bool_and(F.col(left).eqNullSafe(F.col(right))), F.lit(True)).alias(f"{left}|{right}"))
        else:
            aggs.append(F.lit(False).alias(f"{left}|{right}"))
    row = raw.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(a).alias("left_col"), F.lit(b).alias("right_col"), F.col(f"`{a}|{b}`").alias("is_equal"))
                for a, b in pairs
            ]
        )
    )
    return row.select(stacked.alias("kv")).select("kv.left_col", "kv.right_col", "kv.is_equal")


def max_abs_diff(raw: DataFrame, pairs: Sequence[tuple[str, str]] = COPY_MONEY_PAIRS) -> DataFrame:
    """Largest absolute difference of each pair of money columns over rows where both are present."""
    row = raw.agg(*[F.max(F.abs(F.col(a) - F.col(b))).alias(f"{a}|{b}") for a, b in pairs])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("left_col"), F.lit(b).alias("right_col"), F.col(f"`{a}|{b}`").cast("double").alias("max_diff")
                )
                for a, b in pairs
            ]
        )
    )
    return row.select(stacked.alias("kv")).select("kv.left_col", "kv.right_col", "kv.max_diff")


def exact_quantiles(long: DataFrame, group_col: str, value_col: str, qs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation, per group, without holding a group in one task.

    For quantile q over n values the position is q * (n - 1) from 0; the
    result interpolates between the order statistics at floor and ceil of it.
    The order statistics are read off distributed cumulative counts, all
    quantiles in one aggregation. Columns are ``q0``, ``q1``, ... in the order
    of ``qs``.
    """
    cum = cumulative_counts(long, value_col, [group_col])

    def holds(rank: Column) -> Column:
        # A value with n rows and cumulative count c holds ranks c - n .. c - 1.
        return ((F.col("cum_n") - F.col("n")) <= rank) & (rank < F.col("cum_n"))

    aggs = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("total_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when(holds(lo), F.col(value_col))).alias(f"__lo{i}"),
            F.max(F.when(holds(hi), F.col(value_col))).alias(f"__hi{i}"),
            F.max(pos - lo).alias(f"__frac{i}"),
        ]
    picked = cum.groupBy(group_col).agg(*aggs)
    return picked.select(
        group_col,
        *[
            (F.col(f"__lo{i}") + (F.col(f"__hi{i}") - F.col(f"__lo{i}")) * F.col(f"__frac{i}")).alias(f"q{i}")
            for i in range(len(qs))
        ],
    )


def describe_numeric(raw: DataFrame, cols: Sequence[str] = DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column."""
    long = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias(
            "kv"
        )
    ).select("kv.column_name", "kv.v")
    long = long.where(~F.isnan("v") | F.col("v").isNull())
    basic = long.groupBy("column_name").agg(
        F.count("v").cast("bigint").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quant = exact_quantiles(long, "column_name", "v", [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )
    names = raw.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "pos int, column_name string")
    out = names.join(basic, "column_name", "left").join(quant, "column_name", "left").orderBy("pos")
    return out.select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value of ``col`` as stored, most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .orderBy(F.col("n").desc(), F.col("value").asc())
    )


def delivery_status_counts(raw: DataFrame) -> DataFrame:
    """Rows per non-null delivery status, most frequent first."""
    return value_counts(raw, "delivery_status")


def status_crosstab(raw: DataFrame) -> DataFrame:
    """Rows for every pair of order status and delivery status, zero when the pair never occurs.

    Statuses are compared as stored, so labels that differ only in case stay
    apart; null statuses on either side are left out.
    """
    counts = raw.groupBy("order_status", "delivery_status").agg(F.count(F.lit(1)).alias("n_lines"))
    # One row that lists the few delivery labels, set beside every order status.
    labels = counts.agg(F.collect_set("delivery_status").alias("labels"))
    statuses = counts.where("order_status is not null").select("order_status").distinct()
    pairs = statuses.join(F.broadcast(labels)).select("order_status", F.explode("labels").alias("delivery_status"))
    return pairs.join(counts, ["order_status", "delivery_status"], "left").select(
        "order_status", "delivery_status", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")
    )


def late_rule_crosstab(raw: DataFrame) -> DataFrame:
    """Per delivery label (null included): rows the day-count rule calls late and not late."""
    late = F.col("days_for_shipping_real") > F.col("days_for_shipment_scheduled")
    return raw.groupBy("delivery_status").agg(
        F.count_if(~F.coalesce(late, F.lit(False))).cast("bigint").alias("not_late"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late"),
    )


def first_distinct_prices(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct raw prices by the smallest line id that carries each."""
    return (
        raw.where(F.col("product_price").isNotNull())
        .groupBy(F.col("product_price").alias("value"))
        .agg(F.min("order_item_id").alias("first_line_id"))
        .orderBy("first_line_id", "value")
        .limit(n)
    )


def loss_line_rate(raw: DataFrame) -> DataFrame:
    """Percent of rows with negative raw profit; a null profit is not a loss."""
    return raw.agg(
        round_half_up(F.avg(flag(F.col("order_profit_per_order") < 0)) * 100.0, 1).alias("loss_pct")
    )


def line_late_rate(clean: DataFrame) -> DataFrame:
    """Eligible lines, late lines and the late percentage at line grain."""
    eligible = F.col("is_cancelled") == 0
    out = clean.agg(
        F.count_if(eligible).cast("bigint").alias("eligible_lines"),
        F.count_if(eligible & (F.col("is_late") == 1)).cast("bigint").alias("late_lines"),
    )
    return out.withColumn(
        "late_pct",
        round_half_up(F.try_divide(F.col("late_lines") * 100.0, F.col("eligible_lines").cast("double")), 1),
    )


def timestamp_sanity(clean: DataFrame) -> DataFrame:
    """Order period covered and shipments recorded before their order."""
    return clean.agg(
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
        F.count_if(F.col("ship_ts") < F.col("order_ts")).cast("bigint").alias("shipped_before_order"),
    )


def cleaning_summary(clean: DataFrame) -> DataFrame:
    """Rows and columns of the clean lines, cancelled lines and the line late rate."""
    eligible = F.col("is_cancelled") == 0
    out = clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(len(clean.columns)).cast("int").alias("n_columns"),
        F.count_if(F.col("is_cancelled") == 1).cast("bigint").alias("cancelled_lines"),
        F.count_if(eligible).alias("__eligible"),
        F.count_if(eligible & (F.col("is_late") == 1)).alias("__late"),
    )
    return out.select(
        "n_rows",
        "n_columns",
        "cancelled_lines",
        round_half_up(F.try_divide(F.col("__late") * 100.0, F.col("__eligible").cast("double")), 1).alias(
            "late_line_pct"
        ),
    )


def whitespace_variants(raw: DataFrame) -> DataFrame:
    """Raw labels that differ only in white space, per string column.

    Values are first counted per (column, raw value), which collapses the
    frequent labels map-side; only then are they grouped by normal form.
    """
    strings = [c for c, t in raw.dtypes if t == "string"]
    long = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in strings])).alias("kv")
    ).select("kv.column_name", "kv.value")
    per_value = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("__n")
    )
    grouped = per_value.groupBy("column_name", normalize_space("value").alias("normalized_value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_variants"),
        F.sum("__n").cast("bigint").alias("n_rows"),
    )
    return grouped.where(F.col("raw_variants") > 1)


def order_level_conflicts(clean: DataFrame, fields: Sequence[str] = ORDER_LEVEL_FIELDS) -> DataFrame:
    """Per order-level field: orders whose lines disagree on it (null differs from any value).

    Uses min, max and counts per order, which combine map-side, rather than a
    distinct count per field.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        aggs += [F.min(f).alias(f"__min_{f}"), F.max(f).alias(f"__max_{f}"), F.count(f).alias(f"__cnt_{f}")]
    per_order = clean.groupBy("order_id").agg(*aggs)
    conflicts = []
    for f in fields:
        differs = (F.col(f"__min_{f}") != F.col(f"__max_{f}")) | (
            (F.col(f"__cnt_{f}") > 0) & (F.col(f"__cnt_{f}") < F.col("__rows"))
        )
        conflicts.append(F.count_if(F.coalesce(differs, F.lit(False))).alias(f"__c_{f}"))
    row = per_order.agg(*conflicts)
    return _unpivot_row(row, fields, "__c_", "conflicting_orders").select(
        F.col("column_name").alias("field_name"), F.col("conflicting_orders").cast("bigint")
    )
