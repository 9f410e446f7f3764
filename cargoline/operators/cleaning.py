"""Cleaning: raw export lines to clean typed lines.

Each step is a narrow transformation (no shuffle) except the removal of exact
repeats, which shuffles the line ids. The steps run in a fixed order: amounts are
rounded before margin and loss are derived, and text is normalised before the
status flags read it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoline.functions import flag, mark_near, normalize_space, round_half_even
from cargoline.schema import (
    AMOUNT_COLUMNS,
    CANCELLED_STATUSES,
    CLEAN_COLUMNS,
    DROPPED_COLUMNS,
    FRAUD_STATUS,
    RENAMES,
    TIMESTAMP_FORMAT,
)

# Hash slots that tell repeated line ids from others: one bit each is broadcast, 1 MB in all.
REPEAT_SLOTS = 1 << 23


def drop_columns(df: DataFrame, cols: Iterable[str] = DROPPED_COLUMNS) -> DataFrame:
    """Drop ``cols``; a missing one is an error, since Spark would ignore it silently."""
    cols = list(cols)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are missing: {missing}")
    return df.drop(*cols)


def normalize_name(name: str) -> str:
    """Lower-case; each run outside ``0-9a-z`` becomes ``_``; outer ``_`` stripped."""
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normal form; two columns with one normal form is an error."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = RENAMES) -> DataFrame:
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns to rename are missing: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def normalize_whitespace(df: DataFrame) -> DataFrame:
    """Trim every string column and collapse white-space runs to one space."""
    strings = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({c: normalize_space(c) for c in strings})


def round_amounts(df: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS, scale: int = 2) -> DataFrame:
    """Round money columns to cents, ties to even."""
    return df.withColumns({c: round_half_even(c, scale) for c in cols})


def parse_timestamps(df: DataFrame, cols: Sequence[str] = ("order_ts", "ship_ts")) -> DataFrame:
    """Parse ``M/d/yyyy H:mm`` text; text that does not parse stops the job.

    Spark's own parser is used, since it is several times cheaper than
    pattern matching; with ANSI mode it raises on bad text itself, and
    otherwise the null it returns is turned into an error here.
    """
    out = {}
    for c in cols:
        parsed = F.to_timestamp_ntz(F.col(c), F.lit(TIMESTAMP_FORMAT))
        bad = F.col(c).isNotNull() & parsed.isNull()
        out[c] = F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {c}: "), F.col(c)))).otherwise(parsed)
    return df.withColumns(out)


def derive_flags(df: DataFrame) -> DataFrame:
    """Cancelled, fraud, delay, late, discount percent, margin, loss and order month."""
    status = F.col("order_status")
    delay = F.col("actual_days") - F.col("scheduled_days")
    profit, net = F.col("order_profit_per_order"), F.col("order_item_total")
    return df.withColumns(
        {
            "is_cancelled": flag(status.isin(*CANCELLED_STATUSES)),
            "is_fraud": flag(status == F.lit(FRAUD_STATUS)),
            "delay_days": delay,
            "is_late": flag(delay > 0),
            "discount_pct": round_half_even(F.col("order_item_discount_rate") * F.lit(100.0), 1),
            "margin": round_half_even(F.try_divide(profit, net), 4),
            "is_loss": flag(profit < 0),
            "order_month": F.trunc(F.to_date("order_ts"), "month"),
        }
    )


def drop_repeats(df: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Keep one row per line id; rows sharing a line id are exact copies of one line.

    In batch only the ids are shuffled to find the repeated ones. Lines that may
    have such an id are then shuffled and sorted whole to keep the first of each;
    all others stay where they are. An input in fewer parts than the cluster has
    cores is small and has to be spread for the work that follows, so that one
    shuffle of its lines also brings the repeats together. A stream keeps the seen
    ids in checkpointed state instead.
    """
    if df.isStreaming:
        return df.dropDuplicates([key])
    by_id = Window.partitionBy(key).orderBy(key)
    first = lambda lines: lines.withColumn("__copy", F.row_number().over(by_id)).where(F.col("__copy") == 1).drop("__copy")
    if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return first(df.repartition(key))
    repeated = df.groupBy(key).count().where("count > 1").select(key)
    marked = mark_near(df, key, repeated, REPEAT_SLOTS, "__repeated")
    maybe = F.coalesce("__repeated", F.lit(False))
    return marked.where(~maybe).unionByName(first(marked.where(maybe))).drop("__repeated")


def eligible_lines(df: DataFrame) -> DataFrame:
    """Lines that count for delivery metrics: not cancelled (a null status stays)."""
    return df.where(F.col("is_cancelled") == 0)


def clean_order_lines(raw: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Raw export (53 columns) to distinct clean lines (42 columns).

    Only the removal of repeated lines shuffles, keyed by line id. Since
    the later steps are narrow, Catalyst prunes every column a caller does not
    use, down to the Parquet scan. ``keep_repeats`` skips that shuffle for
    callers that only take distinct values or maxima, which exact repeats of
    a line cannot change.
    """
    df = normalize_column_names(raw)
    df = drop_columns(df)
    if not keep_repeats:
        df = drop_repeats(df)
    df = rename_columns(df)
    df = normalize_whitespace(df)
    df = round_amounts(df)
    df = parse_timestamps(df)
    df = derive_flags(df)
    return df.select(*CLEAN_COLUMNS)
