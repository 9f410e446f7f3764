"""The line status feed: validation, quarantine, current status and arrival lag.

Messages may be delivered twice (same update id, same content), arrive late
and out of order, or name lines the export never had. Validation is a join
with the export's line ids plus column rules; the current status of a line is
its latest valid message by event time, ties to the larger update id, chosen
with ``max_by`` so that a busy line is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoline.functions import flag, number_runs, parse_minute_timestamp, pct, round_half_up, trim_space
from cargoline.schema import CANCELLED_STATUSES, EXPORT_STATUSES, FRAUD_STATUS

CURRENT_STATUS_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_status",
    "delivery_status",
    "actual_days",
    "ship_ts",
    "last_event_time",
    "last_update_id",
    "n_messages",
)


def known_lines(export: DataFrame) -> DataFrame:
    """Distinct line ids of the export."""
    return export.select("order_item_id").distinct()


def check_messages(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Messages with their cleaned fields and ``reason``, null for a valid message.

    The reason is the first failing rule: an unknown line, then a status
    outside the export's nine, then a shipping date that does not parse.
    ``lines`` holds the known line ids.
    """
    known = lines.select("order_item_id", F.lit(True).alias("__known"))
    status = F.upper(trim_space("order_status"))
    ship_ts = parse_minute_timestamp("shipping_date")
    checked = messages.join(known, "order_item_id", "left").withColumns(
        {"__status": status, "__ship_ts": ship_ts}
    )
    reason = (
        F.when(F.col("__known").isNull(), F.lit("unknown_line"))
        .when(F.col("__status").isNull() | ~F.col("__status").isin(*EXPORT_STATUSES), F.lit("bad_status"))
        .when(F.col("shipping_date").isNotNull() & F.col("__ship_ts").isNull(), F.lit("bad_shipping_date"))
    )
    return checked.withColumn("reason", reason)


def quarantine(messages: DataFrame, export: DataFrame) -> DataFrame:
    """One row per distinct invalid message, with the first rule it fails."""
    checked = check_messages(messages.dropDuplicates(["update_id"]), known_lines(export))
    return checked.where(F.col("reason").isNotNull()).select(
        "update_id", "order_item_id", "reason", "received_time"
    )


def valid_messages(checked: DataFrame) -> DataFrame:
    """Valid messages with status trimmed and upper-cased and the shipping date parsed."""
    return checked.where(F.col("reason").isNull()).select(
        "update_id",
        "order_item_id",
        "order_id",
        F.col("__status").alias("order_status"),
        trim_space("delivery_status").alias("delivery_status"),
        "actual_days",
        F.col("__ship_ts").alias("ship_ts"),
        "event_time",
    )


def _latest(messages: DataFrame, count_col: str | None) -> DataFrame:
    state = F.struct("order_id", "order_status", "delivery_status", "actual_days", "ship_ts", "event_time", "update_id")
    n = F.sum(count_col) if count_col else F.count(F.lit(1))
    grouped = messages.groupBy("order_item_id").agg(
        F.max_by(state, F.struct("event_time", "update_id")).alias("s"),
        n.cast("bigint").alias("n_messages"),
    )
    return grouped.select(
        "order_item_id",
        "s.order_id",
        "s.order_status",
        "s.delivery_status",
        "s.actual_days",
        "s.ship_ts",
        F.col("s.event_time").alias("last_event_time"),
        F.col("s.update_id").alias("last_update_id"),
        "n_messages",
    )


def current_status(valid: DataFrame) -> DataFrame:
    """Each line's latest valid message; ``valid`` must hold each update id once."""
    return _latest(valid, None)


def _as_messages(current: DataFrame) -> DataFrame:
    # A current-status row stands for its latest message and carries its message count.
    return current.select(
        "order_item_id", "order_id", "order_status", "delivery_status", "actual_days", "ship_ts",
        F.col("last_event_time").alias("event_time"), F.col("last_update_id").alias("update_id"), "n_messages",
    )


def fold_current_status(stacked: DataFrame) -> DataFrame:
    """Latest row per line over several current-status tables stacked together.

    No update id may be counted in two of them, so message counts add up.
    """
    return _latest(_as_messages(stacked), "n_messages")


def merge_current_status(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch's current statuses into an existing current-status table."""
    return fold_current_status(existing.unionByName(batch))


def stream_status(messages: DataFrame, export: DataFrame) -> DataFrame:
    """Batch form of the current-status table: one row per line with a valid message."""
    checked = check_messages(messages.dropDuplicates(["update_id"]), known_lines(export))
    return current_status(valid_messages(checked))


def order_line_lifecycle(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Each line's way through its statuses: when it first reached each stage, and how often its status changed.

    ``valid`` holds each valid message once, in any order. Changes are counted between
    messages in the order of their events. Delivery time runs from the clean line's
    order time to the first message with actual days that isn't a cancellation.
    """
    messages = number_runs(valid, ["order_item_id"], ["event_time", "update_id"], ["order_status"], F.to_date("event_time"), "__run")
    first = lambda reached: F.min(F.when(reached, F.col("event_time")))
    status, cancelled = F.col("order_status"), F.col("order_status").isin(*CANCELLED_STATUSES)
    stages = {f"{s.lower()}_at": first(status == s) for s in ("PENDING_PAYMENT", "PROCESSING", "COMPLETE", "CLOSED")}
    stages |= {"cancelled_at": first(cancelled), "delivered_at": first(F.col("actual_days").isNotNull() & ~cancelled)}
    lines = messages.groupBy("order_item_id").agg(*[c.alias(k) for k, c in stages.items()], (F.max("__run") - 1).cast("bigint").alias("status_changes"))
    hours = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("delivered_at")) / F.lit(3_600_000_000.0)
    return lines.join(clean.select("order_item_id", "order_ts"), "order_item_id", "left").select(
        "order_item_id", "order_ts", *stages, "status_changes", hours.alias("hours_to_delivery")
    )


def apply_updates_to_fact(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Fact lines with delivery and status fields taken from each line's current status.

    Lines with a current status take its status, delivery status, actual days
    and ship date (nulls included) and get delay and flags recomputed; the
    others keep theirs. Money, keys and order dates never change.
    """
    cur = current.select(
        F.col("order_item_id").alias("line_id"),
        F.lit(True).alias("__has"),
        F.col("order_status").alias("__status"),
        F.col("delivery_status").alias("__delivery"),
        F.col("actual_days").alias("__actual"),
        F.to_date("ship_ts").alias("__ship_date"),
    )
    joined = fact.join(cur, "line_id", "left")
    has = F.col("__has").isNotNull()

    def pick(new: str, old: str) -> F.Column:
        return F.when(has, F.col(new)).otherwise(F.col(old))

    status = pick("__status", "order_status")
    actual = pick("__actual", "actual_days")
    delay = F.when(has, F.col("__actual") - F.col("scheduled_days")).otherwise(F.col("delay_days"))
    updated = joined.withColumns(
        {
            "order_status": status,
            "delivery_status": pick("__delivery", "delivery_status"),
            "actual_days": actual,
            "ship_date": pick("__ship_date", "ship_date"),
            "delay_days": delay,
            "is_late": F.when(has, flag(delay > 0)).otherwise(F.col("is_late")),
            "is_cancelled": F.when(has, flag(status.isin(*CANCELLED_STATUSES))).otherwise(F.col("is_cancelled")),
            "is_fraud": F.when(has, flag(status == F.lit(FRAUD_STATUS))).otherwise(F.col("is_fraud")),
            "updated": has,
        }
    )
    return updated.drop("__has", "__status", "__delivery", "__actual", "__ship_date")


def update_arrival_lag(messages: DataFrame) -> DataFrame:
    """Per source: messages, share over a day late, mean and largest lag, and out-of-order arrivals."""
    once = messages.dropDuplicates(["update_id"])
    lag = F.timestamp_diff("SECOND", F.col("event_time"), F.col("received_time"))
    earlier = Window.partitionBy("order_item_id").orderBy("update_id").rowsBetween(Window.unboundedPreceding, -1)
    scored = once.select(
        "source",
        lag.alias("lag"),
        flag(F.col("event_time") < F.max("event_time").over(earlier)).alias("out_of_order"),
    )
    out = scored.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count_if(F.col("lag") > 86_400).cast("bigint").alias("late_1d"),
        round_half_up(F.avg("lag"), 1).alias("mean_lag_s"),
        F.max("lag").cast("bigint").alias("max_lag_s"),
        F.sum("out_of_order").cast("bigint").alias("out_of_order"),
    )
    return out.select("source", "messages", "late_1d", pct("late_1d", "messages", 2).alias("late_pct"),
                      "mean_lag_s", "max_lag_s", "out_of_order")


def feed_reconciliation(fact: DataFrame, current: DataFrame) -> DataFrame:
    """How the feed's current status differs from the fact table, per shipping outcome field.

    One row per field (order_status, delivery_status, actual_days, ship_date):
    lines that have a current status, lines where the feed's value differs
    from the fact's (a null differs from any value), and for actual days the
    mean correction in days over the lines that differ.
    """
    cur = current.select(
        F.col("order_item_id").alias("line_id"),
        F.col("order_status").alias("__status"),
        F.col("delivery_status").alias("__delivery"),
        F.col("actual_days").alias("__days"),
        F.to_date("ship_ts").alias("__ship"),
    )
    both = fact.join(cur, "line_id", "inner")
    fields = (
        ("order_status", "__status"),
        ("delivery_status", "__delivery"),
        ("actual_days", "__days"),
        ("ship_date", "__ship"),
    )
    row = both.agg(
        F.count(F.lit(1)).alias("__lines"),
        *[F.count_if(~F.col(old).eqNullSafe(F.col(new))).alias(f"__d_{old}") for old, new in fields],
        F.avg(F.when(~F.col("actual_days").eqNullSafe(F.col("__days")), F.col("__days") - F.col("actual_days"))).alias(
            "__shift"
        ),
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(old).alias("field_name"),
                    F.col(f"__d_{old}").cast("bigint").alias("changed_lines"),
                    (F.col("__shift") if old == "actual_days" else F.lit(None).cast("double")).alias("mean_change_days"),
                )
                for old, _ in fields
            ]
        )
    )
    return row.select(F.col("__lines").cast("bigint").alias("lines_with_status"), stacked.alias("kv")).select(
        "kv.field_name", "lines_with_status", "kv.changed_lines", "kv.mean_change_days"
    )
