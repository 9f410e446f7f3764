"""Streams over the line status feed: deduplication, current status, daily late rate.

All three read the feed with its declared schema and drop repeated deliveries
of a message by update id with streaming deduplication, so each message
reaches the sinks once even across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoline.functions import pct, trim_space
from cargoline.operators.updates import check_messages, current_status, fold_current_status, valid_messages
from cargoline.schema import CANCELLED_DELIVERY_LABEL, LATE_DELIVERY_LABEL, ORDER_UPDATES
from cargoline.streaming.store import BatchStore

QUARANTINE_SCHEMA = "update_id bigint, order_item_id bigint, reason string, received_time timestamp_ntz"


def read_update_stream(
    spark: SparkSession, folder: str, path_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Status messages as a stream from the Parquet files in ``folder`` (optionally filtered by name)."""
    reader = spark.readStream.schema(ORDER_UPDATES)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def dedup_updates(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append each distinct message once to ``out_dir``; nothing is dropped for lateness."""
    query = (
        stream.dropDuplicates(["update_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query)


def upsert_current_status(
    stream: DataFrame, known_lines: DataFrame, status_root: str, quarantine_dir: str, checkpoint_dir: str
) -> BatchStore:
    """Keep each line's current status, upserted from every micro-batch.

    Each batch commits only the latest valid message per line it saw; the
    current-status table is those commits folded with ``max_by`` on read
    (:func:`read_current_status`). Invalid messages go to ``quarantine_dir``
    and never reach the status rows. ``known_lines`` holds the export's line ids.
    """
    spark = stream.sparkSession
    store = BatchStore(spark, status_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        last = store.last_batch()
        if last is not None and last >= batch_id:
            return
        checked = check_messages(batch, known_lines).persist()
        try:
            invalid = checked.where(F.col("reason").isNotNull()).select(
                "update_id", "order_item_id", "reason", "received_time"
            )
            invalid.write.mode("errorifexists").parquet(f"{quarantine_dir}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}")
            store.commit(batch_id, current_status(valid_messages(checked)))
        finally:
            checked.unpersist()

    query = (
        stream.dropDuplicates(["update_id"])
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return store


def compact_current_status(store: BatchStore) -> str | None:
    """Fold the committed batches into one current-status snapshot, so reads stay cheap."""
    return store.compact(fold_current_status)


def read_current_status(store: BatchStore) -> DataFrame | None:
    """The current-status table: the latest message per line over all committed batches."""
    rows = store.read()
    if rows is None:
        return None
    return fold_current_status(rows)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined messages, one row per update id even if a batch was written twice."""
    files = spark.read.schema(QUARANTINE_SCHEMA).option("recursiveFileLookup", "true").parquet(quarantine_dir)
    return files.dropDuplicates(["update_id"])


def _delivery_reports(checked: DataFrame, instant: str | None = None) -> DataFrame:
    """Valid messages that report a delivery outcome (not a cancellation), with a late flag.

    ``instant`` names a watermarked event-time column to keep; without it the
    instant is derived from the message's event time.
    """
    delivery = trim_space("delivery_status")
    late = F.when(delivery == F.lit(LATE_DELIVERY_LABEL), F.lit(1)).otherwise(F.lit(0))
    when = F.col(instant) if instant else utc_instant(F.col("event_time"))
    reporting = F.col("reason").isNull() & delivery.isNotNull() & (delivery != F.lit(CANCELLED_DELIVERY_LABEL))
    return checked.where(reporting).select(when.alias("__instant"), late.alias("is_late"))


def utc_instant(ntz: F.Column) -> F.Column:
    """The instant whose UTC wall clock reads the zoneless timestamp ``ntz``.

    Watermarks need a zoned timestamp; reading the wall clock as UTC makes
    one-day windows start at the zoneless calendar day, whatever the session
    time zone is.
    """
    return F.make_timestamp_ltz(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
        F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"),
    )


def _epoch_day(instant: F.Column) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def _daily(reports: DataFrame) -> DataFrame:
    return reports.groupBy(F.window("__instant", "1 day")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("is_late").alias("late_reports")
    ).select(
        _epoch_day(F.col("window.start")).alias("event_day"),
        F.col("window.end").alias("window_end"),
        "reports",
        "late_reports",
    )


def late_rate_by_day(
    stream: DataFrame,
    known_lines: DataFrame,
    batch_source: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "11 days",
) -> DataFrame:
    """Delivery reports and late reports per event day, counting messages up to ``lateness`` late.

    The stream keeps one-day event-time windows open until the watermark
    (latest event time seen minus ``lateness``) passes their end, then appends
    each finished day to ``out_dir`` once. Days still open when the available
    input is exhausted are counted from ``batch_source`` (the same feed read as
    a table), starting after the last finished day, so the result covers every
    day exactly once.
    """
    instants = stream.withColumn("__instant", utc_instant(F.col("event_time")))
    deduped = instants.withWatermark("__instant", lateness).dropDuplicates(["update_id", "__instant"])
    reports = _delivery_reports(check_messages(deduped, known_lines), "__instant")
    query = (
        _daily(reports)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    spark = stream.sparkSession
    finished = spark.read.schema(
        "event_day date, window_end timestamp, reports bigint, late_reports bigint"
    ).parquet(out_dir)
    last_day = finished.agg(F.max("event_day").alias("d")).collect()[0]["d"]
    tail_msgs = batch_source
    if last_day is not None:
        tail_msgs = tail_msgs.where(F.col("event_time") >= F.date_add(F.lit(last_day), 1).cast("timestamp_ntz"))
    tail = _daily(_delivery_reports(check_messages(tail_msgs.dropDuplicates(["update_id"]), known_lines)))
    days = finished.unionByName(tail)
    return days.select(
        "event_day",
        F.col("reports").cast("bigint").alias("reports"),
        F.col("late_reports").cast("bigint").alias("late_reports"),
        pct("late_reports", "reports", 2).alias("late_pct"),
    )
