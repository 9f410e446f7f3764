"""Ingest export files as they land in a folder, appending each line once to staging.

The stream reads new files with the export's declared schema, cleans them with
the batch cleaning plan, and removes repeated line ids with streaming
deduplication, whose state lives in the checkpoint. The file sink commits
each micro-batch through its own log, so a restart neither loses nor repeats a
file or a line. Line-id state grows with the number of distinct lines; on a
large cluster, run it with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargoline.operators.cleaning import clean_order_lines
from cargoline.schema import ORDER_EXPORT


def read_export_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet export files in ``landing_dir`` as a stream."""
    reader = spark.readStream.schema(ORDER_EXPORT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it processes what has landed and stops."""
    clean = clean_order_lines(read_export_stream(spark, landing_dir, max_files_per_trigger))
    writer = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("path", staging_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_summary(spark: SparkSession, landing_dir: str, staging_dir: str) -> DataFrame:
    """Rows in staging, distinct line ids, repeats dropped and cancelled lines."""
    nothing = F.lit(None).cast("bigint")
    read = spark.read.schema(ORDER_EXPORT).parquet(landing_dir).agg(
        F.count(F.lit(1)).alias("rows_read"), nothing.alias("n_rows"), nothing.alias("n_distinct"),
        nothing.alias("cancelled_lines"),
    )
    staged = spark.read.parquet(staging_dir).agg(
        nothing.alias("rows_read"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("order_item_id").alias("n_distinct"),
        F.coalesce(F.sum("is_cancelled"), F.lit(0)).alias("cancelled_lines"),
    )
    both = read.unionByName(staged).agg(*[F.max(c).cast("bigint").alias(c) for c in read.columns])
    return both.select(
        "n_rows",
        "n_distinct",
        (F.col("rows_read") - F.col("n_rows")).alias("repeats_dropped"),
        "cancelled_lines",
    )
