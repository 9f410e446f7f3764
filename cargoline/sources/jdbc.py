"""Export a table to a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

BATCH_ROWS = 10_000


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replace ``table`` in the database with ``df`` and count it back.

    Spark drops and recreates the table, then each task inserts its rows in
    batches of ``batch_rows``. Returns table_name, source_rows (rows sent) and
    target_rows (rows counted in the database afterwards).
    """
    spark = df.sparkSession
    props = dict(properties or {})
    sent = df.count()
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .option("truncate", False)
        .options(**props)
        .mode("overwrite")
        .save()
    )
    counted = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT COUNT(*) AS n FROM {table}")
        .options(**props)
        .load()
        .collect()[0][0]
    )
    return spark.createDataFrame(
        [(table, int(sent), int(counted))], "table_name string, source_rows bigint, target_rows bigint"
    )
