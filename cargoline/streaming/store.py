"""An append-only store of micro-batch outputs with a commit log.

Used as the target of ``foreachBatch`` upserts. Each micro-batch writes only
its own rows to a fresh folder and then appends one row (batch id, folder) to
the log. Readers take the committed folders, one per batch id, and fold them
(for example, latest row per key). A batch that is replayed after a failure
finds its id already committed and does nothing, so every micro-batch counts
exactly once, and a batch costs what its own rows cost, not the whole table.
Nothing is overwritten or deleted. :meth:`BatchStore.compact` folds what is
committed into one snapshot folder, recorded in the same log; readers then
take the latest snapshot plus the batches committed after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "batch_id bigint, path string, kind string"
SNAPSHOT = "snapshot"


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def _log(self) -> DataFrame:
        # Appending no rows creates the log folder on first use and changes nothing after.
        self.spark.createDataFrame([], _LOG_SCHEMA).write.mode("append").json(self.log_path)
        return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)

    def committed(self) -> list[tuple[int, str]]:
        """The latest snapshot (if any) and one folder per batch committed after it, in order."""
        log = self._log()
        snap = (
            log.where(F.col("kind") == SNAPSHOT)
            .groupBy("batch_id")
            .agg(F.min("path").alias("path"))
            .orderBy(F.col("batch_id").desc())
            .limit(1)
            .collect()
        )
        since = snap[0]["batch_id"] if snap else None
        deltas = log.where(F.coalesce(F.col("kind"), F.lit("")) != SNAPSHOT)
        if since is not None:
            deltas = deltas.where(F.col("batch_id") > since)
        rows = deltas.groupBy("batch_id").agg(F.min("path").alias("path")).orderBy("batch_id").collect()
        head = [(since, snap[0]["path"])] if snap else []
        return head + [(r["batch_id"], r["path"]) for r in rows]

    def last_batch(self) -> int | None:
        row = self._log().agg(F.max("batch_id").alias("b")).collect()[0]
        return row["b"]

    def read(self) -> DataFrame | None:
        """All committed rows, or None before the first commit."""
        paths = [p for _, p in self.committed()]
        return self.spark.read.parquet(*paths) if paths else None

    def _append(self, batch_id: int, path: str, kind: str) -> None:
        self.spark.createDataFrame([(batch_id, path, kind)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(
            self.log_path
        )

    def commit(self, batch_id: int, df: DataFrame) -> str:
        path = f"{self.root}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._append(batch_id, path, "delta")
        return path

    def compact(self, fold: Callable[[DataFrame], DataFrame]) -> str | None:
        """Fold everything committed so far into one snapshot folder; returns it, or None if empty."""
        parts = self.committed()
        if not parts:
            return None
        upto = parts[-1][0]
        folded = fold(self.spark.read.parquet(*[p for _, p in parts]))
        path = f"{self.root}/s{upto:012d}-{uuid.uuid4().hex[:8]}"
        folded.write.mode("errorifexists").parquet(path)
        self._append(upto, path, SNAPSHOT)
        return path
