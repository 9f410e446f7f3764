"""The shared folder that jobs write to, and fresh per-run folders inside it.

Jobs never overwrite or delete a folder: each run writes to a new folder named
by its run id, and readers are switched to it only after the write succeeded.
A run that stops half way leaves the previous outputs untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by the session's ``spark.checkpoint.dir``."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return value.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, purpose: str, run_id: str | None = None) -> str:
    """A folder for one run of ``purpose`` under the shared folder; it does not exist yet."""
    return f"{shared_dir(spark)}/cargoline/{purpose}/{run_id or new_run_id()}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder for one run of ``purpose`` and return the written table."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet_all(frames: Mapping[str, DataFrame], max_parallel: int = 8) -> None:
    """Write each DataFrame to its own new folder, as concurrent Spark jobs.

    Independent small writes (such as dimensions) then share the cluster
    instead of queueing; the first failure is raised after all have finished.
    """
    def write(item: tuple[str, DataFrame]) -> None:
        path, df = item
        df.write.mode("errorifexists").parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
        futures = [pool.submit(write, item) for item in frames.items()]
    for f in futures:
        f.result()
