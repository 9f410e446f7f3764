"""An append-only log of finished build steps, and fingerprints of their inputs.

A step that wrote its outputs appends one row (key, step, path) to a JSON log
under the shared folder. A later run with the same key reuses the recorded
output instead of building it again; a run that stopped before recording
simply builds again into a new folder. Nothing in the log is ever rewritten.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoline.sources.storage import shared_dir

_LOG_SCHEMA = "resume_key string, step string, path string"
_PACKAGE = Path(__file__).resolve().parents[1]


def _code_version() -> str:
    """A hash of the package's own source, so outputs of older code are never reused."""
    digest = hashlib.sha1()
    for path in sorted(_PACKAGE.rglob("*.py")) + sorted(_PACKAGE.rglob("*.sql")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_version()

# Logs this process has already created, and records it has already read.
# Both only grow: a recorded step never changes.
_created_logs: set[str] = set()
_known_steps: dict[tuple[str, str, str], str] = {}


def step_log(spark: SparkSession) -> str:
    path = f"{shared_dir(spark)}/cargoline/steps"
    if path not in _created_logs:
        # Appending no rows creates the log on first use and changes nothing after.
        spark.createDataFrame([], _LOG_SCHEMA).write.mode("append").json(path)
        _created_logs.add(path)
    return path


def finished_step(spark: SparkSession, key: str, step: str) -> str | None:
    """The output recorded for (key, step), if a run has finished it."""
    log = step_log(spark)
    if (log, key, step) in _known_steps:
        return _known_steps[(log, key, step)]
    rows = (
        spark.read.schema(_LOG_SCHEMA)
        .json(log)
        .where((F.col("resume_key") == key) & (F.col("step") == step))
        .select("path")
        .limit(1)
        .collect()
    )
    if not rows:
        return None
    _known_steps[(log, key, step)] = rows[0]["path"]
    return rows[0]["path"]


def record_step(spark: SparkSession, key: str, step: str, path: str) -> None:
    log = step_log(spark)
    spark.createDataFrame([(key, step, path)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(log)
    _known_steps[(log, key, step)] = path


def input_fingerprint(df: DataFrame) -> str:
    """A key for a file-based input: its files, their sizes and times, its row count and this code."""
    files = sorted(df.inputFiles())
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.unix_micros(F.max("_metadata.file_modification_time")).alias("mtime"),
        F.sum("_metadata.file_size").alias("weighted_size"),
    ).collect()[0]
    text = "\n".join([*files, str(stats["n"]), str(stats["mtime"]), str(stats["weighted_size"]), CODE_VERSION])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def stream_folder(spark: SparkSession, purpose: str, *inputs: DataFrame) -> str:
    """The folder of the stream that reads these inputs, with its outputs and its checkpoint.

    As long as the inputs and this code stay the same, so does the folder: a stream that
    was stopped goes on where it stood, and a finished one has nothing left to read.
    Changed inputs get a stream of their own from the start. One run at a time may use it.
    """
    key = hashlib.sha1("\n".join(input_fingerprint(df) for df in inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/cargoline/streams/{purpose}/{key}"
