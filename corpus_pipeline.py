"""Clean and mix a text corpus: documents in, training documents out.

Every stage takes (spark, docs, data_dir) and returns documents. ``run`` writes
each result to the cluster's shared folder and hands the written table to the
next stage, so a lost executor never costs more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoline.llm import stages
from cargoline.llm.storage import stored
from cargoline.sources.tables import table_path


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.drop_benchmark_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.mask_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return stages.draw_mix(docs)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name}")
    return docs
