"""The operators as cleaning steps of a corpus: documents in, documents out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoline.llm.decontamination import build_index, leaked_passages
from cargoline.llm.language_id import has_letter, predict_language, train_language_model
from cargoline.llm.near_duplicates import near_duplicates
from cargoline.llm.secrets import redact_secrets
from cargoline.llm.source_mix import mix_sources

# Documents with this share of common shingles, in percent, count as copies.
SAME_PERCENT = 80


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents whose language the model rejects: null, without letters, or too uncertain.

    If no document names its language, no language is known, and only texts without letters go.
    """
    model = train_language_model(docs)
    return docs.where(predict_language(F.col("text"), model)["accepted"] if model.languages else has_letter(F.col("text")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep one document of every group of near duplicates, and one row of every repeated id."""
    groups = near_duplicates(docs, min_percent=SAME_PERCENT).where("doc_id is not null").groupBy("doc_id").agg(F.min("kept").alias("__kept"))
    first = Window.partitionBy("doc_id").orderBy(F.xxhash64(*docs.columns))
    kept = docs.join(groups, "doc_id").where("__kept").withColumn("__row", F.row_number().over(first)).where("__row = 1")
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = leaked_passages(F.col("text"), build_index(docs, benchmark))
    return docs.where(F.size(found) == 0)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Replace secrets in the texts and bring the character counts up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def draw_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: a row for each time that the mix takes a document.

    ``copy`` numbers these rows from 0; it replaces a column of that name. The last may hold
    only the first words of the text, joined by single spaces, where a source's quota
    ends. Documents that the mix leaves out are absent. Expects unique ids; rows with a
    null id are told apart by their content and count.
    """
    content = F.xxhash64(*docs.columns)
    alike = Window.partitionBy("__content").orderBy("__content")
    nameless = docs.where("doc_id is null").withColumn("__content", content).withColumn("__key", F.concat_ws(":", F.lit("null"), "__content", F.row_number().over(alike)))
    named = docs.where("doc_id is not null").withColumn("__key", F.col("doc_id").cast("string"))
    keyed = named.unionByName(nameless.drop("__content"))
    plan = mix_sources(keyed, id_col="__key").where("taken > 0").select("__key", *[F.col(c).alias(f"__{c}") for c in ("size", "passes", "rest")])
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = (F.col("copy") == F.col("__passes")) & (F.col("__rest") < F.col("__size"))
    copies = F.sequence(F.lit(0), (F.col("__passes") + F.signum("__rest") - 1).cast("int"))
    return (
        keyed.join(plan, "__key")
        .withColumn("copy", F.explode(copies))
        .withColumn("text", F.when(cut, F.array_join(F.slice(words, F.lit(1), F.col("__rest").cast("int")), " ")).otherwise(F.col("text")))
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        .select(*[c for c in docs.columns if c != "copy"], "copy")
    )
