"""CSV in and out: the raw Latin-1 export with human headers, and clean lines as UTF-8.

The raw export is read as text, its headers are normalised and matched to the
declared schema by name (never by position), and each column is cast to its
declared type. The clean lines are written without trimming text, so padded
values survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoline.operators.cleaning import normalize_column_names
from cargoline.schema import ORDER_EXPORT

# Normalised raw headers whose names differ from the export schema.
HEADER_ALIASES = {
    "order_date_dateorders": "order_date",
    "shipping_date_dateorders": "shipping_date",
}
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
DATE_TEXT = "yyyy-MM-dd"


# Texts that mean a missing value, besides the empty one.
MISSING_WORDS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|Infinity)$"


def read_text_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a delivered CSV with a header, every column as text and missing values as null.

    Quoted text may hold commas, doubled quotes and line breaks; white space is kept. A
    file is read by one task, since a line break may lie within quotes, so large exports
    should come as several files, each with the header.
    """
    text = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .csv(path)
    )
    present = lambda c: (c != "") & ~c.isin(*MISSING_WORDS)
    return text.select(*[F.when(present(F.col(f"`{c}`")), F.col(f"`{c}`")).alias(c) for c in text.columns])


def infer_types(text: DataFrame) -> list[tuple[str, str, int]]:
    """Name, type and number of present values of each text column, from one pass over all rows.

    ``bigint`` if all are whole numbers of 64 bits without a decimal point, ``double`` if
    all are numbers, otherwise ``string``, also for a column without values.
    """
    all_true = lambda c: F.min(F.when(c, F.lit(1)).otherwise(F.lit(0)))
    facts = []
    for name in text.columns:
        c = F.col(f"`{name}`")
        whole = c.isNull() | (c.rlike(_WHOLE) & c.try_cast("bigint").isNotNull())
        facts.append(F.struct(F.count(c).alias("n"), all_true(whole).alias("whole"), all_true(c.isNull() | c.rlike(_NUMBER)).alias("number")))
    found = text.agg(*[f.alias(str(i)) for i, f in enumerate(facts)]).first()
    kind = lambda f: "string" if not f["n"] or not f["number"] else "bigint" if f["whole"] else "double"
    return [(name, kind(f), f["n"]) for name, f in zip(text.columns, found)]


def read_raw_csv(
    spark: SparkSession, path: str, schema: StructType = ORDER_EXPORT, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Read a raw export CSV, binding columns to ``schema`` by their normalised header names."""
    named = normalize_column_names(read_text_csv(spark, path, encoding))
    named = named.withColumnsRenamed({k: v for k, v in HEADER_ALIASES.items() if k in named.columns})
    missing = [f.name for f in schema.fields if f.name not in named.columns]
    if missing:
        raise ValueError(f"raw CSV lacks columns: {missing}")
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_clean_csv(df: DataFrame, path: str) -> str:
    """Write clean lines as UTF-8 CSV with a header into a new folder ``path``."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("dateFormat", DATE_TEXT)
        .csv(path)
    )
    return path


def read_clean_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read clean lines back with their types; the header must match ``schema`` name for name."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("dateFormat", DATE_TEXT)
        .csv(path)
    )
