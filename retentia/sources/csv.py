"""CSV extracts in and out.

Reading declares the schema (no inference), keeps text exactly (no trimming of spaces),
handles quoted fields with doubled quotes and line breaks, and reads common null tokens as
missing.  Writing produces a header, quotes fields that need it, and keeps spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentia.sources import store

# Field texts that read as missing in a delivered extract (besides an empty field).
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

_NO_FIELD = "\x00"   # stands for an empty field without quotes while reading

_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens: list[str] | None = None) -> DataFrame:
    """Header CSV -> typed rows: every field is read as text, null tokens become NULL, then
    each column is cast to its declared type.  A missing path raises.

    By default the tokens are those of delivered extracts, an empty text among them.  Folders that
    ``write_csv`` wrote have none: only an empty field without quotes is NULL there."""
    null_tokens = [*NULL_TOKENS, ""] if null_tokens is None else null_tokens
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**_TEXT_OPTIONS).option("mode", "PERMISSIVE").option("nullValue", _NO_FIELD).schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if null_tokens:
            c = F.when(~c.isin(*null_tokens), c)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.to_timestamp(c).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV to a new folder: NULL and NaN as empty fields, timestamps as ISO text
    with their offset (so reading does not depend on the session time zone)."""
    out = df.select(*[
        (F.when(~F.isnan(F.col(f.name)), F.col(f.name)) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
         else F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") if isinstance(f.dataType, T.TimestampType)
         else F.col(f.name)).alias(f.name)
        for f in df.schema.fields])
    (out.write.mode("errorifexists")
     .options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false", nullValue="", emptyValue='""')
     .csv(path))


def export_csv_folder(df: DataFrame, folder: str) -> str:
    """Replace the visible contents of ``folder`` with ``df`` as header CSV (a new generation)."""
    gen = store.new_generation(folder)
    write_csv(df, gen)
    return store.commit(df.sparkSession, gen)


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read the newest CSV generation of ``folder`` with a declared schema."""
    gen = store.latest(spark, folder)
    if gen is None:
        raise FileNotFoundError(f"no committed CSV output in {folder}")
    return read_csv(spark, gen, schema, null_tokens=[])
