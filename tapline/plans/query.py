"""SQL over the published layers, text records and delimited exports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep every value: no trimming, quotes escaped by doubling,
# embedded newlines allowed, and a NUL marker so that NULL and '' stay apart.
EXACT_CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run caller SQL; trailing semicolons and white space are accepted; errors raise."""
    statement = re.sub(r"[\s;]+$", "", text)
    return spark.sql(statement)


def as_text_records(df: DataFrame) -> DataFrame:
    """Every column as text; NULL stays NULL, integers print without separators."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def export_delimited(df: DataFrame, folder: str) -> None:
    """Write a result as CSV with a header row, replacing the folder on rerun."""
    df.write.mode("overwrite").options(**EXACT_CSV_OPTIONS).csv(folder)


def read_delimited(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read an export back with the options it was written with."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**EXACT_CSV_OPTIONS).csv(folder)
