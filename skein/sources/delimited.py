"""Delimited text files: headers, explicit schemas, quoting on input only where asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", quoted: bool = False
) -> DataFrame:
    """Read comma-separated files with a header line and an explicit schema.

    Fields are taken by position; missing and empty fields are NULL, and
    short rows are padded with NULL. Quotes have no special meaning unless
    ``quoted``, where a quote inside a quoted field is doubled.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"' if quoted else "")
        .option("escape", '"' if quoted else "\\")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write comma-separated files with a header in each; values with commas are quoted."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
