"""Jobs over integer text lines (``number_lines``): validation, sorting and top-k.

A line is a valid integer when it is an optional ``+`` or ``-`` followed by
ASCII digits only and fits a signed 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import first_token, parse_integer
from skein.operators import organize
from skein.session import new_job_dir, table
from skein.sources.lines import write_text

LINE_COLUMNS = ["file_path", "line_no", "line"]
# Fixed range bounds of the three sorted output files.
SORT_BOUNDS = (4, 7)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "number_lines").select(*LINE_COLUMNS).withColumn(
        "number", parse_integer("line")
    )


def _write_rejects(df: DataFrame, path: str) -> None:
    write_text(df.where(F.col("number").isNull()), path, ["line"])


def parse_integer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with ``valid`` and its parsed ``number``; invalid lines go to a rejects folder."""
    parsed = _parsed(spark, tables_dir)
    _write_rejects(parsed, f"{new_job_dir(spark, 'parse_integer_lines')}/rejects")
    return parsed.select(*LINE_COLUMNS, F.col("number").isNotNull().alias("valid"), "number")


_VALID_SQL = "regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL"

PARSE_INTEGER_LINES_SQL = f"""
SELECT file_path, line_no, line, ({_VALID_SQL}) AS valid,
       CASE WHEN {_VALID_SQL} THEN TRY_CAST(line AS BIGINT) END AS number
FROM number_lines
"""

VALID_NUMBERS_SQL = f"SELECT TRY_CAST(line AS BIGINT) AS number FROM number_lines WHERE {_VALID_SQL}"


def _sorted_files(df: DataFrame, path: str) -> None:
    write_text(df, path, ["number"])


def total_sort(spark: SparkSession, tables_dir: str, bounds=SORT_BOUNDS) -> DataFrame:
    """Valid integers in three range files cut at ``bounds``, each sorted ascending.

    Invalid lines are written to a rejects folder.
    """
    parsed = _parsed(spark, tables_dir)
    path = new_job_dir(spark, "total_sort")
    _write_rejects(parsed, f"{path}/rejects")
    valid = parsed.where(F.col("number").isNotNull()).select("number")
    laid = organize.total_sort(valid, "number", list(bounds))
    _sorted_files(laid, f"{path}/sorted")
    return valid.withColumn("bucket", organize.bucket_of("number", list(bounds)))


TOTAL_SORT_SQL = f"""
SELECT number, CAST((number >= 4)::INT + (number >= 7)::INT AS INTEGER) AS bucket FROM ({VALID_NUMBERS_SQL})
"""


def number_quantile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two cut points from the data splitting the valid integers into three near-equal ranges."""
    valid = _parsed(spark, tables_dir).where(F.col("number").isNotNull())
    qs = valid.agg(F.percentile_approx("number", [1 / 3, 2 / 3], 10000).alias("b"))
    return qs.select(F.posexplode("b").alias("q", "bound")).select(
        (F.col("q") + 1).cast("int").alias("q"), F.col("bound").cast("bigint")
    )


def sampled_sort(spark: SparkSession, tables_dir: str, num_buckets: int = 3) -> DataFrame:
    """Valid integers in ``num_buckets`` sorted range files with bounds sampled from the data."""
    valid = _parsed(spark, tables_dir).where(F.col("number").isNotNull()).select("number")
    bounds = organize.quantile_bounds(valid, "number", num_buckets)
    laid = organize.total_sort(valid, "number", bounds)
    _sorted_files(laid, f"{new_job_dir(spark, 'sampled_sort')}/sorted")
    return valid.withColumn("bucket", organize.bucket_of("number", bounds))


def top_ten(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest valid integers, duplicates counted; written descending as text."""
    valid = _parsed(spark, tables_dir).where(F.col("number").isNotNull()).select("number")
    top = organize.top_k(valid, [F.col("number").desc()], k).select("rank", "number")
    write_text(top.coalesce(1).sortWithinPartitions("rank"), new_job_dir(spark, "top_ten"), ["number"])
    return top


TOP_TEN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY number DESC) AS INTEGER) AS rank, number
FROM ({VALID_NUMBERS_SQL}) ORDER BY number DESC LIMIT 10
"""


def partition_by_leading_integer(spark: SparkSession, tables_dir: str, num_partitions: int = 2) -> DataFrame:
    """Lines routed by their leading integer, clamped to ``0..num_partitions-1``.

    Lines without a leading integer are dropped; each output file is sorted by
    the number.
    """
    lines = table(spark, tables_dir, "number_lines").select(*LINE_COLUMNS)
    keyed = lines.withColumn("number", parse_integer(first_token("line"))).where(F.col("number").isNotNull())
    laid = organize.partition_by_id(keyed, "number", num_partitions)
    write_text(laid, new_job_dir(spark, "partition_by_leading_integer"), ["line"])
    pid = F.greatest(F.lit(0), F.least(F.col("number"), F.lit(num_partitions - 1))).cast("int")
    return keyed.select(pid.alias("partition_id"), "number", *LINE_COLUMNS)


PARTITION_BY_LEADING_INTEGER_SQL = """
WITH t AS (SELECT *, regexp_extract(line, '^[^ \\t\\n\\x0B\\f\\r]*') AS tok FROM number_lines)
SELECT CAST(greatest(0, least(TRY_CAST(tok AS BIGINT), 1)) AS INTEGER) AS partition_id,
       TRY_CAST(tok AS BIGINT) AS number, file_path, line_no, line
FROM t WHERE regexp_full_match(tok, '[+-]?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
"""
