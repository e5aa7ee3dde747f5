"""Jobs over ``member#group`` lines (``member_lines``) and member lists (``watch_lines``).

Fields are split on ``#`` with trailing empty fields dropped; lines with
fewer than two fields have no group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import field
from skein.operators import aggregates
from skein.operators.bloom import BloomFilter, bloom_build
from skein.session import materialize, new_job_dir, table
from skein.sources.lines import read_lines, write_text


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table(spark, tables_dir, "member_lines").select("line")
    return lines.select(
        "line", field("line", "#", 0).alias("member"), field("line", "#", 1).alias("group")
    ).where(F.col("group").isNotNull())


def group_distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct whole lines per group; written as ``group TAB count``."""
    job = new_job_dir(spark, "group_distinct_count")
    counts = materialize(aggregates.group_distinct_count(_members(spark, tables_dir), "group", "line"), f"{job}/result")
    write_text(counts, f"{job}/counts", ["group", "count"])
    return counts


_FIELDS_SQL = """
WITH f AS (SELECT line, string_split(regexp_replace(line, '#+$', ''), '#') AS parts FROM member_lines),
m AS (SELECT line, parts[1] AS member, parts[2] AS "group" FROM f
      WHERE regexp_replace(line, '#+$', '') <> '' AND len(parts) >= 2)
"""

GROUP_DISTINCT_COUNT_SQL = _FIELDS_SQL + 'SELECT "group", count(DISTINCT line) AS count FROM m GROUP BY "group"'


def member_group_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: distinct groups and lines with a group."""
    return aggregates.distinct_and_total(_members(spark, tables_dir), "member", "group", "groups", "lines")


MEMBER_GROUP_MEMBERSHIPS_SQL = _FIELDS_SQL + """
SELECT member, count(DISTINCT "group") AS groups, count(*) AS lines FROM m GROUP BY member
"""


def approx_group_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct whole lines per group."""
    return aggregates.approx_distinct(_members(spark, tables_dir), "group", "line", "approx_count")


def bloom_build_members(spark: SparkSession, tables_dir: str, fpp: float = 0.01) -> DataFrame:
    """Build and save a Bloom filter over every watch-list line; describe it in one row."""
    lines = table(spark, tables_dir, "watch_lines").select("line")
    expected = lines.count()
    bloom = bloom_build(lines, "line", expected, fpp)
    path = new_job_dir(spark, "bloom_build")
    bloom.save(path)
    saved = BloomFilter.load(spark, path)
    return spark.createDataFrame(
        [(saved.expected, saved.fpp, saved.m, saved.k, expected)],
        "expected bigint, fpp double, m bigint, k int, lines_added bigint",
    )


def bloom_build_job(spark: SparkSession, input_path: str, output_path: str, fpp: float = 0.01) -> BloomFilter:
    """Build a filter over every line of the plain or gzip text files under ``input_path``.

    The filter is sized for the number of lines (repeats included) and saved
    under ``output_path`` with its size, hash count and hash name.
    """
    lines = read_lines(spark, input_path)
    bloom = bloom_build(lines, "line", lines.count(), fpp)
    bloom.save(output_path)
    return BloomFilter.load(spark, output_path)
