"""Counting, vocabulary and distinct-count aggregations over text lines.

Every aggregation here is a partial (map-side) then final hash aggregate, so
a hot token or group is collapsed inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skein.functions.text import split_tokens

# HyperLogLog sketch size (log2 of buckets): about 0.8% relative standard error.
HLL_LG_K = 14


def explode_tokens(
    df: DataFrame, col: str, mode: str = "space", keep: Sequence[str] = (), position: bool = False
) -> DataFrame:
    """One row per token of ``col`` under split ``mode``, with ``keep`` columns.

    With ``position`` the 0-based token position is returned as ``position``.
    """
    tokens = split_tokens(col, mode)
    if position:
        return df.select(*keep, F.posexplode(tokens).alias("position", "token")).withColumn(
            "position", F.col("position").cast("int")
        )
    return df.select(*keep, F.explode(tokens).alias("token"))


def word_count(df: DataFrame, col: str = "line", mode: str = "space") -> DataFrame:
    """Occurrences of each token: ``word, count``."""
    return (
        explode_tokens(df, col, mode)
        .groupBy(F.col("token").alias("word"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def line_count(df: DataFrame) -> DataFrame:
    """A one-row ``count`` of all rows; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def observed_count(df: DataFrame, name: str = "lines") -> tuple[DataFrame, Observation]:
    """``df`` instrumented to count its rows as a side metric of whatever action runs it.

    The count is available from the returned ``Observation`` after the action,
    with no extra aggregation stage.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs


def group_distinct_count(df: DataFrame, group: str, value: str, out: str = "count") -> DataFrame:
    """Distinct ``value`` per ``group``: two hash aggregates, each pre-aggregated."""
    return df.select(group, value).distinct().groupBy(group).agg(F.count(F.lit(1)).alias(out))


def distinct_tokens(df: DataFrame, col: str = "line", mode: str = "ws_plus") -> DataFrame:
    """The vocabulary: each distinct token once."""
    return explode_tokens(df, col, mode).distinct()


def distinct_and_total(
    df: DataFrame, key: str, distinct_of: str, distinct_name: str, total_name: str
) -> DataFrame:
    """Per ``key``: distinct ``distinct_of`` values and total rows, without a count-distinct expand."""
    per = df.groupBy(key, distinct_of).agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy(key).agg(
        F.count(F.lit(1)).alias(distinct_name), F.sum("_n").cast("bigint").alias(total_name)
    )


def approx_distinct(df: DataFrame, group: str | Sequence[str], col: str | Column, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL ``col`` per group, in fixed memory per group."""
    groups = [group] if isinstance(group, str) else list(group)
    c = F.col(col) if isinstance(col, str) else col
    return df.groupBy(*groups).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("bigint").alias(out)
    )


def inverted_index(df: DataFrame, col: str = "line", mode: str = "ws_plus") -> DataFrame:
    """``token, file_path, line_nos, occurrences``: where each token occurs.

    Occurrences are counted for each line first, inside the tasks, so a frequent token
    moves once for a line at most; ``line_nos`` is ascending.
    """
    per_line = (
        explode_tokens(df, col, mode, keep=["file_path", "line_no"])
        .groupBy("token", "file_path", "line_no")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_line.groupBy("token", "file_path").agg(
        F.sort_array(F.collect_list(F.col("line_no").cast("bigint"))).alias("line_nos"),
        F.sum("_n").cast("bigint").alias("occurrences"),
    )
