"""Ranked search of text lines by several words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import split_tokens


def best_lines(
    lines: DataFrame, queries: DataFrame, k: int = 10, ids: Sequence[str] = ("file_path", "line_no"), line_col: str = "line"
) -> DataFrame:
    """``query, rank, ids, line, score``: the ``k`` lines that match each query best, by BM25.

    Rare words weigh more, repeats in a line add ever less, and long lines need more of
    them; a query's repeated words count once. Scores are rounded to 6 decimals, and
    equal ones go to the smaller ``ids``. Queries without words match nothing.

    ``queries`` is a table of some hundred rows: its words go to every task, so that only
    the words asked for leave a line.
    """
    words = F.filter(split_tokens(line_col, "ws_plus"), lambda w: w != "")
    sized = lines.select(*ids, words.alias("_words")).withColumn("_size", F.size("_words"))
    total = lines.select(F.size(words).alias("_size")).agg(F.count(F.lit(1)).alias("_lines"), F.avg("_size").alias("_mean"))
    asked = queries.select("query", F.explode(F.array_distinct(F.filter(split_tokens("query", "ws_plus"), lambda w: w != ""))).alias("_word")).distinct()
    held = (
        sized.select(*ids, "_size", F.explode("_words").alias("_word"))
        .join(F.broadcast(asked.select("_word").distinct()), "_word")
        .groupBy(*ids, "_size", "_word")
        .agg(F.count(F.lit(1)).alias("_times"))
    )
    rare = held.groupBy("_word").agg(F.count(F.lit(1)).alias("_holding")).crossJoin(F.broadcast(total))
    weight = F.ln(1 + (F.col("_lines") - F.col("_holding") + 0.5) / (F.col("_holding") + 0.5))
    weights = rare.select("_word", weight.alias("_weight"), "_mean")
    times = F.col("_times")
    gain = F.col("_weight") * times * 2.2 / (times + 0.3 + 0.9 * F.col("_size") / F.col("_mean"))
    scores = (
        held.join(F.broadcast(asked.join(weights, "_word")), "_word")
        .groupBy("query", *ids)
        .agg(F.round(F.sum(gain), 6).alias("score"))
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), *ids)
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # At most k rows for each query.
    return lines.select(*ids, line_col).join(F.broadcast(best), list(ids)).select("query", "rank", *ids, line_col, "score")
