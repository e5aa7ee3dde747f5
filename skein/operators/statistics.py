"""Exact percentiles, random samples and distinct counts of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.session import materialize, new_job_dir


def exact_percentiles(df: DataFrame, groups: Sequence[str], value_col: str, percents: Sequence[int] = (50, 95, 99)) -> DataFrame:
    """``groups, rows, p50, p95, ...``: for each percent the smallest value that so many rows don't exceed.

    ``value_col`` is a whole number; rows without it are left out. The answer is always
    a value that occurs. Rows are counted by value inside the tasks, then each
    percentile is narrowed down by 16 bits at a time: the counts of at most 65,536
    ranges tell which one holds it, and only that range is looked at again. So no task
    sorts a group, however large. The counts are written once to the job folder.
    """
    value, spark = F.col("_value"), df.sparkSession
    keys = [f"_group{i}" for i in range(len(groups))]
    rows = df.select(*[F.struct(g).alias(k) for g, k in zip(groups, keys, strict=True)], F.col(value_col).cast("bigint").alias("_value"))
    counts = rows.where(value.isNotNull()).groupBy(*keys, "_value").agg(F.count(F.lit(1)).alias("_n"))
    counts = materialize(counts, new_job_dir(spark, "value-counts"))
    sizes = counts.groupBy(*keys).agg(F.sum("_n").alias("rows"))
    # Whole-number quotients, as a fraction could be rounded across a row.
    rank = {p: F.call_function("div", F.col("rows") * p + 99, F.lit(100)) for p in percents}
    ranks = F.array(*[F.struct(F.lit(p).alias("_percent"), r.alias("_rank")) for p, r in rank.items()])
    wanted = sizes.select(*keys, "rows", F.inline(ranks)).withColumn("_range", F.lit(0).cast("bigint"))
    known = None
    for shift in (48, 32, 16, 0):
        held = counts.withColumn("_range", F.lit(0).cast("bigint") if known is None else F.shiftright(value, known))
        cells = (
            held.join(wanted, [*keys, "_range"])
            .groupBy(*keys, "rows", "_percent", "_rank", F.shiftright(value, shift).alias("_range"))
            .agg(F.sum("_n").alias("_n"))
        )
        in_order = Window.partitionBy(*keys, "_percent").orderBy("_range")
        cells = cells.withColumn("_upto", F.sum("_n").over(in_order))
        holds = (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank"))
        wanted = cells.where(holds).select(
            *keys, "rows", "_percent", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"), "_range"
        )
        known = shift
    found = [F.max(F.when(F.col("_percent") == p, F.col("_range"))).alias(f"p{p}") for p in percents]
    return wanted.groupBy(*keys, "rows").agg(*found).select(*[f"{k}.*" for k in keys], "rows", *[f"p{p}" for p in percents])


def random_sample(df: DataFrame, groups: Sequence[str], identity: Sequence[str], size: int, seed: int, place_col: str = "place") -> DataFrame:
    """Up to ``size`` random rows of each group, with their places from 1.

    The rows of smallest hash are taken, so every set of rows is equally likely, and the
    same seed gives the same rows however the input is ordered, split or repeated.
    ``identity`` tells different rows apart; rows that agree in it must be equal and
    count once. Each task keeps only its own candidates before anything moves.
    """
    drawn = F.xxhash64(F.lit(seed), *identity)
    order = Window.partitionBy(*groups).orderBy(drawn, *identity)
    return df.withColumn(place_col, F.dense_rank().over(order)).where(F.col(place_col) <= size).distinct()


#: 2^14 registers: a standard error below 1 %, in at most 16 KB.
SKETCH_BITS = 14


def day_sketches(df: DataFrame, day_col: str, value_col: str) -> DataFrame:
    """``day, sketch``: a summary of bounded size of the different values of each day.

    Summaries of the same days can be appended to one table in any order and any number
    of times, as their union doesn't count a value twice.
    """
    return df.groupBy(day_col).agg(F.hll_sketch_agg(value_col, SKETCH_BITS).alias("sketch"))


def rolling_distinct(sketches: DataFrame, day_col: str, spans: Sequence[int], name: str) -> DataFrame:
    """``day, <name>_7d, ...``: estimated different values over the calendar days that end with each day.

    ``sketches`` may have several summaries for a day, whose text is ``yyyyMMdd``.
    """
    daily = sketches.groupBy(day_col).agg(F.hll_union_agg("sketch").alias("sketch"))
    number = F.unix_date(F.to_date(day_col, "yyyyMMdd"))
    days = daily.select(day_col, number.alias("_day"))
    ahead = F.sequence(F.lit(0), F.lit(max(spans) - 1))
    reach = daily.select("sketch", number.alias("_from"), F.explode(ahead).alias("_age")).withColumn("_day", F.col("_from") + F.col("_age"))
    unions = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_age") < span, F.col("sketch")))).alias(f"{name}_{span}d")
        for span in spans
    ]
    return days.join(reach, "_day").groupBy(day_col).agg(*unions)
