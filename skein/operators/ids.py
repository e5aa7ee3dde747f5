"""Row IDs and byte offsets.

* ``unique_ids``: unique positive IDs with no shuffle at all;
* ``dense_ids``: gap-free 1..n in a total order, without funnelling all rows
  through one task;
* ``range_offsets``: per-range counts and each range's first dense ID;
* ``line_offsets``: byte offset of each line within its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.text import utf8_length
from skein.operators.running import running_by_block, running_positions


def unique_ids(df: DataFrame, col: str = "id") -> DataFrame:
    """Add a unique positive 64-bit ``col``, computed inside each task.

    The task index sits in the high bits and the row's index within the task in
    the low bits, so IDs depend on how the input is split and have gaps.
    """
    return df.withColumn(col, F.monotonically_increasing_id() + 1)


def dense_ids(df: DataFrame, order_by: Sequence, col: str = "id", start: int = 1) -> DataFrame:
    """Number rows ``start..start+n-1`` without gaps in ``order_by`` order.

    ``order_by`` should be a key so that the numbering is reproducible. The
    rows are range-partitioned, numbered per partition and shifted by the
    counts of earlier partitions.
    """
    out = running_positions(df, [], order_by, pos_col="_dense_pos")
    return out.withColumn(col, (F.col("_dense_pos") + (start - 1)).cast("bigint")).drop("_dense_pos")


def range_offsets(df: DataFrame, bucket: str, num_buckets: int, start: int = 1) -> DataFrame:
    """``bucket, count, start_id`` for buckets ``0..num_buckets-1``, empty ones included."""
    spark = df.sparkSession
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("count"))
    allb = spark.range(num_buckets).select(F.col("id").cast("int").alias(bucket))
    full = allb.join(counts, bucket, "left").select(
        bucket, F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )
    from pyspark.sql import Window

    w = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return full.withColumn(
        "start_id", (F.coalesce(F.sum("count").over(w), F.lit(0)) + start).cast("bigint")
    )


def line_offsets(
    df: DataFrame,
    file_col: str = "file_path",
    order_col: str = "line_no",
    line_col: str = "line",
    col: str = "offset",
    block_size: int = 1 << 20,
) -> DataFrame:
    """Add the UTF-8 byte offset of each line in its file.

    A file is its lines in ``order_col`` order, each followed by one line feed.
    Large files are split over several tasks by blocks of line numbers (see
    ``running_by_block``).
    """
    out = running_by_block(
        df,
        [file_col],
        order_col,
        value_col=utf8_length(line_col) + 1,
        block_size=block_size,
        pos_col="_off_pos",
        before_col=col,
    )
    return out.withColumn(col, F.col(col).cast("bigint")).drop("_off_pos")
