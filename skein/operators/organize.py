"""Sorting, top-k, sampling bounds, shuffling, binning and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.ids import dense_ids


def rank_rows(df: DataFrame, order_by: Sequence, col: str = "rank") -> DataFrame:
    """Add 1-based ``rank`` to an already bounded result such as a top-k list.

    Only for small inputs: the window has no partition key.
    """
    return df.withColumn(col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_k(df: DataFrame, order_by: Sequence, k: int = 10, col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their rank.

    Planned as a per-task top-k followed by one merge of at most
    ``k * tasks`` rows (``TakeOrderedAndProject``).
    """
    return rank_rows(df.orderBy(*order_by).limit(k), order_by, col)


def bucket_of(col, bounds: Sequence) -> Column:
    """Number of ``bounds`` less than or equal to ``col``: 0..len(bounds)."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.lit(0)
    for b in bounds:
        total = total + F.when(c >= F.lit(b), 1).otherwise(0)
    return total.cast("int")


def total_sort(df: DataFrame, key: str, bounds: Sequence, bucket: str = "bucket") -> DataFrame:
    """Rows with their range ``bucket`` cut at fixed ``bounds``, laid out one range per partition.

    Partition ``b`` holds range ``b`` sorted by ``key``, so the partitions read
    in order are globally sorted; a key equal to a bound goes to the upper range.
    """
    n = len(bounds) + 1
    with_bucket = df.withColumn(bucket, bucket_of(key, bounds))
    return with_bucket.repartitionById(n, F.col(bucket)).sortWithinPartitions(bucket, key)


def quantile_bounds(df: DataFrame, key: str, num_buckets: int = 3, accuracy: int = 10000) -> list:
    """``num_buckets - 1`` cut points taken from the data at equal rank shares.

    Uses the distributed ``percentile_approx`` sketch; its rank error is at
    most ``1 / accuracy``. The result is a short list of values, not data.
    """
    qs = [i / num_buckets for i in range(1, num_buckets)]
    row = df.agg(F.percentile_approx(key, qs, accuracy).alias("b")).first()
    return list(row["b"] or [])


def sampled_sort(df: DataFrame, key: str, num_buckets: int = 3, bucket: str = "bucket") -> DataFrame:
    """``total_sort`` with bounds chosen from the data; equal keys share a range."""
    return total_sort(df, key, quantile_bounds(df, key, num_buckets), bucket)


def shuffle_rows(df: DataFrame, seed: int, key: Sequence[str], col: str = "position") -> DataFrame:
    """A random permutation: ``position`` 0..n-1 from a seeded hash of each row's key.

    The order depends only on ``seed`` and the key columns, not on how the
    data is partitioned, so a rerun gives the same positions.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(k) for k in key]).alias("_shuffle_hash")
    keyed = df.withColumn("_shuffle_hash", h)
    out = dense_ids(keyed, [F.col("_shuffle_hash"), *[F.col(k) for k in key]], col=col, start=0)
    return out.drop("_shuffle_hash")


def bin_rows(df: DataFrame, key, bins: Sequence[str], default: str = "unknown", col: str = "bin") -> DataFrame:
    """Label each row with ``key`` when it is one of ``bins``, else ``default``. No shuffle."""
    k = F.col(key) if isinstance(key, str) else key
    return df.withColumn(col, F.when(k.isin(*bins), k).otherwise(F.lit(default)))


def partition_by_id(df: DataFrame, key: str, num_partitions: int = 2, col: str = "partition_id") -> DataFrame:
    """Send each row to partition ``key`` clamped to ``[0, num_partitions - 1]``, sorted by ``key``."""
    pid = F.greatest(F.lit(0), F.least(F.col(key), F.lit(num_partitions - 1))).cast("int")
    return df.withColumn(col, pid).repartitionById(num_partitions, F.col(col)).sortWithinPartitions(key)
