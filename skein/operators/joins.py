"""Joins: equi-joins on text keys, the order-amount report, cross
joins, source-tagged unions and key co-location.

Join keys are matched as exact text. NULL and empty keys never match: an
empty field in an export means "missing", not a value shared by all rows
that lack it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.money import amount_value, format_amount
from skein.session import default_parallelism


REPORT_COLUMNS = [
    "order_id",
    "user_id",
    "product_id",
    "product_name",
    "unit_price",
    "count",
    "amount",
    "amount_value",
]


def _present_key(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull() & (F.col(key) != ""))


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-many inner equi-join; Catalyst and AQE pick the strategy.

    A small side is broadcast from its measured size; a large one is
    sort-merge joined, with AQE splitting skewed keys.
    """
    return left.join(right, on, "inner")


def sort_merge_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """The same rows as ``inner_join``, planned as a sort-merge join.

    Both sides are shuffled on the key and sorted, so each task streams one
    side against the buffered rows of the other side for one key at a time.
    """
    return left.join(right.hint("merge"), on, "inner")


def order_amounts(
    orders: DataFrame, products: DataFrame, join=inner_join, key: str = "product_id"
) -> DataFrame:
    """Order lines joined to products with ``amount`` and ``amount_value``.

    ``amount_value`` is ``unit_price * count`` exact to the cent; ``amount``
    is that value with two decimals and comma thousands separators.
    """
    o = _present_key(orders.select("order_id", "user_id", key, "count"), key)
    p = _present_key(products.select(key, "product_name", "unit_price"), key)
    j = join(o, p, key)
    value = amount_value("unit_price", "count")
    return j.select(
        "order_id",
        "user_id",
        key,
        "product_name",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        "count",
        format_amount(value).alias("amount"),
        value.alias("amount_value"),
    )


def unmatched_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` is NULL, empty or absent from ``right``."""
    keys = _present_key(right.select(key), key).distinct()
    return left.join(keys, key, "left_anti")


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left row with every right row; Spark broadcasts a side by its size in bytes."""
    return left.crossJoin(right)


def tagged_union(inputs: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Bag union of differently shaped inputs, each row labelled with its input's name.

    Columns an input lacks are NULL; nothing is deduplicated.
    """
    frames = [df.withColumn(tag, F.lit(name)) for name, df in inputs.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(tag, *[c for c in out.columns if c != tag])


def secondary_sort(
    df: DataFrame, group: Sequence[str], order_by: Sequence, num_partitions: int | None = None
) -> DataFrame:
    """Co-locate each group's rows in one partition, ordered by ``order_by``.

    Hash partitioning keeps a group together; use ``running_positions`` when a
    group may be too large for one task and only contiguity matters.
    """
    n = num_partitions or default_parallelism(df.sparkSession)
    return df.repartition(n, *group).sortWithinPartitions(*group, *order_by)
