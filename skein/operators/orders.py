"""Checked order reports and products that are bought by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.money import amount_value


def _empty_as_null(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def check_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct order once, with its amount or the reason why it has none.

    ``status`` is the first that applies: ``invalid`` (a missing field, or a count
    below 1), ``unknown_product``, ``ambiguous_product`` (listed with different names
    or prices), ``no_price``, else ``ok``. Empty text counts as NULL; product ids
    match as exact text. Only ``ok`` orders carry a name, a price and an amount.
    """
    each = _empty_as_null(orders.select("order_id", "user_id", "product_id", "count"), "product_id").distinct()
    listed = _empty_as_null(products.select("product_id", "product_name", "unit_price"), "product_id", "product_name")
    catalogue = (
        listed.where(F.col("product_id").isNotNull())
        .distinct()
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_versions"),
            F.max("product_name").alias("_name"),
            F.max("unit_price").alias("_price"),
        )
    )
    missing = F.col("user_id").isNull() | F.col("product_id").isNull() | F.col("count").isNull()
    status = (
        F.when(missing | (F.col("count") < 1), "invalid")
        .when(F.col("_versions").isNull(), "unknown_product")
        .when(F.col("_versions") > 1, "ambiguous_product")
        .when(F.col("_price").isNull(), "no_price")
        .otherwise("ok")
    )
    checked = each.join(catalogue, "product_id", "left").withColumn("status", status)
    ok = F.col("status") == "ok"
    return checked.select(
        "order_id",
        "user_id",
        "product_id",
        "count",
        "status",
        F.when(ok, F.col("_name")).alias("product_name"),
        F.when(ok, F.col("_price")).cast("decimal(12,2)").alias("unit_price"),
        F.when(ok, amount_value("_price", "count")).alias("amount_value"),
    )


def bought_together(orders: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` other products with most users in common.

    Returns ``product_id, rank, other_product_id, users``; ties go to the smaller
    id. Orders without a user or product are left out, and a user counts once for a
    pair. Each pair is formed in one direction and counted inside the tasks before
    it moves; both directions are made from the counts, of which there are at most
    the catalogue's pairs however many users there are.
    """
    present = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("product_id") != "")
    basket = orders.where(present).select("user_id", "product_id").distinct()
    other = basket.withColumnRenamed("product_id", "other_product_id")
    pairs = (
        basket.join(other, "user_id")
        .where(F.col("product_id") < F.col("other_product_id"))
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    a, b = F.col("product_id"), F.col("other_product_id")
    both = pairs.select(
        F.inline(
            F.array(
                F.struct(a.alias("product_id"), b.alias("other_product_id"), "users"),
                F.struct(b.alias("product_id"), a.alias("other_product_id"), "users"),
            )
        )
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("users"), "other_product_id")
    return (
        both.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("product_id", "rank", "other_product_id", "users")
    )
