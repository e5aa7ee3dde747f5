"""Products that are bought together, as sets, and subtotals of order amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.session import materialize, new_job_dir


def amount_subtotals(report: DataFrame) -> DataFrame:
    """``level, user_id, product_id, lines, buyers, total`` for user and product, each alone, and all.

    ``report`` is an order amount report. Only ``level`` tells the group of orders
    without a user from a subtotal. ``buyers`` counts known users. The orders are added
    up by user and product first, and all levels are made from those sums; ``all`` has a
    row even without orders.
    """
    cells = report.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount_value").alias("total")
    )
    # A user appears once for each level and group, which counts the buyers without a distinct.
    by_user = cells.groupBy("user_id").agg(F.sum("lines").alias("lines"), F.sum("total").alias("total"))
    known = F.count("user_id").alias("buyers")
    sums = [F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), known, F.sum("total").alias("total")]
    one_user = F.col("user_id").isNotNull().cast("bigint")
    levels = {
        "user_product": cells.withColumn("buyers", one_user),
        "user": by_user.withColumn("buyers", one_user).withColumn("product_id", F.lit(None).cast("string")),
        "product": cells.groupBy("product_id").agg(*sums).withColumn("user_id", F.lit(None).cast("bigint")),
        "all": by_user.agg(*sums).withColumns({"user_id": F.lit(None).cast("bigint"), "product_id": F.lit(None).cast("string")}),
    }
    out = None
    for level, rows in levels.items():
        part = rows.select(
            F.lit(level).alias("level"), "user_id", "product_id", F.col("lines").cast("bigint"), "buyers", F.col("total").cast("decimal(38,2)")
        )
        out = part if out is None else out.unionByName(part)
    return out


def frequent_sets(orders: DataFrame, k: int = 100, least_size: int = 3, least_users: int = 2) -> DataFrame:
    """``rank, products, users``: the ``k`` sets of ``least_size`` or more products that most users ordered in full.

    Ties go to the smaller set, then to the one whose products come first. Orders without
    a user or a product are left out, and repeated orders don't matter.

    No set has more users than any of its products. So the search starts with the most
    popular products only, and grows sets one product at a time, keeping those with
    enough users. If it finds fewer than ``k``, half as many users are enough and it
    starts anew. Rare products, of which one user may have very many, are thus never
    combined unless all sets are rare.
    """
    spark, path = orders.sparkSession, new_job_dir(orders.sparkSession, "frequent-sets")
    present = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("product_id") != "")
    baskets = materialize(orders.where(present).select("user_id", "product_id").distinct(), f"{path}/baskets")
    popular = materialize(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("users")), f"{path}/products")
    # The 20th most popular product gives the first bound; any bound would do.
    top = [r.users for r in popular.orderBy(F.desc("users")).limit(20).collect()]
    enough = max(least_users, top[-1]) if top else least_users
    while True:
        found = _sets_of(baskets, popular, enough, k, least_size, f"{path}/users={enough}")
        if enough == least_users or found.limit(k).count() == k:
            order = Window.orderBy(F.desc("users"), F.size("products"), "products")
            best = found.orderBy(F.desc("users"), F.size("products"), "products").limit(k)
            return best.select(F.row_number().over(order).alias("rank"), "products", "users")
        enough = max(least_users, enough // 2)


def _sets_of(baskets: DataFrame, popular: DataFrame, enough: int, k: int, least_size: int, path: str) -> DataFrame:
    """Sets of ``least_size`` or more products with ``enough`` users, as far as the best ``k`` need them."""
    spark = baskets.sparkSession
    item = baskets.join(popular.where(F.col("users") >= enough).select("product_id"), "product_id", "left_semi")
    held = item.select("user_id", F.array("product_id").alias("products"))
    found = spark.createDataFrame([], "products array<string>, users bigint")
    size = 1
    while True:
        size += 1
        longer = held.join(item, "user_id").where(F.col("product_id") > F.element_at("products", -1))
        longer = longer.select("user_id", F.array_append("products", F.col("product_id")).alias("products"))
        sets = materialize(
            longer.groupBy("products").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= enough), f"{path}/size={size}"
        )
        if sets.isEmpty():
            return found
        if size >= least_size:
            found = found.unionByName(sets)
            best = [r.users for r in found.orderBy(F.desc("users")).limit(k).collect()]
            if len(best) == k:
                # A larger set comes after these unless it has more users.
                enough = max(enough, best[-1] + 1)
                sets = sets.where(F.col("users") >= enough)
        held = longer.join(sets.select("products"), "products", "left_semi")
