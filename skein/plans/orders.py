"""Order and product jobs over the ``order_rows`` and ``products`` tables.

``order_rows``: ``order_id, user_id, product_id, count`` as an export gives
them (rows with one ``order_id`` are identical copies). ``products``:
``product_id, product_name, unit_price``, where a ``product_id`` may be listed
twice. Product ids are matched as exact text throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import baskets, joins
from skein.operators import orders as checks
from skein.operators.bloom import bloom_build, might_contain
from skein.operators.running import expand_copies, running_by_block, running_positions
from skein.functions.text import field
from skein.session import materialize, new_job_dir, table
from skein.sources.delimited import read_delimited, write_delimited
from skein.sources.sequence import read_sequence_file, write_sequence_file

ORDER_COLUMNS = ["order_id", "user_id", "product_id", "count"]
PRODUCT_COLUMNS = ["product_id", "product_name", "unit_price"]


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "order_rows").select(*ORDER_COLUMNS)


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "products").select(*PRODUCT_COLUMNS)


def order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line with its product's name, price and amount; written as CSV."""
    job = new_job_dir(spark, "order_amounts")
    report = materialize(joins.order_amounts(_orders(spark, tables_dir), _products(spark, tables_dir)), f"{job}/result")
    write_delimited(report, f"{job}/report")
    return report


ORDER_AMOUNTS_SQL = """
SELECT o.order_id, o.user_id, o.product_id, p.product_name, p.unit_price, o.count,
       CAST(CAST(p.unit_price AS DECIMAL(38,2)) * o.count AS DECIMAL(38,2)) AS amount_value
FROM order_rows o JOIN products p ON o.product_id = p.product_id
WHERE o.product_id <> ''
"""


def order_amounts_reduce_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order amount report computed with a sort-merge (reduce-side) join."""
    job = new_job_dir(spark, "order_amounts_reduce_side")
    report = joins.order_amounts(
        _orders(spark, tables_dir), _products(spark, tables_dir), join=joins.sort_merge_join
    )
    report = materialize(report, f"{job}/result")
    write_delimited(report, f"{job}/report")
    return report


def orders_grouped_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's catalogue rows (tag 1) then its orders (tag 2), numbered by ``seq``.

    Catalogue rows are ordered by name then price (NULLs first), orders by
    ``order_id``. Identical rows (repeated exports) are first collapsed with
    their multiplicity, numbered with a running sum of multiplicities, and
    expanded again, so neither a hot product nor a hugely repeated row is
    handled by one task. Orders are numbered block-wise on ``order_id`` and
    start after their product's catalogue rows; the much smaller catalogue is
    numbered on its own. The result is written range-partitioned and sorted,
    so each group is contiguous and in ``seq`` order in the output files.
    """
    present = "product_id IS NOT NULL AND product_id <> ''"
    products = _products(spark, tables_dir).where(present)
    orders = _orders(spark, tables_dir).where(present)

    catalogue = products.groupBy("product_id", "product_name", "unit_price").agg(F.count(F.lit(1)).alias("_copies"))
    numbered_catalogue = running_positions(
        catalogue,
        ["product_id"],
        [F.col("product_name").asc_nulls_first(), F.col("unit_price").asc_nulls_first()],
        value_col="_copies",
        pos_col="_pos",
        before_col="_before",
    ).withColumn("_start", F.col("_before") + 1)
    catalogue_rows = expand_copies(numbered_catalogue.drop("_pos", "_before"), "_copies", "_start", "seq").withColumn(
        "tag", F.lit(1)
    )

    per_product = catalogue.groupBy("product_id").agg(F.sum("_copies").alias("_catalogue_rows"))
    collapsed = orders.groupBy("product_id", "order_id", "user_id", "count").agg(F.count(F.lit(1)).alias("_copies"))
    numbered_orders = running_by_block(
        collapsed, ["product_id"], "order_id", value_col="_copies", pos_col="_pos", before_col="_before"
    )
    numbered_orders = numbered_orders.join(per_product, "product_id", "left").withColumn(
        "_start", F.coalesce(F.col("_catalogue_rows"), F.lit(0)) + F.col("_before") + 1
    )
    order_rows = expand_copies(
        numbered_orders.drop("_pos", "_before", "_catalogue_rows"), "_copies", "_start", "seq"
    ).withColumn("tag", F.lit(2))

    out = catalogue_rows.unionByName(order_rows, allowMissingColumns=True).select(
        "product_id",
        F.col("seq").cast("bigint").alias("seq"),
        F.col("tag").cast("int").alias("tag"),
        "product_name",
        "unit_price",
        "order_id",
        "user_id",
        "count",
    )
    path = new_job_dir(spark, "orders_grouped_by_product")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out.repartitionByRange(n, "product_id", "seq").sortWithinPartitions("product_id", "seq").write.parquet(path)
    return spark.read.parquet(path)


ORDERS_GROUPED_BY_PRODUCT_SQL = """
WITH u AS (
  SELECT product_id, 1 AS tag, product_name, unit_price,
         NULL::BIGINT AS order_id, NULL::BIGINT AS user_id, NULL::BIGINT AS count
  FROM products WHERE product_id IS NOT NULL AND product_id <> ''
  UNION ALL
  SELECT product_id, 2, NULL, NULL, order_id, user_id, count
  FROM order_rows WHERE product_id IS NOT NULL AND product_id <> ''
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id
                          ORDER BY tag, product_name NULLS FIRST, unit_price NULLS FIRST, order_id) AS seq,
       tag, product_name, unit_price, order_id, user_id, count
FROM u
"""


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines and product rows in one data set, labelled ``orders`` / ``products``."""
    out = joins.tagged_union(
        {"orders": _orders(spark, tables_dir), "products": _products(spark, tables_dir)}
    )
    return out.select(
        "source", "order_id", "user_id", "product_id", "count", "product_name", "unit_price"
    )


TAGGED_UNION_SQL = """
SELECT 'orders' AS source, order_id, user_id, product_id, count,
       NULL::VARCHAR AS product_name, NULL::DECIMAL(12,2) AS unit_price FROM order_rows
UNION ALL
SELECT 'products', NULL, NULL, product_id, NULL, product_name, unit_price FROM products
"""


def member_groups(member_lines: DataFrame) -> DataFrame:
    """Distinct groups (second ``#`` field) of ``member#group`` lines."""
    return (
        member_lines.select(field("line", "#", 1).alias("member_group"))
        .where(F.col("member_group").isNotNull())
        .distinct()
    )


def product_group_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product row paired with every distinct member group."""
    groups = member_groups(table(spark, tables_dir, "member_lines"))
    return joins.cross_join(_products(spark, tables_dir), groups).select(
        "product_id", "product_name", "unit_price", "member_group"
    )


PRODUCT_GROUP_GRID_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, '#+$', ''), '#') AS parts, line FROM member_lines),
g AS (SELECT DISTINCT parts[2] AS member_group FROM f WHERE line <> '' AND len(parts) >= 2)
SELECT p.product_id, p.product_name, p.unit_price, g.member_group FROM products p CROSS JOIN g
"""


def orders_without_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose product id is NULL, empty or matches no product exactly."""
    return joins.unmatched_rows(_orders(spark, tables_dir), _products(spark, tables_dir), "product_id").select(
        *ORDER_COLUMNS
    )


ORDERS_WITHOUT_PRODUCT_SQL = """
SELECT o.order_id, o.user_id, o.product_id, o.count FROM order_rows o
WHERE o.product_id IS NULL OR o.product_id = ''
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
"""


def user_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines and total amount per user (NULL users form one group)."""
    report = joins.order_amounts(_orders(spark, tables_dir), _products(spark, tables_dir))
    return report.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount_value").cast("decimal(38,2)").alias("total")
    )


USER_ORDER_TOTALS_SQL = f"""
SELECT user_id, count(*) AS lines, CAST(sum(amount_value) AS DECIMAL(38,2)) AS total
FROM ({ORDER_AMOUNTS_SQL}) r GROUP BY user_id
"""


def top_products_by_amount(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest total order amount, ties by product id."""
    report = joins.order_amounts(_orders(spark, tables_dir), _products(spark, tables_dir))
    totals = (
        report.groupBy("product_id")
        .agg(F.sum("amount_value").cast("decimal(38,2)").alias("total"))
        .where(F.col("total").isNotNull())
    )
    top = totals.orderBy(F.col("total").desc(), F.col("product_id").asc()).limit(k)
    from skein.operators.organize import rank_rows

    return rank_rows(top, [F.col("total").desc(), F.col("product_id").asc()]).select(
        "rank", "product_id", "total"
    )


TOP_PRODUCTS_BY_AMOUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, product_id) AS INTEGER) AS rank, product_id, total
FROM (SELECT product_id, CAST(sum(amount_value) AS DECIMAL(38,2)) AS total
      FROM ({ORDER_AMOUNTS_SQL}) r GROUP BY product_id HAVING sum(amount_value) IS NOT NULL) t
ORDER BY total DESC, product_id LIMIT 10
"""


def bloom_prefilter_orders(spark: SparkSession, tables_dir: str, fpp: float = 0.01) -> DataFrame:
    """Order lines whose product id may be a product, by a Bloom filter of product ids.

    The filter is sized for the distinct product ids at ``fpp`` and saved with
    its size, hash count and hash name.
    """
    ids = _products(spark, tables_dir).select("product_id").distinct()
    bloom = bloom_build(ids, "product_id", ids.count(), fpp)
    path = new_job_dir(spark, "bloom_prefilter_orders")
    bloom.save(path)
    from skein.operators.bloom import BloomFilter

    saved = BloomFilter.load(spark, path)
    return might_contain(_orders(spark, tables_dir), "product_id", saved).select(*ORDER_COLUMNS)


PROBLEMS = ("bad_count", "no_product", "no_user", "repeated")


def validate_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id`` with its copies and a sorted array of problems."""
    # Rows with one order_id are identical copies, so grouping on every column
    # keeps one row per order and plans as a hash aggregate.
    per_order = orders.groupBy("order_id", "user_id", "product_id", "count").agg(
        F.count(F.lit(1)).alias("copies")
    )
    checks = F.array(
        F.when(F.col("count").isNull() | (F.col("count") < 1), F.lit("bad_count")),
        F.when(F.col("product_id").isNull() | (F.col("product_id") == ""), F.lit("no_product")),
        F.when(F.col("user_id").isNull(), F.lit("no_user")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
    )
    return per_order.select(
        "order_id", "user_id", "product_id", "count", "copies",
        F.filter(checks, lambda x: x.isNotNull()).alias("problems"),
    )


def validate_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each exported order; write clean orders once each and quarantine the rest."""
    checked = validate_orders(_orders(spark, tables_dir))
    path = new_job_dir(spark, "validate_order_rows")
    checked.write.parquet(f"{path}/checked")
    result = spark.read.parquet(f"{path}/checked")
    blocking = F.size(F.array_remove("problems", "repeated")) > 0
    result.where(~blocking).select(*ORDER_COLUMNS).write.parquet(f"{path}/clean")
    result.where(blocking).write.parquet(f"{path}/quarantine")
    return result


VALIDATE_ORDER_ROWS_SQL = """
WITH g AS (
  SELECT order_id, any_value(user_id) AS user_id, any_value(product_id) AS product_id,
         any_value(count) AS count, count(*) AS copies
  FROM order_rows GROUP BY order_id)
SELECT order_id, user_id, product_id, count, copies,
       list_filter([CASE WHEN count IS NULL OR count < 1 THEN 'bad_count' END,
                    CASE WHEN product_id IS NULL OR product_id = '' THEN 'no_product' END,
                    CASE WHEN user_id IS NULL THEN 'no_user' END,
                    CASE WHEN copies > 1 THEN 'repeated' END], lambda x: x IS NOT NULL) AS problems
FROM g
"""


def _write_order_report(checked: DataFrame, output_path: str, mode: str) -> None:
    """Good orders as comma-separated files below ``report``, all others below ``quarantine``."""
    ok = F.col("status") == "ok"
    write_delimited(checked.where(ok).drop("status"), f"{output_path}/report", mode=mode)
    write_delimited(checked.where(~ok).select(*ORDER_COLUMNS, "status"), f"{output_path}/quarantine", mode=mode)


def clean_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order once with its amount, or with the reason why it has none; both are written."""
    job = new_job_dir(spark, "clean_order_report")
    checked = materialize(checks.check_orders(_orders(spark, tables_dir), _products(spark, tables_dir)), f"{job}/result")
    _write_order_report(checked, job, "errorifexists")
    return checked


def clean_order_report_from_files(
    spark: SparkSession, orders_path: str, products_path: str, output_path: str
) -> DataFrame:
    """The checked order report from comma-separated exports with a header line.

    Fields are taken by position: ``order_id, user_id, product_id, count`` and
    ``product_id, product_name, unit_price``. ``output_path`` gets the folders
    ``report`` and ``quarantine``, in place of those of an earlier run.
    """
    orders = read_delimited(
        spark, orders_path, "order_id bigint, user_id bigint, product_id string, count bigint", quoted=True
    )
    products = read_delimited(
        spark, products_path, "product_id string, product_name string, unit_price decimal(12,2)", quoted=True
    )
    checked = materialize(checks.check_orders(orders, products), new_job_dir(spark, "clean_order_report"))
    _write_order_report(checked, output_path.rstrip("/"), "overwrite")
    return checked


CLEAN_ORDER_REPORT_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, nullif(product_id, '') AS product_id, count FROM order_rows),
p AS (SELECT product_id, count(*) AS versions, max(product_name) AS product_name, max(unit_price) AS unit_price
      FROM (SELECT DISTINCT product_id, nullif(product_name, '') AS product_name, unit_price FROM products)
      WHERE product_id <> '' GROUP BY product_id),
s AS (SELECT o.*, p.product_name, p.unit_price,
             CASE WHEN user_id IS NULL OR o.product_id IS NULL OR count IS NULL OR count < 1 THEN 'invalid'
                  WHEN versions IS NULL THEN 'unknown_product' WHEN versions > 1 THEN 'ambiguous_product'
                  WHEN unit_price IS NULL THEN 'no_price' ELSE 'ok' END AS status
      FROM o LEFT JOIN p ON o.product_id = p.product_id)
SELECT order_id, user_id, product_id, count, status,
       CASE WHEN status = 'ok' THEN product_name END AS product_name,
       CASE WHEN status = 'ok' THEN unit_price END AS unit_price,
       CASE WHEN status = 'ok' THEN CAST(CAST(unit_price AS DECIMAL(38,2)) * count AS DECIMAL(38,2)) END AS amount_value
FROM s
"""


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ordered product, the ten others that most of the same users ordered."""
    return checks.bought_together(_orders(spark, tables_dir), k=10)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, product_id FROM order_rows WHERE user_id IS NOT NULL AND product_id <> ''),
c AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS users
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY users DESC, other_product_id) AS INTEGER) AS rank,
       other_product_id, users
FROM c QUALIFY rank <= 10
"""


def sequence_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write product id and name pairs as a SequenceFile and read them back."""
    pairs = _products(spark, tables_dir).select("product_id", "product_name")
    path = new_job_dir(spark, "sequence_file_round_trip")
    write_sequence_file(pairs, path, "product_id", "product_name")
    return read_sequence_file(spark, path, "product_id string, product_name string")


SEQUENCE_FILE_ROUND_TRIP_SQL = "SELECT product_id, product_name FROM products"


# ---------------------------------------------------------------- subtotals and product sets


def order_amount_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amounts by user and product, by user, by product and overall, in one table."""
    return baskets.amount_subtotals(joins.order_amounts(_orders(spark, tables_dir), _products(spark, tables_dir)))


ORDER_AMOUNT_SUBTOTALS_SQL = f"""
SELECT CASE GROUPING(user_id, product_id) WHEN 0 THEN 'user_product' WHEN 1 THEN 'user' WHEN 2 THEN 'product' ELSE 'all' END AS level,
       user_id, product_id, count(*) AS lines, count(DISTINCT user_id) AS buyers,
       CAST(sum(amount_value) AS DECIMAL(38,2)) AS total
FROM ({ORDER_AMOUNTS_SQL}) r GROUP BY GROUPING SETS ((user_id, product_id), (user_id), (product_id), ())
"""


def frequent_product_sets(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The hundred sets of three or more products that most users ordered in full."""
    return baskets.frequent_sets(_orders(spark, tables_dir), k)
