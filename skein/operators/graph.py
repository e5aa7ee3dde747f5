"""Connected groups of things that are linked in pairs or through something shared.

Links are rewritten in turns until every node points at the smallest node of its
group: larger neighbours of a node move to its smallest neighbour, then its smaller
ones do. The number of turns grows with the logarithm of the longest chain. A node
with very many links is worked on in parts, so no task reads all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.session import materialize, new_job_dir

#: Parts into which the links of one node are divided.
PARTS = 64


def with_group_value(rows: DataFrame, key: str, spread_by: str, name: str, value: Column, merge, parts: int = PARTS) -> DataFrame:
    """``rows`` with ``name``, an aggregate over all rows of their ``key``.

    The rows of a key are divided by ``spread_by``. Each part is aggregated to
    ``value``, ``merge`` joins the parts' values, and every part gets the result
    back, so the rows of a frequent key stay spread.
    """
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)))
    in_part = spread.groupBy(key, "_part").agg(value.alias(name))
    overall = in_part.groupBy(key).agg(merge(name).alias(name), F.collect_list("_part").alias("_parts"))
    return spread.join(overall.withColumn("_part", F.explode("_parts")).drop("_parts"), [key, "_part"]).drop("_part")


def _with_smallest(rows: DataFrame, key: str, value: str, parts: int) -> DataFrame:
    return with_group_value(rows, key, value, "smallest", F.min(value), F.min, parts)


def star_links(members: DataFrame, node: str, shared: str, parts: int = PARTS) -> DataFrame:
    """Links ``(a, b)`` that join all nodes with the same ``shared`` value, one for each row.

    Each node is linked to the smallest one with its value instead of to all of
    them. Rows without a node or a value give no link.
    """
    rows = members.select(F.col(shared).alias("_shared"), F.col(node).alias("a")).dropna().distinct()
    return _with_smallest(rows, "_shared", "a", parts).select("a", F.col("smallest").alias("b"))


def connected_components(links: DataFrame, parts: int = PARTS) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``; a component's name is its smallest node.

    Direction, repeats and self-links don't matter. Nodes without a link to
    another node don't appear, nor do links with a null end.
    """

    def stored(df: DataFrame) -> DataFrame:
        return materialize(df, new_job_dir(links.sparkSession, "links"))

    now = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (state := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()) != before:
        before = state
        if not state[0]:
            break
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_smallest(both, "a", "b", parts).where("b > a")
        moved = larger.select(F.col("b").alias("a"), F.least("a", "smallest").alias("b"))
        small = _with_smallest(moved, "a", "b", parts)
        now = stored(
            small.where("b != smallest")
            .select(F.col("b").alias("a"), F.col("smallest").alias("b"))
            .unionByName(small.select("a", F.col("smallest").alias("b")))
            .distinct()
        )
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def linked_groups(members: DataFrame, node: str, shared: str, parts: int = PARTS) -> DataFrame:
    """``(node, component, size)`` of each node in ``members``, linked by equal ``shared`` values.

    ``component`` is the smallest node that any chain of links reaches and
    ``size`` the number of different nodes in it. A node whose values are all
    null or its own is a group of one; rows without a node are left out.
    """
    nodes = members.select(F.col(node).alias("node")).dropna().distinct()
    found = connected_components(star_links(members, node, shared, parts), parts)
    named = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sized = with_group_value(named, "component", "node", "size", F.count(F.lit(1)), F.sum, parts)
    return sized.select("node", "component", "size")
