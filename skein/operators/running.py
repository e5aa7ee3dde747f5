"""Ordered positions and running sums within groups, safe against hot groups.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task, so a group holding a third of the data makes one task do a third of the
work. ``running_positions`` instead range-partitions on ``(group, order)``:
a hot group is spread over several consecutive partitions. Each partition
computes local positions with a window keyed by ``(partition, group)``; only
the groups at partition edges can continue across partitions, so a table of
at most two rows per partition carries counts, sums and the last value into
the next partition. That table has a size bound fixed by the partition count
and is broadcast. The locally numbered rows are checkpointed once, so the
carries and the rows always describe the same partitioning, also when tasks
are retried on other executors.

``running_by_block`` does the same for a numeric order column without
sampling or checkpointing: groups are cut into fixed blocks of order values.
``expand_copies`` turns a row that stands for many identical copies back into
numbered rows, spreading very large counts over tasks, because identical
rows share every key and could otherwise never be split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import default_parallelism, ensure_checkpoint_dir

_PID = "_run_pid"
_GROUP = "_run_group"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    value_col: str | Column | None = None,
    last_col: str | None = None,
    num_partitions: int | None = None,
    pos_col: str = "pos",
    before_col: str = "before",
    prev_col: str = "prev",
) -> DataFrame:
    """Add the 1-based position of each row within its group in ``order_cols`` order.

    With ``value_col``, ``before_col`` is the sum of that value over the earlier
    rows of the group (0 for the first row). With ``last_col``, ``prev_col`` is
    that column's value on the previous row of the group (NULL for the first).
    ``group_cols`` may be empty for a single global numbering. Rows that tie on
    every group and order column are numbered in an arbitrary order, so order
    columns should form a key where positions must be reproducible.
    """
    spark = df.sparkSession
    n = num_partitions or default_parallelism(spark)
    orders = [_as_col(c) for c in order_cols]
    gcols = list(group_cols)
    base = df if gcols else df.withColumn(_GROUP, F.lit(0))
    groups = gcols or [_GROUP]

    ranged = base.repartitionByRange(n, *[F.col(g) for g in groups], *orders).withColumn(
        _PID, F.spark_partition_id()
    )
    w = Window.partitionBy(_PID, *groups).orderBy(*orders)
    if gcols or value_col is not None or last_col is not None:
        local = ranged.withColumn("_lpos", F.row_number().over(w))
    else:
        # The row index within a sorted partition numbers all rows without a second shuffle.
        index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        local = ranged.sortWithinPartitions(*orders).withColumn("_lpos", index + 1)
    if value_col is not None:
        v = _as_col(value_col)
        local = local.withColumn("_lval", v).withColumn(
            "_lrun",
            F.coalesce(F.sum("_lval").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
    if last_col is not None:
        local = local.withColumn("_lprev", F.lag(last_col).over(w))

    # Both the carry table and the final rows must see one and the same range
    # partitioning; a reliable checkpoint pins it and cuts the lineage.
    ensure_checkpoint_dir(spark)
    local = local.checkpoint(eager=True)

    aggs = [F.count(F.lit(1)).alias("_n")]
    if value_col is not None:
        aggs.append(F.sum("_lval").alias("_sum"))
    if last_col is not None:
        aggs.append(F.max_by(F.col(last_col), F.col("_lpos")).alias("_last"))
    stats = local.groupBy(_PID, *groups).agg(*aggs)
    gkey = F.struct(*[F.col(g) for g in groups])
    edges = stats.groupBy(_PID).agg(F.min(gkey).alias("_first"), F.max(gkey).alias("_final"))
    boundary = (
        stats.join(F.broadcast(edges), _PID)
        .where(gkey.eqNullSafe(F.col("_first")) | gkey.eqNullSafe(F.col("_final")))
        .drop("_first", "_final")
    )
    prior = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_cn")]
    if value_col is not None:
        carry_cols.append(F.coalesce(F.sum("_sum").over(prior), F.lit(0)).alias("_cs"))
    if last_col is not None:
        carry_cols.append(F.last("_last", ignorenulls=True).over(prior).alias("_cl"))
    carries = boundary.select(_PID, *[F.col(g).alias(f"_c_{i}") for i, g in enumerate(groups)], *carry_cols)

    cond = F.col(_PID) == F.col("_cpid")
    for i, g in enumerate(groups):
        cond = cond & local[g].eqNullSafe(F.col(f"_c_{i}"))
    joined = local.join(
        F.broadcast(carries.withColumnRenamed(_PID, "_cpid")), cond, "left"
    )
    out = joined.withColumn(pos_col, F.col("_lpos") + F.coalesce(F.col("_cn"), F.lit(0)))
    if value_col is not None:
        out = out.withColumn(before_col, F.col("_lrun") + F.coalesce(F.col("_cs"), F.lit(0)))
    if last_col is not None:
        out = out.withColumn(
            prev_col, F.when(F.col("_lpos") == 1, F.col("_cl")).otherwise(F.col("_lprev"))
        )
    internal = {_PID, _GROUP, "_cpid", "_cn", "_cs", "_cl", "_lpos", "_lval", "_lrun", "_lprev"}
    internal |= {f"_c_{i}" for i in range(len(groups))}
    return out.drop(*[c for c in out.columns if c in internal])


def running_by_block(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str | Column | None = None,
    last_col: str | None = None,
    block_size: int = 1 << 20,
    pos_col: str = "pos",
    before_col: str = "before",
    prev_col: str = "prev",
) -> DataFrame:
    """``running_positions`` for a numeric order column, with no sampling and no checkpoint.

    Each group is cut into blocks of ``block_size`` consecutive order values,
    so no task holds more than one block of a hot group. Rows are hash
    partitioned once on ``(group, block)``; a window numbers rows inside each
    block, a small per-block table carries counts, sums and last values from
    earlier blocks of the group, and its join back reuses the rows'
    partitioning, so only the per-block table moves. Blocks are a pure
    function of the data, so retried tasks see the same layout. Group columns
    must not be NULL.
    """
    blk = "_blk"
    keys = [*group_cols, blk]
    based = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint"))
    w = Window.partitionBy(*keys).orderBy(order_col)
    local = based.withColumn("_lpos", F.row_number().over(w))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value_col is not None:
        local = local.withColumn("_lval", _as_col(value_col)).withColumn(
            "_lrun",
            F.coalesce(F.sum("_lval").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        aggs.append(F.sum("_lval").alias("_sum"))
    if last_col is not None:
        local = local.withColumn("_lprev", F.lag(last_col).over(w))
        aggs.append(F.max_by(F.col(last_col), F.col("_lpos")).alias("_last"))
    stats = local.groupBy(*keys).agg(*aggs)
    prior = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_cn")]
    if value_col is not None:
        carry_cols.append(F.coalesce(F.sum("_sum").over(prior), F.lit(0)).alias("_cs"))
    if last_col is not None:
        carry_cols.append(F.last("_last", ignorenulls=True).over(prior).alias("_cl"))
    carries = stats.select(*keys, *carry_cols)
    out = local.join(carries, keys, "left").withColumn(pos_col, F.col("_lpos") + F.col("_cn"))
    if value_col is not None:
        out = out.withColumn(before_col, F.col("_lrun") + F.col("_cs"))
    if last_col is not None:
        out = out.withColumn(prev_col, F.when(F.col("_lpos") == 1, F.col("_cl")).otherwise(F.col("_lprev")))
    return out.drop(blk, "_lpos", "_lval", "_lrun", "_lprev", "_cn", "_cs", "_cl")


def expand_copies(
    df: DataFrame,
    count_col: str,
    start_col: str,
    out_col: str,
    chunk: int = 1 << 20,
    num_partitions: int | None = None,
) -> DataFrame:
    """Turn each row standing for ``count_col`` identical copies back into that many rows.

    The copies are numbered ``start_col .. start_col + count - 1`` in
    ``out_col``. Rows are first cut into chunks of at most ``chunk`` copies that are
    spread over tasks, so one hugely repeated row is not expanded by a single task.
    """
    n = num_partitions or default_parallelism(df.sparkSession)
    count, start = F.col(count_col), F.col(start_col)
    first = F.sequence(start.cast("bigint"), (start + count - 1).cast("bigint"), F.lit(chunk).cast("bigint"))
    pieces = df.where(count >= 1).withColumn("_from", F.explode(first))
    pieces = pieces.withColumn("_to", F.least(F.col("_from") + chunk, start + count) - 1)
    spread = pieces.repartition(n, "_from", *[c for c in df.columns if c != count_col][:3])
    return spread.withColumn(out_col, F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")
