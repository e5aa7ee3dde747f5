"""Joins and patterns over time: the last known state, ranges that hold an event, steps in order, periods.

Times are whole numbers such as epoch seconds. A key's history is cut into blocks of
time that separate tasks handle, and small tables carry the last state from block to
block, so no task needs the whole history of a busy key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.running import running_by_block

DAY = 86400


def last_known(
    df: DataFrame,
    on: Sequence[str],
    time_col: str,
    state: Column,
    out_col: str,
    order: Sequence[Column | str] = (),
    block: int = DAY,
) -> DataFrame:
    """Add ``out_col``: the last ``state`` that isn't NULL at or before each row of its group.

    Rows are ordered by ``time_col``, then by ``order``, which should settle ties. Rows
    are shuffled once on the group and the block of time, and a second call with the
    same group and block reuses that layout. Rows with a NULL in ``on`` or ``time_col``
    are kept, but take only what their own block has.
    """
    keys = [*on, "_block"]
    ties = {f"_tie{i}": F.col(c) if isinstance(c, str) else c for i, c in enumerate(order)}
    rows = df.withColumns({"_block": F.floor(F.col(time_col) / block).cast("bigint"), "_state": state, **ties})
    in_order = Window.partitionBy(*keys).orderBy(time_col, *ties)
    rows = rows.withColumn("_here", F.last("_state", ignorenulls=True).over(in_order))
    place = F.when(F.col("_state").isNotNull(), F.struct(time_col, *ties))
    ends = rows.groupBy(*keys).agg(F.max_by("_state", place).alias("_end"))
    earlier = Window.partitionBy(*on).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    joined = rows.join(carried, keys, "left").withColumn(out_col, F.coalesce("_here", "_before"))
    return joined.select(*[c for c in df.columns if c != out_col], out_col)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    ties: Sequence[str] = (),
    out_col: str = "last",
    same_time: bool = True,
    block: int = DAY,
) -> DataFrame:
    """Each row of ``left`` with the last row of ``right`` of its group, at or before its time.

    ``out_col`` holds that row as a struct, or NULL if there is none. Of several at one
    time the last by ``ties`` counts. With ``same_time=False`` only earlier rows do.
    Rows of ``left`` without a key or a time are kept and match nothing; repeated rows
    are kept too. Both inputs are merged in time order, so a row is never paired with
    more than one other.
    """
    asked = left.select(
        *on, F.col(left_time).cast("bigint").alias("_time"), F.lit(int(same_time)).alias("_side"), F.struct("*").alias("_row")
    )
    known = right.dropna(subset=[*on, right_time]).select(
        *on,
        F.col(right_time).cast("bigint").alias("_time"),
        F.lit(int(not same_time)).alias("_side"),
        F.struct(*ties, F.lit(0)).alias("_order"),
        F.struct("*").alias("_known"),
    )
    merged = asked.unionByName(known, allowMissingColumns=True)
    found = last_known(merged, on, "_time", F.col("_known"), "_found", ["_side", "_order"], block)
    return found.where(F.col("_row").isNotNull()).select("_row.*", F.col("_found").alias(out_col))


def interval_join(
    points: DataFrame, ranges: DataFrame, on: Sequence[str], time_col: str, start_col: str, end_col: str, bucket: int = DAY
) -> DataFrame:
    """Each row of ``points`` with each row of ``ranges`` of its group that holds its time, both ends included.

    Besides ``on`` the inputs may not share column names. Time is cut into buckets of
    ``bucket`` seconds: a range is copied to each one it touches, and a point lies in
    one, so every match is made once and only within a bucket. Choose ``bucket`` near
    the usual length of a range. NULL keys and times and ranges that end before they
    start match nothing.
    """
    first, last = (F.floor(F.col(c) / bucket).cast("bigint") for c in (start_col, end_col))
    valid = ranges.where(F.col(start_col) <= F.col(end_col))
    cut = valid.withColumn("_bucket", F.explode(F.sequence(first, last)))
    placed = points.withColumn("_bucket", F.floor(F.col(time_col) / bucket).cast("bigint"))
    inside = F.col(time_col).between(F.col(start_col), F.col(end_col))
    return placed.join(cut, [*on, "_bucket"]).where(inside).drop("_bucket")


def steps_in_order(
    events: DataFrame, on: Sequence[str], time_col: str, kind_col: str, steps: Sequence[str], block: int = DAY
) -> DataFrame:
    """Events of the last of ``steps`` that the other steps preceded, in order, in the same group.

    Adds ``steps``, a struct with the time of each earlier step as ``step_1``, ``step_2``
    and so on. Going back from the last step, each is the latest one before the step
    that follows it; events at the same time don't precede each other. Other events in
    between don't matter, and an event may serve several patterns. ``steps`` are
    different kinds, two or more.
    """
    if len(steps) < 2 or len(set(steps)) < len(steps):
        raise ValueError("steps must be two or more different kinds")
    kind = F.col(kind_col)
    rows = events.where(kind.isin(*steps) & F.col(time_col).isNotNull())
    for i, step in enumerate(steps[:-1]):
        earlier = [F.col(f"_done.step_{j + 1}") for j in range(i)]
        state = F.when(kind == step, F.struct(*earlier, F.col(time_col).alias(f"step_{i + 1}")))
        # At one time the rows of this step come last, so that nothing else there sees them.
        rows = last_known(rows, on, time_col, state, "_done", [kind == step], block)
    complete = [F.col(f"_done.step_{i + 1}").isNotNull() for i in range(len(steps) - 1)]
    done = rows.where(kind == steps[-1])
    for condition in complete:
        done = done.where(condition)
    return done.withColumnRenamed("_done", "steps")


def periods(points: DataFrame, key: str, time_col: str, value_col: str, block: int = 16 * DAY) -> DataFrame:
    """``key, value, valid_from, valid_to``: from when to when each value held.

    ``points`` has one row for each key and time, without NULLs. A period starts where
    the value differs from the one before and ends, exclusive, where the next starts;
    the last one has no end.
    """
    seen = running_by_block(points.select(key, time_col, value_col), [key], time_col, last_col=value_col, block_size=block, prev_col="_prev")
    starts = seen.where(F.col("_prev").isNull() | (F.col("_prev") != F.col(value_col))).select(
        key, value_col, F.col(time_col).alias("valid_from"), (-F.col(time_col)).alias("_back")
    )
    ended = running_by_block(starts, [key], "_back", last_col="valid_from", block_size=block, prev_col="valid_to")
    return ended.select(key, value_col, "valid_from", "valid_to")
