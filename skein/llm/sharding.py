"""Shards along a Hilbert curve over document metadata.

Each dimension is quantised to ``2 ** bits`` cells: numbers between quantiles of
the whole table, other values by a checksum. Rows are sorted by the index of
their cell on the curve, which keeps rows that are close in all dimensions
together, and the order is cut into runs of equal row counts. A shard's files
then cover a small box in every dimension, so that filters on any of them skip
most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skein.llm.common import send_library, stored
from skein.session import default_parallelism


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Indices on the Hilbert curve of points, one row of ``bits``-bit coordinates each."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[i] ^= swap
            x[0] ^= np.where(high, low, 0 if i == 0 else swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            index = index << 1 | ((row ^ turn) >> level) & 1
    return index


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    tie_columns: Sequence[str] = (),
    bits: int = 5,
) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``docs``; shards' row counts differ by one at most.

    Shards follow the curve; ``slot`` numbers a shard's rows from 0 in the order
    of the curve. ``tie_columns`` order rows of one cell, so that equal ones are
    neighbours. Nulls share the first cell of their dimension. Columns that are
    already named ``shard`` or ``slot`` are replaced. No row is lost or
    repeated, also where rows are equal in every column; with fewer rows than
    shards some shards are empty.
    """
    docs = docs.drop("shard", "slot")
    numbers = [d for d in dimensions if isinstance(docs.schema[d].dataType, NumericType)]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = docs.agg(*[F.percentile_approx(d, steps).alias(d) for d in numbers]).first() if numbers else {}
    cells = []
    for d in dimensions:
        if d in numbers:
            bounds = sorted(set(found[d] or []))
            cell = sum((F.when(F.col(d) > F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
        else:
            cell = F.crc32(F.col(d).cast("string").cast("binary")) % (1 << bits)
        cells.append(F.coalesce(cell.cast("int"), F.lit(0)))

    send_library(docs)

    @F.pandas_udf("long")
    def index(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([c.to_numpy() for c in columns], axis=1), bits))

    keys = ["_index", *tie_columns, "_row"]
    sorted_rows = stored(
        docs.withColumn("_index", index(*cells))
        .withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(default_parallelism(docs.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() % (1 << 33)),
        "shards",
    )
    # One row for each partition.
    parts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    total = sorted_rows.count()
    return (
        sorted_rows.join(F.broadcast(before), "_part")
        .withColumn("_at", F.col("_row") + F.col("_before"))
        .withColumn("shard", F.expr(f"cast(_at * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"_at - (cast(shard as bigint) * {total} + {shards - 1}) div {shards}"))
        .drop("_part", "_row", "_index", "_before", "_at")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, rows in slot order within its files."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
