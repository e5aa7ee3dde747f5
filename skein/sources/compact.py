"""Compaction of text data into a fixed number of compressed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.sources.lines import LZOP_CODEC


def compact(
    df: DataFrame,
    path: str,
    num_files: int = 5,
    codec: str = LZOP_CODEC,
    line_col: str = "line",
    group_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Rewrite ``line_col`` as ``num_files`` compressed text files (per ``partition_by`` folder).

    Rows sharing ``group_by`` (for example the input file and split they came
    from) land in the same output file, in ``order_by`` order. Content is
    unchanged, byte for byte. Without ``partition_by``, groups are dealt out
    round-robin by a dense group number, so exactly ``num_files`` files are
    written whenever there are that many groups; with ``partition_by`` each
    folder gets at most ``num_files`` files.
    """
    groups = [F.col(g) for g in group_by]
    if partition_by or not groups:
        slot = F.pmod(F.xxhash64(*(groups or [F.col(line_col)])), F.lit(num_files))
        keyed = df.withColumn("_slot", slot.cast("int"))
    else:
        from skein.operators.ids import dense_ids

        numbered = dense_ids(df.select(*group_by).distinct(), [F.col(g) for g in group_by], col="_group_id")
        slots = numbered.select(*group_by, (F.pmod(F.col("_group_id") - 1, F.lit(num_files))).cast("int").alias("_slot"))
        keyed = df.join(slots, list(group_by))
    if partition_by:
        laid = keyed.repartition(*[F.col(p) for p in partition_by], F.col("_slot"))
    else:
        laid = keyed.repartitionById(num_files, F.col("_slot"))
    laid = laid.sortWithinPartitions(*partition_by, *group_by, *order_by)
    w = laid.select(F.col(line_col).alias("value"), *partition_by).write.mode(mode).option(
        "compression", codec
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)
