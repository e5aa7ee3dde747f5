"""Text files as lines: reading (plain or compressed), byte offsets, and writing
``key TAB value`` text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Hadoop codec class for lzop files, bundled with Spark; readers must name it.
LZOP_CODEC = "io.airlift.compress.lzo.LzopCodec"


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    with_path: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """One row per line of the files under ``paths``; the codec follows the file extension.

    gzip, bzip2 and lzop (``.lzo``) files are decompressed. Lines end at
    ``\n``, ``\r\n`` or ``\r`` unless ``line_sep`` names the one separator
    (use ``"\n"`` to read back text written by ``write_text`` byte for byte).
    ``with_path`` adds the file each line came from as ``file_path``.
    """
    p = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("io.compression.codecs", LZOP_CODEC)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(p)
    df = df.withColumnRenamed("value", "line")
    if with_path:
        df = df.withColumn("file_path", F.col("_metadata.file_path"))
    return df


def read_lines_with_offset(spark: SparkSession, paths: str | Sequence[str], with_path: bool = False) -> DataFrame:
    """``offset, line``: each line with the byte offset where it starts in its file, uncompressed.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``. ``with_path`` adds the file as ``path``.
    Offsets are running sums of line lengths within each block that a task reads,
    plus the lengths of the file's earlier blocks, so a large file stays spread.
    What lies between two ``\\n`` is read in one piece. A byte order mark that starts
    an uncompressed file is counted, but is no part of the first line.
    """
    value, block = F.col("value"), ["path", "_block"]
    returns = F.endswith(value, F.lit("\r"))
    body = F.when(returns, F.left(value, F.char_length(value) - 1)).otherwise(value)
    read = (
        spark.read.option("io.compression.codecs", LZOP_CODEC)
        .option("lineSep", "\n")
        .text([paths] if isinstance(paths, str) else list(paths))
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_size").alias("_size"),
            F.monotonically_increasing_id().alias("_row"),
            "value",
        )
    )
    in_block = read.groupBy(*block).agg(F.sum(F.octet_length(value) + 1).alias("_bytes"), F.max("_size").alias("_size"))
    of_file = Window.partitionBy("path")
    earlier = of_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # The last line may lack its separator; three bytes more than all lines have are a byte order mark.
    unread = F.col("_size") - F.sum("_bytes").over(of_file)
    mark = F.when(unread.isin(2, 3) & ~F.col("path").rlike(r"\.(gz|bz2|lzo|zst|snappy|lz4|deflate)$"), 3).otherwise(0)
    starts = in_block.select(*block, (F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)) + mark).alias("_start"))

    parts = F.when(F.contains(value, F.lit("\r")), F.split(body, "\r", -1)).otherwise(F.array(value))
    lines = read.select(*block, "_row", returns.alias("_returns"), F.size(parts).alias("_parts"), F.posexplode(parts).alias("_part", "line"))
    ends_twice = F.col("_returns") & (F.col("_part") == F.col("_parts") - 1)
    before = Window.partitionBy(*block).orderBy("_row", "_part").rowsBetween(Window.unboundedPreceding, -1)
    length = F.octet_length("line") + 1 + ends_twice.cast("int")
    placed = lines.withColumn("_before", F.coalesce(F.sum(length).over(before), F.lit(0))).join(starts, block)
    first = F.when((F.col("_start") == 3) & (F.col("_block") == 0) & (F.col("_before") == 0), 0)
    offset = F.coalesce(first, F.col("_start") + F.col("_before")).cast("bigint").alias("offset")
    return placed.select(*(["path"] if with_path else []), offset, "line")


def write_text(
    df: DataFrame,
    path: str,
    cols: Sequence[str | Column],
    sep: str = "\t",
    mode: str = "errorifexists",
    compression: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``cols`` joined by ``sep`` as text lines; a NULL field is left out.

    By default an existing output folder is an error; pass
    ``mode="overwrite"`` to replace it.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    out = df.select(F.concat_ws(sep, *[f.cast("string") for f in fields]).alias("value"), *partition_by)
    w = out.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)
