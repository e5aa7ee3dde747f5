"""Binary key/value files (Hadoop SequenceFile) of text keys and values.

A SequenceFile declares one key class and one value class per file, and a
Text slot cannot hold NULL. Pairs are therefore written into one folder per
NULL pattern: ``kv`` (Text, Text), ``k_`` (Text, NullWritable), ``_v`` and
``__``; a NullWritable slot reads back as NULL. Non-text columns are written
as their text form and cast back by the schema on read. Spark reaches these
files only through the RDD API, so rows cross into Python at this edge.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_PATTERNS = {"kv": (True, True), "k_": (True, False), "_v": (False, True), "__": (False, False)}


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``(key, value)`` pairs of ``df`` as SequenceFiles under ``path``."""
    pairs = df.select(F.col(key).cast("string").alias("k"), F.col(value).cast("string").alias("v"))
    # The input is computed once and kept while the per-pattern files are written.
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, (has_key, has_value) in NULL_PATTERNS.items():
            part = pairs.where(
                (F.col("k").isNotNull() if has_key else F.col("k").isNull())
                & (F.col("v").isNotNull() if has_value else F.col("v").isNull())
            )
            rdd = part.rdd.map(lambda r: (r[0], r[1]))
            if rdd.isEmpty():
                continue
            rdd.saveAsSequenceFile(f"{path}/{name}")
    finally:
        pairs.unpersist()


def read_sequence_file(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the pairs under ``path`` into a two-column DataFrame of ``schema``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    names = [f.name for f in schema.fields]
    raw = spark.sparkContext.sequenceFile(f"{path}/*/part-*")
    as_text = spark.createDataFrame(raw, f"`{names[0]}` string, `{names[1]}` string")
    return as_text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
