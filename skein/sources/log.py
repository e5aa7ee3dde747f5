"""A partitioned message log read in bounded ranges, with an offset ledger.

The log is any DataFrame in the shape ``topic, partition, offset, value``
(plus optional ``key`` and ``append_time``): a stored log table, or a batch
read of a Kafka topic, ``spark.read.format("kafka")``, with ``value`` cast to
text. The ledger holds ``topic, partition, next_offset``: the first offset
not yet loaded.

A message is identified by ``(topic, partition, offset)``; rows sharing that
identity are redelivered copies and count once. Offsets may have gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic", "partition", "offset"]
PARTITION_KEY = ["topic", "partition"]


def kafka_log(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting: str = "earliest",
    ending: str = "latest",
    stream: bool = False,
) -> DataFrame:
    """A Kafka topic in the log shape ``topic, partition, offset, key, value, append_time``.

    ``starting`` / ``ending`` take Kafka's JSON offset maps, for example
    ``{"t": {"0": 42}}`` built from a ledger, so a batch read covers exactly
    the planned ranges. Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", brokers).option("subscribe", topic)
    reader = reader.option("startingOffsets", starting)
    if not stream:
        reader = reader.option("endingOffsets", ending)
    raw = reader.load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("append_time"),
    )


def offsets_json(ranges_rows, field: str) -> str:
    """Kafka's offset map for one field (``from_offset`` or ``until_offset``) of planned ranges."""
    import json

    out: dict = {}
    for r in ranges_rows:
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r[field])
    return json.dumps(out)


def starting_offsets(ledger: DataFrame, topic: str, partitions: int | None = None) -> str:
    """Kafka's map of the offsets to start from, or ``earliest`` where nothing was loaded yet.

    Kafka wants every partition of the topic named and fails otherwise, so give the
    topic's number of ``partitions`` once it has more than the ledger knows; new ones
    are read from their earliest offset.
    """
    saved = {r["partition"]: r["next_offset"] for r in ledger.where(F.col("topic") == topic).collect()}
    if not saved:
        return "earliest"
    known = sorted(saved.keys() | set(range(partitions or 0)))
    earliest = -2
    return offsets_json([{"topic": topic, "partition": p, "start": saved.get(p, earliest)} for p in known], "start")


def new_messages(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """``topic, partition, offset, value`` of messages at or above the saved offsets, each once.

    The ledger has one row per log partition and is broadcast.
    """
    saved = F.broadcast(ledger.select(*PARTITION_KEY, "next_offset"))
    rows = log.select(*MESSAGE_KEY, "value").join(saved, PARTITION_KEY, "left")
    return distinct_messages(rows.where(F.col("offset") >= F.coalesce("next_offset", F.lit(0))).drop("next_offset"))


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message; redelivered copies (same topic, partition, offset) removed.

    Copies of a message are identical rows, so a distinct over the selected
    columns keeps exactly one per identity. It plans as a hash aggregate with
    map-side combining; keying on the identity alone would keep a ``first``
    string buffer per key and force a sort-based aggregate over the log.
    """
    return log.distinct()


def log_ends(log: DataFrame) -> DataFrame:
    """``topic, partition, log_end``: one past the largest offset of each partition."""
    return log.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("log_end"))


def advance_offsets(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """``topic, partition, from_offset, until_offset`` for every partition of log or ledger.

    Reading resumes at the ledger's ``next_offset`` (0 without a ledger row)
    and stops at the log end; a partition with nothing new has an empty range.
    """
    ends = log_ends(log)
    led = ledger.select(*PARTITION_KEY, "next_offset")
    joined = ends.join(led, PARTITION_KEY, "full")
    start = F.coalesce(F.col("next_offset"), F.lit(0)).cast("bigint")
    return joined.select(
        *PARTITION_KEY,
        start.alias("from_offset"),
        F.greatest(start, F.coalesce(F.col("log_end"), start)).cast("bigint").alias("until_offset"),
    )


def plan_ranges(log: DataFrame, ledger: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Fix the read ranges once, as a small literal table with one row per partition.

    The ranges are collected (their size is the number of log partitions) so
    that the log end is pinned when reading starts, like a consumer that
    looks up end offsets before it polls.
    """
    spark = log.sparkSession
    ranges = advance_offsets(log, ledger)
    if topics is not None:
        ranges = ranges.where(F.col("topic").isin(*topics))
    rows = ranges.collect()
    return spark.createDataFrame(
        rows, "topic string, partition int, from_offset bigint, until_offset bigint"
    )


def read_log_range(log: DataFrame, ranges: DataFrame, cols: Sequence[str] = ("value",)) -> DataFrame:
    """Messages with ``from_offset <= offset < until_offset``, each once.

    ``ranges`` is a per-partition table (see ``plan_ranges``) and is broadcast:
    its size is the partition count. Message keys and other columns are
    dropped unless named in ``cols``.
    """
    selected = log.select(*MESSAGE_KEY, *cols)
    inside = selected.join(F.broadcast(ranges), PARTITION_KEY).where(
        (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    )
    return distinct_messages(inside.select(*MESSAGE_KEY, *cols))


def new_ledger(ledger: DataFrame, ranges: DataFrame, committed_at=None) -> DataFrame:
    """The ledger after loading ``ranges``: loaded partitions move to ``until_offset``.

    Rows of partitions without new messages stay unchanged.
    """
    ranges = ranges.where(F.col("until_offset") > F.col("from_offset"))
    stamp = F.current_timestamp() if committed_at is None else F.lit(committed_at)
    loaded = ranges.select(
        *PARTITION_KEY, F.col("until_offset").alias("next_offset"), stamp.alias("committed_at")
    )
    kept = ledger.select(*PARTITION_KEY, "next_offset", "committed_at").join(
        ranges.select(*PARTITION_KEY), PARTITION_KEY, "left_anti"
    )
    return kept.unionByName(loaded)
