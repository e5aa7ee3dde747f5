"""Analyses of a stored message log: event days, quarantine, gaps, lag and summaries.

Messages are identified by ``(topic, partition, offset)``; copies count once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.messages import STATUS_OK, with_message_day
from skein.operators.running import running_by_block
from skein.sources.log import MESSAGE_KEY, PARTITION_KEY, distinct_messages


def message_days(log: DataFrame) -> DataFrame:
    """``topic, partition, offset, seconds, dt`` per message; NULLs mark malformed ones.

    Values are parsed before copies are removed (copies are identical, so they
    parse alike), so only the small derived columns are shuffled.
    """
    parsed = with_message_day(log.select(*MESSAGE_KEY, "value"))
    return distinct_messages(parsed.select(*MESSAGE_KEY, "seconds", "dt"))


def well_formed(log: DataFrame, cols=("key",), fields: Mapping[str, Callable] | None = None) -> DataFrame:
    """Distinct well-formed messages: identity, ``cols``, ``seconds``, ``dt`` and ``fields``.

    ``fields`` maps output names to functions of the parsed JSON document;
    they are evaluated before deduplication so the value itself is never
    shuffled.
    """
    fields = dict(fields or {})
    parsed = with_message_day(log.select(*MESSAGE_KEY, "value", *cols), keep_doc=bool(fields))
    parsed = parsed.where(F.col("status") == STATUS_OK)
    for name, fn in fields.items():
        parsed = parsed.withColumn(name, fn(F.col("doc")))
    return distinct_messages(parsed.select(*MESSAGE_KEY, *cols, "seconds", "dt", *fields))


def malformed_messages(log: DataFrame) -> DataFrame:
    """``topic, partition, offset, value, reason`` for messages a day load drops.

    Only malformed rows reach the deduplicating shuffle.
    """
    msgs = with_message_day(log.select(*MESSAGE_KEY, "value")).where(F.col("status") != STATUS_OK)
    return distinct_messages(msgs.select(*MESSAGE_KEY, "value", F.col("status").alias("reason")))


def offset_gaps(log: DataFrame) -> DataFrame:
    """Missing offset ranges ``[gap_start, gap_end)`` inside each partition.

    A hot partition is cut into blocks of offsets handled by separate tasks;
    the last offset before each block is carried in from earlier blocks.
    """
    offsets = log.select(*PARTITION_KEY, "offset").distinct()
    ordered = running_by_block(offsets, PARTITION_KEY, "offset", last_col="offset", prev_col="prev_offset")
    gaps = ordered.where(F.col("offset") > F.col("prev_offset") + 1)
    return gaps.select(
        *PARTITION_KEY,
        (F.col("prev_offset") + 1).alias("gap_start"),
        F.col("offset").alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def partition_lag(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """``committed, log_end, pending`` for each partition of the log or the ledger."""
    led = ledger.select(*PARTITION_KEY, F.col("next_offset").alias("committed"))
    offsets = log.select(*PARTITION_KEY, "offset").distinct()
    with_led = offsets.join(led, PARTITION_KEY, "left")
    per = with_led.groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("log_end"),
        F.count_if(F.col("offset") >= F.coalesce(F.col("committed"), F.lit(0))).alias("pending"),
    )
    full = per.join(led, PARTITION_KEY, "full")
    return full.select(
        *PARTITION_KEY,
        F.coalesce("committed", F.lit(0)).cast("bigint").alias("committed"),
        F.col("log_end").cast("bigint"),
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
    )


def log_partition_summary(log: DataFrame) -> DataFrame:
    """Per partition: messages, redelivered copies, offset span, keyless messages, send-time span."""
    per_msg = log.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"),
        F.min("append_time").alias("first_append"),
        F.max("append_time").alias("last_append"),
    )
    return per_msg.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("null_key").cast("bigint").alias("null_keys"),
        F.min("first_append").alias("first_append"),
        F.max("last_append").alias("last_append"),
    )


def latest_by_key(log: DataFrame) -> DataFrame:
    """The message with the largest offset of each key in each partition, whatever its value.

    Tasks keep one message for each key before the shuffle, so a busy key moves once
    for each task.
    """
    newest = F.max_by(F.struct("offset", "value", "append_time"), F.col("offset"))
    per_key = log.where(F.col("key").isNotNull()).groupBy(*PARTITION_KEY, "key").agg(newest.alias("_newest"))
    return per_key.select(*PARTITION_KEY, "key", "_newest.*")


def sessions(events: DataFrame, key: str, seconds: str, gap: int, block_seconds: int = 86400) -> DataFrame:
    """``key, session_start, session_end, messages``: events with pauses of at most ``gap`` seconds.

    ``seconds`` holds whole epoch seconds; neither column may be NULL. Events of one
    key and second are counted together first, and a key's history is cut into blocks
    of ``block_seconds``, so a busy key is spread over many tasks.
    """
    per_second = events.groupBy(key, seconds).agg(F.count(F.lit(1)).alias("_events"))
    ordered = running_by_block(per_second, [key], seconds, last_col=seconds, block_size=block_seconds, prev_col="_prev")
    starts = F.col("_prev").isNull() | (F.col(seconds) - F.col("_prev") > gap)
    flagged = ordered.drop("pos").withColumn("_starts", starts.cast("int"))
    numbered = running_by_block(
        flagged, [key], seconds, value_col="_starts", block_size=block_seconds, before_col="_before"
    )
    return (
        numbered.groupBy(key, (F.col("_before") + F.col("_starts")).alias("_session"))
        .agg(
            F.min(seconds).alias("session_start"),
            F.max(seconds).alias("session_end"),
            F.sum("_events").cast("bigint").alias("messages"),
        )
        .drop("_session")
    )
