"""Streaming jobs over the stored message log, run until everything available is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import new_job_dir, table
from skein.sources.log import MESSAGE_KEY
from skein.streaming.day_load import read_daily_counts, read_delivered, read_log_stream, stream_daily_counts as start_daily_counts
from skein.streaming.day_load import stream_load_by_day as start_load_by_day

#: A pattern, as streams take a single file only by one; it matches a folder of part files too.
LOG_TABLE = "/log_messages.parque[t]"


def _topics(spark: SparkSession, tables_dir: str) -> list[str]:
    return sorted(r["topic"] for r in table(spark, tables_dir, "log_messages").select("topic").distinct().collect())


def _delivered(spark: SparkSession, tables_dir: str, job: str, record_values: bool) -> DataFrame:
    """Stream the log into one day table per topic until all is processed; returns the loads' own records."""
    work = new_job_dir(spark, job)
    stream = read_log_stream(spark, tables_dir + LOG_TABLE)
    topics = _topics(spark, tables_dir)
    queries = start_load_by_day(
        stream, f"{work}/tables", f"{work}/checkpoints", topics, record_values=record_values
    )
    for q in queries:
        q.awaitTermination()
    out = spark.createDataFrame([], "topic string, partition int, offset bigint, dt string, value string")
    for topic in topics:
        out = out.unionByName(read_delivered(spark, f"{work}/tables/{topic}"))
    return out


def stream_load_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log into per-topic day tables, one checkpoint per table, then stop.

    Returns the messages the load delivered, as it recorded them: each well-formed
    message once, with its event day and verbatim value.
    """
    return _delivered(spark, tables_dir, "stream_load_by_day", record_values=True)


def stream_loaded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys of the messages that a stream load delivered, as the load recorded them."""
    return _delivered(spark, tables_dir, "stream_loaded_messages", record_values=False).select(*MESSAGE_KEY)


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of well-formed messages per topic and event day, kept by a stream."""
    work = new_job_dir(spark, "stream_daily_counts")
    stream = read_log_stream(spark, tables_dir + LOG_TABLE)
    start_daily_counts(stream, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return read_daily_counts(spark, f"{work}/counts").select("topic", "dt", F.col("messages").cast("bigint"))
