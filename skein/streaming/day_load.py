"""Restartable Structured Streaming loads of a message log.

The stream is any streaming DataFrame in the log shape ``topic, partition,
offset, value`` (a Kafka source with ``value`` cast to text, or a file source
over a stored log). Progress lives in one checkpoint per target, which
replaces a hand-kept offset ledger: a stopped query resumes where it stopped,
with no loss and no repeats. There is no event-time watermark, so late
messages always reach their own past day; redelivered copies are removed by
keyed streaming deduplication on ``(topic, partition, offset)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.functions.messages import STATUS_OK, with_message_day
from skein.sources.lines import LZOP_CODEC
from skein.sources.log import MESSAGE_KEY

LOG_SCHEMA = (
    "topic string, partition int, offset bigint, key string, value string, append_time timestamp"
)


def read_log_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """A stored log (Parquet files in ``folder`` matching ``glob``) as a stream."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _well_formed(stream: DataFrame, dedupe: bool = True) -> DataFrame:
    rows = stream.select(*MESSAGE_KEY, "value")
    if dedupe:
        rows = rows.dropDuplicates(MESSAGE_KEY)
    return with_message_day(rows).where(F.col("status") == STATUS_OK)


def _delivered_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_delivered/messages"


def _deliver(path: str, codec: str, record_values: bool) -> Callable[[DataFrame, int], None]:
    """Writes one micro-batch's lines to the table at ``path``, then its record."""
    cols = [*MESSAGE_KEY, "dt", *(["value"] if record_values else [])]

    def deliver(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            (
                rows.select("value", "dt", F.lit(f"batch-{batch_id}").alias("run"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", codec)
                .partitionBy("dt", "run")
                .text(path)
            )
            rows.select(*cols).write.mode("overwrite").parquet(f"{_delivered_path(path)}/batch={batch_id}")
        finally:
            rows.unpersist()

    return deliver


def read_delivered(spark: SparkSession, table_path: str) -> DataFrame:
    """``topic, partition, offset, dt, value`` of all messages that streams delivered to a table.

    ``value`` is NULL unless the load recorded values.
    """
    schema = "topic string, partition int, offset bigint, dt string, value string"
    return spark.read.schema(schema).parquet(_delivered_path(table_path)).drop("batch")


def stream_load_by_day(
    stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    topics: Sequence[str],
    codec: str = LZOP_CODEC,
    available_now: bool = True,
    dedupe: bool = True,
    files_per_day: int = 4,
    record_values: bool = False,
) -> list[StreamingQuery]:
    """Start one query per topic appending values to ``<output>/<topic>/dt=yyyyMMdd/``.

    Each micro-batch writes its lines below ``run=batch-<id>`` and then records the
    messages that it delivered, for ``read_delivered``; a replayed batch replaces its own
    files. The record holds keys and days, with ``record_values`` also the values.

    Each topic's table has its own checkpoint ``<checkpoint>/<topic>``. With
    ``available_now`` the queries process what is available and stop.
    ``dedupe`` removes redelivered copies of a message with keyed state that
    keeps every message identity for good (use the RocksDB state store, which
    keeps it on disk); a Kafka source never repeats an offset, so
    pass ``dedupe=False`` there and the load needs no state at all.
    Each micro-batch is laid out by day, spread over ``files_per_day`` tasks
    by a hash of the message identity, so a batch writes at most that many
    files per day folder and a dominant day is still written in parallel.
    """
    queries = []
    for topic in topics:
        rows = _well_formed(stream.where(F.col("topic") == topic), dedupe)
        spread = F.pmod(F.xxhash64("partition", "offset"), F.lit(files_per_day))
        writer = (
            rows.repartition(F.col("dt"), spread)
            .writeStream.option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/{topic}")
            .outputMode("append")
            .foreachBatch(_deliver(f"{output_path.rstrip('/')}/{topic}", codec, record_values))
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def stream_daily_counts(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    dedupe: bool = True,
) -> StreamingQuery:
    """Keep ``topic, dt, messages`` counts of well-formed messages up to date in ``table_path``.

    Counts are kept in the query's state (one row per topic and day); each
    micro-batch publishes the full, small count table as a new version
    ``batch=<id>``, so readers (``read_daily_counts``) always see a complete
    result and nothing is rewritten in place. A replayed micro-batch rewrites
    only its own version. ``dedupe`` as in ``stream_load_by_day``.
    """
    counts = _well_formed(stream, dedupe).groupBy("topic", "dt").agg(F.count(F.lit(1)).alias("messages"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={batch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest published version of a ``stream_daily_counts`` table."""
    versions = spark.read.schema("topic string, dt string, messages bigint, batch bigint").parquet(table_path)
    latest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == latest).drop("batch")


def stream_kafka_to_day_tables(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    output_path: str,
    checkpoint_path: str,
    codec: str = LZOP_CODEC,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Load live Kafka topics into per-topic day tables, one checkpoint per table.

    Each topic is its own subscription, so a table's progress is exactly its
    topic's offsets. Kafka never repeats an offset, so no deduplication state
    is kept. Needs the Spark Kafka connector on the classpath.
    """
    from skein.sources.log import kafka_log

    queries = []
    for topic in topics:
        stream = kafka_log(spark, brokers, topic, starting="earliest", stream=True)
        queries += stream_load_by_day(
            stream, output_path, checkpoint_path, [topic], codec=codec, available_now=available_now, dedupe=False
        )
    return queries
