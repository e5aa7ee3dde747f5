"""Jobs over the stored message log (``log_messages``) and its offset ledger
(``offset_ledger``): batch loads into day tables, event days, quarantine, and
log health and traffic reports.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.messages import json_number, json_string, utc_date_of_seconds
from skein.operators import aggregates, organize
from skein.operators import messages as ops
from skein.operators.bloom import bloom_build, might_contain
from skein.session import new_job_dir, table
from skein.sources import log as mlog
from skein.sources.compact import compact
from skein.sources.day_table import (
    ACCOUNT_SCHEMA,
    backfill_days,
    load_batch,
    load_ledger,
    read_day_table,
    replace_days,
    save_ledger,
)
from skein.sources.lines import LZOP_CODEC

#: Topics that are loaded or compacted at the same time.
TOPICS_AT_A_TIME = 4
LOG_COLUMNS = ["topic", "partition", "offset", "key", "value", "append_time"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "log_messages").select(*LOG_COLUMNS)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "offset_ledger").select("topic", "partition", "next_offset", "committed_at")


# ---------------------------------------------------------------- loading


def log_range_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partition read from its saved offset to the log end, messages once each."""
    log = _log(spark, tables_dir)
    ranges = mlog.plan_ranges(log, _ledger(spark, tables_dir))
    return mlog.read_log_range(log, ranges)


_DISTINCT_LOG_SQL = "(SELECT DISTINCT topic, partition, \"offset\", key, value, append_time FROM log_messages)"

LOG_RANGE_READ_SQL = f"""
SELECT m.topic, m.partition, m."offset", m.value FROM {_DISTINCT_LOG_SQL} m
LEFT JOIN offset_ledger l ON l.topic = m.topic AND l.partition = m.partition
WHERE m."offset" >= coalesce(l.next_offset, 0)
"""


def advance_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partition's read range; the new ledger replaces loaded partitions only."""
    log = _log(spark, tables_dir)
    ledger = _ledger(spark, tables_dir)
    ranges = mlog.advance_offsets(log, ledger)
    path = new_job_dir(spark, "advance_offsets")
    mlog.new_ledger(ledger, ranges).write.parquet(f"{path}/ledger")
    return ranges


ADVANCE_OFFSETS_SQL = """
WITH e AS (SELECT topic, partition, max("offset") + 1 AS log_end FROM log_messages GROUP BY topic, partition),
j AS (SELECT coalesce(e.topic, l.topic) AS topic, coalesce(e.partition, l.partition) AS partition,
             coalesce(l.next_offset, 0) AS from_offset, e.log_end
      FROM e FULL OUTER JOIN offset_ledger l ON e.topic = l.topic AND e.partition = l.partition)
SELECT topic, partition, from_offset, greatest(from_offset, coalesce(log_end, from_offset)) AS until_offset FROM j
"""


def _settings(work: str, topic: str) -> dict[str, str]:
    """Load settings of one topic's table below ``work``; the stored log stands in for a broker."""
    return {
        "table": topic,
        "base_path": f"{work}/base",
        "output_path": f"{work}/tables",
        "topic": topic,
        "brokers": "stored-log",
    }


def _each_topic(topics: list[str], task: Callable[[str], object]) -> list:
    """Run ``task`` for each topic, a few at a time."""
    with ThreadPoolExecutor(max_workers=TOPICS_AT_A_TIME) as pool:
        return list(pool.map(task, topics))


def _load_all_topics(spark: SparkSession, tables_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Load each topic of the log into its own day table.

    Returns the loaded rows and the account of every partition. One ledger over all
    topics is saved in the end as ``all_topics``.
    """
    log = _log(spark, tables_dir)
    ledger = _ledger(spark, tables_dir)
    topics = sorted(r["topic"] for r in log.select("topic").distinct().collect())
    done = _each_topic(topics, lambda t: load_batch(log, ledger, _settings(work, t)))
    loaded = spark.createDataFrame([], "topic string, partition int, offset bigint, dt string, value string")
    account = spark.createDataFrame([], ACCOUNT_SCHEMA)
    for rows, counts in done:
        loaded, account = loaded.unionByName(rows), account.unionByName(counts)
    save_ledger(spark, f"{work}/base", "all_topics", mlog.new_ledger(ledger, account))
    return loaded, account


def _topics_read(account: DataFrame) -> list[str]:
    """The topics that have a table: those of which something was read."""
    return sorted(r["topic"] for r in account.where("until_offset > from_offset").select("topic").distinct().collect())


def message_day_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every topic's new messages into its own day table and save its new offsets."""
    return _load_all_topics(spark, tables_dir, new_job_dir(spark, "message_day_load"))[0]


def broker_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one batch of new messages and account for each: loaded, or dropped as malformed.

    One row per partition of the log. ``sources.day_table.load_from_broker`` does the
    same from a live broker.
    """
    account = _load_all_topics(spark, tables_dir, new_job_dir(spark, "broker_batch_load"))[1]
    present = _log(spark, tables_dir).select("topic", "partition").distinct()
    return account.join(present, ["topic", "partition"], "left_semi")


def day_table_backfill(
    spark: SparkSession, tables_dir: str, from_dt: str = "20261001", until_dt: str = "20261101"
) -> DataFrame:
    """Load the day tables, rebuild ``from_dt <= dt < until_dt`` from the whole log, and read all days."""
    work = new_job_dir(spark, "day_table_backfill")
    _load_all_topics(spark, tables_dir, work)
    log = _log(spark, tables_dir)
    ledger = load_ledger(spark, f"{work}/base", "all_topics")
    topics = sorted(r["topic"] for r in log.select("topic").distinct().collect())
    _each_topic(topics, lambda t: backfill_days(log, ledger, _settings(work, t), from_dt, until_dt))
    return _read_tables(spark, f"{work}/tables", topics)


def _read_tables(spark: SparkSession, tables_root: str, topics, from_dt=None, until_dt=None) -> DataFrame:
    """Union of the topics' day tables."""
    out = spark.createDataFrame([], "topic string, dt string, value string")
    for t in topics:
        part = read_day_table(spark, f"{tables_root}/{t}", from_dt, until_dt)
        out = out.unionByName(part.withColumn("topic", F.lit(t)).select("topic", "dt", "value"))
    return out


def day_range_read(
    spark: SparkSession, tables_dir: str, from_dt: str = "20261201", until_dt: str = "20261208"
) -> DataFrame:
    """Messages of days ``from_dt <= dt < until_dt`` read back from the loaded day tables."""
    work = new_job_dir(spark, "day_range_read")
    topics = _topics_read(_load_all_topics(spark, tables_dir, work)[1])
    return _read_tables(spark, f"{work}/tables", topics, from_dt, until_dt)


def compact_day_table(spark: SparkSession, tables_dir: str, num_files: int = 5) -> DataFrame:
    """Each day folder of the loaded tables rewritten as at most five lzop files, read back.

    Readers of a table see its old files until all its days are compacted.
    """
    work = new_job_dir(spark, "compact_day_table")
    topics = _topics_read(_load_all_topics(spark, tables_dir, work)[1])

    def compact_topic(t: str) -> None:
        path = f"{work}/tables/{t}"
        rows = read_day_table(spark, path, with_file=True)
        replace_days(
            spark,
            path,
            lambda run: compact(
                rows.withColumn("run", F.lit(run)),
                path,
                num_files=num_files,
                codec=LZOP_CODEC,
                line_col="value",
                group_by=["file"],
                partition_by=["dt", "run"],
                mode="append",
            ),
        )

    _each_topic(topics, compact_topic)
    return _read_tables(spark, f"{work}/tables", topics)


# ---------------------------------------------------------------- event days


def message_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's epoch seconds and UTC event day; NULL for malformed messages."""
    return ops.message_days(_log(spark, tables_dir))


def dedupe_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with redelivered copies removed, written as a table."""
    unique = mlog.distinct_messages(_log(spark, tables_dir))
    path = new_job_dir(spark, "dedupe_log_messages")
    unique.write.partitionBy("topic").parquet(path)
    return spark.read.parquet(path).select(*LOG_COLUMNS)


DEDUPE_LOG_MESSAGES_SQL = f"SELECT * FROM {_DISTINCT_LOG_SQL}"


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages a day load drops, with the reason; written to a quarantine folder."""
    bad = ops.malformed_messages(_log(spark, tables_dir))
    path = new_job_dir(spark, "malformed_messages")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges inside each partition."""
    return ops.offset_gaps(_log(spark, tables_dir))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM log_messages),
l AS (SELECT topic, partition, "offset", lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM o)
SELECT topic, partition, prev + 1 AS gap_start, "offset" AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" > prev + 1
"""


def partition_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each partition's saved offset trails the log end."""
    return ops.partition_lag(_log(spark, tables_dir), _ledger(spark, tables_dir))


PARTITION_LAG_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM log_messages),
p AS (SELECT DISTINCT topic, partition FROM log_messages UNION SELECT topic, partition FROM offset_ledger)
SELECT p.topic, p.partition, coalesce(l.next_offset, 0) AS committed,
       (SELECT max("offset") + 1 FROM o WHERE o.topic = p.topic AND o.partition = p.partition) AS log_end,
       (SELECT count(*) FROM o WHERE o.topic = p.topic AND o.partition = p.partition
          AND o."offset" >= coalesce(l.next_offset, 0)) AS pending
FROM p LEFT JOIN offset_ledger l ON l.topic = p.topic AND l.partition = p.partition
"""


def log_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages, copies, offset span, keyless messages and send-time span."""
    return ops.log_partition_summary(_log(spark, tables_dir))


LOG_PARTITION_SUMMARY_SQL = f"""
SELECT topic, partition, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT CASE WHEN key IS NULL THEN "offset" END) AS null_keys,
       min(append_time) AS first_append, max(append_time) AS last_append
FROM log_messages GROUP BY topic, partition
"""


# ---------------------------------------------------------------- traffic reports


def daily_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed messages and distinct device keys per event day."""
    msgs = ops.well_formed(_log(spark, tables_dir))
    per_key = msgs.groupBy("dt", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("dt").agg(
        F.sum("n").cast("bigint").alias("messages"), F.count("key").alias("keys")
    )


def billing_daily_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed messages and total amount per event day and currency."""
    log = _log(spark, tables_dir).where(F.col("topic") == "billing")
    fields = {
        "currency": lambda doc: json_string(doc, "currency"),
        "amount": lambda doc: json_number(doc, "amount", "double"),
    }
    return (
        ops.well_formed(log, cols=(), fields=fields)
        .groupBy("dt", "currency")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("amount").alias("total"))
    )


def daily_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application events per event day and event name."""
    log = _log(spark, tables_dir).where(F.col("topic") == "app_events")
    return (
        ops.well_formed(log, cols=(), fields={"event": lambda doc: json_string(doc, "event")})
        .groupBy("dt", "event")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def late_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose event day precedes their send day, by days of delay."""
    msgs = ops.well_formed(_log(spark, tables_dir), cols=("append_time",))
    send_day = utc_date_of_seconds(F.unix_seconds("append_time"))
    late = msgs.select(
        F.date_format(send_day, "yyyyMMdd").alias("send_dt"),
        F.datediff(send_day, utc_date_of_seconds(F.col("seconds"))).cast("int").alias("days_late"),
    ).where(F.col("days_late") >= 1)
    return late.groupBy("send_dt", "days_late").agg(F.count(F.lit(1)).alias("messages"))


def top_message_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` device keys with the most messages."""
    msgs = mlog.distinct_messages(_log(spark, tables_dir).select(*mlog.MESSAGE_KEY, "key")).where(
        F.col("key").isNotNull()
    )
    counts = msgs.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    return organize.top_k(counts, [F.col("messages").desc(), F.col("key").asc()], k).select(
        "rank", "key", "messages"
    )


TOP_MESSAGE_KEYS_SQL = """
WITH c AS (SELECT key, count(*) AS messages FROM (SELECT DISTINCT topic, partition, "offset", key FROM log_messages)
           WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key) AS INTEGER) AS rank, key, messages
FROM c ORDER BY messages DESC, key LIMIT 10
"""


def approx_daily_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct device keys per event day."""
    return aggregates.approx_distinct(ops.well_formed(_log(spark, tables_dir)), "dt", "key", "approx_keys")


def watched_key_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact message counts of watch-listed keys."""
    watch = table(spark, tables_dir, "watch_lines").select(F.col("line").alias("key")).distinct()
    msgs = mlog.distinct_messages(_log(spark, tables_dir).select(*mlog.MESSAGE_KEY, "key"))
    return msgs.join(watch, "key", "left_semi").groupBy("key").agg(F.count(F.lit(1)).alias("messages"))


WATCHED_KEY_MESSAGE_COUNTS_SQL = """
SELECT key, count(*) AS messages FROM (SELECT DISTINCT topic, partition, "offset", key FROM log_messages)
WHERE key IN (SELECT line FROM watch_lines) GROUP BY key
"""


def bloom_probe_messages(spark: SparkSession, tables_dir: str, fpp: float = 0.01) -> DataFrame:
    """Log rows whose key may be on the watch list, by the watch-list Bloom filter."""
    watch = table(spark, tables_dir, "watch_lines").select("line")
    bloom = bloom_build(watch, "line", watch.count(), fpp)
    return might_contain(_log(spark, tables_dir), "key", bloom).select("topic", "partition", "offset", "key")


# ---------------------------------------------------------------- result statements in DuckDB SQL

# Distinct messages with their parse status, event seconds and UTC day.
MESSAGE_STATUS_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", key, value, append_time FROM log_messages),
j AS (SELECT *, value IS NOT NULL AND value <> '' AND coalesce(json_valid(value), false) AS parsed FROM m),
t AS (SELECT *, CASE WHEN parsed THEN json_type(value, '$.timestamp') END AS ttype FROM j),
s AS (SELECT *, CASE WHEN ttype IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                     THEN TRY_CAST(trunc(CAST(json_extract(value, '$.timestamp') AS DOUBLE)) AS BIGINT) END AS raw
      FROM t),
c AS (SELECT *, CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'empty'
                     WHEN NOT parsed THEN 'invalid_json'
                     WHEN ttype IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                          AND (raw IS NULL OR raw NOT BETWEEN -62135596800 AND 253402300799) THEN 'out_of_range'
                     ELSE 'ok' END AS status FROM s),
d AS (SELECT *, CASE WHEN status = 'ok' THEN coalesce(raw, 0) END AS seconds FROM c)
SELECT topic, partition, "offset", key, value, append_time, status, seconds,
       strftime(to_timestamp(seconds), '%Y%m%d') AS dt FROM d
"""

MESSAGE_DAYS_SQL = f'SELECT topic, partition, "offset", seconds, dt FROM ({MESSAGE_STATUS_SQL})'

MALFORMED_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", value, status AS reason FROM ({MESSAGE_STATUS_SQL}) WHERE status <> 'ok'
"""

_OK_SQL = f"(SELECT * FROM ({MESSAGE_STATUS_SQL}) WHERE status = 'ok')"

DAILY_MESSAGE_COUNTS_SQL = f"""
SELECT dt, count(*) AS messages, count(DISTINCT key) AS keys FROM {_OK_SQL} GROUP BY dt
"""

APPROX_DAILY_DISTINCT_KEYS_SQL = f"SELECT dt, count(DISTINCT key) AS approx_keys FROM {_OK_SQL} GROUP BY dt"

STREAM_DAILY_COUNTS_SQL = f"SELECT topic, dt, count(*) AS messages FROM {_OK_SQL} GROUP BY topic, dt"

DAILY_EVENT_TYPE_COUNTS_SQL = f"""
SELECT dt, CASE WHEN json_type(value, '$.event') = 'VARCHAR' THEN json_extract_string(value, '$.event') END AS event,
       count(*) AS messages
FROM {_OK_SQL} WHERE topic = 'app_events' GROUP BY ALL
"""

BILLING_DAILY_AMOUNTS_SQL = f"""
SELECT dt, CASE WHEN json_type(value, '$.currency') = 'VARCHAR' THEN json_extract_string(value, '$.currency') END AS currency,
       count(*) AS messages,
       sum(CASE WHEN json_type(value, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(value, '$.amount') AS DOUBLE) END) AS total
FROM {_OK_SQL} WHERE topic = 'billing' GROUP BY ALL
"""

LATE_MESSAGE_COUNTS_SQL = f"""
WITH l AS (SELECT strftime(append_time, '%Y%m%d') AS send_dt,
                  CAST(date_diff('day', CAST(to_timestamp(seconds) AS DATE), CAST(append_time AS DATE)) AS INTEGER) AS days_late
           FROM {_OK_SQL})
SELECT send_dt, days_late, count(*) AS messages FROM l WHERE days_late >= 1 GROUP BY ALL
"""

_LOADED_SQL = f"""
(SELECT s.topic, s.partition, s."offset", s.dt, s.value FROM {_OK_SQL} s
 LEFT JOIN offset_ledger l ON l.topic = s.topic AND l.partition = s.partition
 WHERE s."offset" >= coalesce(l.next_offset, 0))
"""

MESSAGE_DAY_LOAD_SQL = f"SELECT * FROM {_LOADED_SQL}"

BROKER_BATCH_LOAD_SQL = f"""
SELECT s.topic, s.partition, any_value(coalesce(l.next_offset, 0)) AS from_offset,
       greatest(any_value(coalesce(l.next_offset, 0)), max(s."offset") + 1) AS until_offset,
       count(*) FILTER (s."offset" >= coalesce(l.next_offset, 0) AND s.status = 'ok') AS loaded,
       count(*) FILTER (s."offset" >= coalesce(l.next_offset, 0) AND s.status <> 'ok') AS dropped
FROM ({MESSAGE_STATUS_SQL}) s LEFT JOIN offset_ledger l ON l.topic = s.topic AND l.partition = s.partition
GROUP BY s.topic, s.partition
"""

DAY_TABLE_BACKFILL_SQL = f"""
SELECT s.topic, s.dt, s.value FROM {_OK_SQL} s
LEFT JOIN offset_ledger l ON l.topic = s.topic AND l.partition = s.partition
WHERE s."offset" >= coalesce(l.next_offset, 0) OR (s.dt >= '20261001' AND s.dt < '20261101')
"""

DAY_RANGE_READ_SQL = f"""
SELECT topic, dt, value FROM {_LOADED_SQL} WHERE dt >= '20261201' AND dt < '20261208'
"""

COMPACT_DAY_TABLE_SQL = f"SELECT topic, dt, value FROM {_LOADED_SQL}"

STREAM_LOAD_BY_DAY_SQL = f'SELECT topic, partition, "offset", dt, value FROM {_OK_SQL}'

STREAM_LOADED_MESSAGES_SQL = f'SELECT topic, partition, "offset" FROM {_OK_SQL}'


# ---------------------------------------------------------------- log health and sizing


def key_partition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device keys found in more than one partition of a topic.

    Key-based partitioning sends a key to one partition; a key seen in two
    breaks per-key ordering downstream. Counts distinct messages; NULL keys
    are left out.
    """
    msgs = mlog.distinct_messages(_log(spark, tables_dir).select(*mlog.MESSAGE_KEY, "key")).where(
        F.col("key").isNotNull()
    )
    per_partition = msgs.groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_partition.groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("partitions"), F.sum("n").cast("bigint").alias("messages"))
        .where(F.col("partitions") > 1)
    )


KEY_PARTITION_CONFLICTS_SQL = """
SELECT topic, key, count(DISTINCT partition) AS partitions, count(*) AS messages
FROM (SELECT DISTINCT topic, partition, "offset", key FROM log_messages)
WHERE key IS NOT NULL GROUP BY topic, key HAVING count(DISTINCT partition) > 1
"""


def daily_topic_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed messages and text bytes per topic and event day: the size of each day folder
    a load writes before compression (each value plus its line feed, in UTF-8).
    """
    log = _log(spark, tables_dir).withColumn("value_bytes", F.octet_length("value"))
    msgs = ops.well_formed(log, cols=("value_bytes",))
    return msgs.groupBy("topic", "dt").agg(
        F.count(F.lit(1)).alias("messages"), (F.sum("value_bytes") + F.count(F.lit(1))).cast("bigint").alias("bytes")
    )


DAILY_TOPIC_BYTES_SQL = f"""
SELECT topic, dt, count(*) AS messages, CAST(sum(octet_length(encode(value)) + 1) AS BIGINT) AS bytes
FROM {_OK_SQL} GROUP BY topic, dt
"""


# ---------------------------------------------------------------- device state and activity


def latest_key_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest message of each key in each partition: the current state of every device."""
    return ops.latest_by_key(_log(spark, tables_dir)).select(
        "topic", "partition", "key", "offset", "value", "append_time"
    )


LATEST_KEY_MESSAGES_SQL = f"""
SELECT topic, partition, key, "offset", value, append_time FROM {_DISTINCT_LOG_SQL} m
WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) = 1
"""


def device_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each device's application events in sessions, cut where it pauses for over ``gap_seconds``.

    Only events that carry their own time take part.
    """
    log = _log(spark, tables_dir).where((F.col("topic") == "app_events") & F.col("key").isNotNull())
    timed = ops.well_formed(log, fields={"own_time": lambda doc: json_number(doc, "timestamp").isNotNull()})
    return ops.sessions(timed.where("own_time"), "key", "seconds", gap_seconds)


DEVICE_SESSIONS_SQL = f"""
WITH e AS (SELECT key, seconds FROM {_OK_SQL}
           WHERE topic = 'app_events' AND key IS NOT NULL
             AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')),
g AS (SELECT *, CASE WHEN seconds - lag(seconds) OVER (PARTITION BY key ORDER BY seconds) <= 1800 THEN 0 ELSE 1 END AS first
      FROM e),
n AS (SELECT *, sum(first) OVER (PARTITION BY key ORDER BY seconds, first DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT key, min(seconds) AS session_start, max(seconds) AS session_end, count(*) AS messages
FROM n GROUP BY key, session
"""
