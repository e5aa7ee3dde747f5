"""Jobs over what devices did, from the stored message log: what led to a purchase, what
came before a failed check, how states changed, how many devices were active, how late
messages are, which devices share users, random messages to look at, and answers to the most frequent searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.messages import STATUS_OK, json_integer, json_number, json_string, with_message_day
from skein.operators import messages as ops
from skein.operators import graph, search, statistics, temporal
from skein.plans.messages import MESSAGE_STATUS_SQL
from skein.session import materialize, new_job_dir, table
from skein.sources import log as mlog


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "log_messages")


def _flag(doc: Column, name: str) -> Column:
    """Top-level field ``name`` when it is true or false, else NULL."""
    field = F.try_variant_get(doc, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "BOOLEAN", F.try_variant_get(doc, f"$.{name}", "boolean"))


def _timed(log: DataFrame, topic: str | None = None, **fields) -> DataFrame:
    """Distinct well-formed messages that have a key and carry their own event time, as ``seconds``."""
    if topic:
        log = log.where(F.col("topic") == topic)
    own = {"own_time": lambda doc: json_number(doc, "timestamp").isNotNull()}
    return ops.well_formed(log.where(F.col("key").isNotNull()), fields=own | fields).where("own_time").drop("own_time", "dt")


_NUMBER = "IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_EVENT = "CASE WHEN json_type(value, '$.event') = 'VARCHAR' THEN json_extract_string(value, '$.event') END"
_TIMED_SQL = f"""
SELECT topic, partition, "offset", key, value, seconds, {_EVENT} AS event FROM ({MESSAGE_STATUS_SQL})
WHERE status = 'ok' AND key IS NOT NULL AND json_type(value, '$.timestamp') {_NUMBER}
"""


# ---------------------------------------------------------------- what came before


def purchase_last_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase with the last search on the same device at or before its time, if any."""
    events = _timed(
        _log(spark, tables_dir),
        "app_events",
        event=lambda doc: json_string(doc, "event"),
        query=lambda doc: json_string(doc, "query"),
    ).where(F.col("event").isin("purchase", "search"))
    # Both sides come from one pass over the log; at one time searches come first.
    is_search = F.col("event") == "search"
    found = temporal.last_known(
        events, ["key"], "seconds", F.when(is_search, F.struct("seconds", "query")), "_search", [~is_search, "partition", "offset"]
    )
    return found.where(~is_search).select(
        "partition",
        "offset",
        "key",
        F.col("seconds").alias("purchase_time"),
        F.col("_search.seconds").alias("search_time"),
        F.col("_search.query").alias("query"),
    )


PURCHASE_LAST_SEARCH_SQL = f"""
WITH e AS ({_TIMED_SQL} AND topic = 'app_events'),
s AS (SELECT * FROM e WHERE event = 'search')
SELECT p.partition, p."offset", p.key, p.seconds AS purchase_time, s.seconds AS search_time,
       CASE WHEN json_type(s.value, '$.query') = 'VARCHAR' THEN json_extract_string(s.value, '$.query') END AS query
FROM e p LEFT JOIN s ON s.key = p.key AND s.seconds <= p.seconds
WHERE p.event = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.partition, p."offset"
                           ORDER BY s.seconds DESC NULLS LAST, s.partition DESC, s."offset" DESC) = 1
"""


def purchase_paths(spark: SparkSession, tables_dir: str, within_seconds: int = 86400) -> DataFrame:
    """Purchases that a view and then an addition to the cart led to on the same device, within a day."""
    events = _timed(_log(spark, tables_dir), "app_events", event=lambda doc: json_string(doc, "event"))
    paths = temporal.steps_in_order(events, ["key"], "seconds", "event", ["view", "add_to_cart", "purchase"])
    return paths.select(
        "partition",
        "offset",
        "key",
        F.col("steps.step_1").alias("view_time"),
        F.col("steps.step_2").alias("cart_time"),
        F.col("seconds").alias("purchase_time"),
    ).where(F.col("purchase_time") - F.col("view_time") <= within_seconds)


PURCHASE_PATHS_SQL = f"""
WITH e AS ({_TIMED_SQL} AND topic = 'app_events'),
c AS (SELECT p.partition, p."offset", p.key, p.seconds AS purchase_time, max(c.seconds) AS cart_time
      FROM e p JOIN e c ON c.key = p.key AND c.event = 'add_to_cart' AND c.seconds < p.seconds
      WHERE p.event = 'purchase' GROUP BY ALL),
v AS (SELECT c.*, max(v.seconds) AS view_time
      FROM c JOIN e v ON v.key = c.key AND v.event = 'view' AND v.seconds < c.cart_time GROUP BY ALL)
SELECT partition, "offset", key, view_time, cart_time, purchase_time FROM v WHERE purchase_time - view_time <= 86400
"""


def failed_check_events(spark: SparkSession, tables_dir: str, before_seconds: int = 86400) -> DataFrame:
    """Each failed audit check with each thing the same device did in the application in the day before."""
    log = _log(spark, tables_dir)
    checks = _timed(log, "audit_log", ok=lambda doc: _flag(doc, "ok")).where(~F.col("ok"))
    checks = checks.select(
        "key",
        F.col("partition").alias("check_partition"),
        F.col("offset").alias("check_offset"),
        F.col("seconds").alias("check_time"),
        (F.col("seconds") - before_seconds).alias("_since"),
    )
    events = _timed(log, "app_events", event=lambda doc: json_string(doc, "event")).select(
        "key",
        F.col("partition").alias("event_partition"),
        F.col("offset").alias("event_offset"),
        F.col("seconds").alias("event_time"),
        "event",
    )
    found = temporal.interval_join(events, checks, ["key"], "event_time", "_since", "check_time", before_seconds)
    return found.select(
        "key", "check_partition", "check_offset", "check_time", "event_partition", "event_offset", "event_time", "event"
    )


FAILED_CHECK_EVENTS_SQL = f"""
WITH t AS ({_TIMED_SQL})
SELECT c.key, c.partition AS check_partition, c."offset" AS check_offset, c.seconds AS check_time,
       e.partition AS event_partition, e."offset" AS event_offset, e.seconds AS event_time, e.event
FROM t c JOIN t e ON e.key = c.key AND e.seconds BETWEEN c.seconds - 86400 AND c.seconds
WHERE c.topic = 'audit_log' AND e.topic = 'app_events' AND json_extract(c.value, '$.ok') = 'false'
"""


# ---------------------------------------------------------------- saved states, extended in batches


def _old_and_new(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The messages below the saved offsets, and all others."""
    saved = F.broadcast(table(spark, tables_dir, "offset_ledger").select(*mlog.PARTITION_KEY, "next_offset"))
    rows = _log(spark, tables_dir).join(saved, mlog.PARTITION_KEY, "left")
    old = F.col("offset") < F.coalesce("next_offset", F.lit(0))
    return rows.where(old).drop("next_offset"), rows.where(~old).drop("next_offset")


def extend_status_history(log: DataFrame, path: str) -> None:
    """Add the audit checks in ``log`` to the saved status history below ``path``.

    The history keeps one row for each key and time, whatever order messages arrive in.
    Nothing saved before is read or changed, and adding the same messages again changes
    no period.
    """
    checks = _timed(log, "audit_log", ok=lambda doc: _flag(doc, "ok")).where(F.col("ok").isNotNull())
    _latest_status(checks.select("key", "seconds", "partition", "offset", "ok")).write.mode("append").parquet(path)


def _latest_status(checks: DataFrame) -> DataFrame:
    """The last message by partition and offset of each key and time."""
    last = F.max(F.struct("partition", "offset", "ok")).alias("_last")
    return checks.groupBy("key", "seconds").agg(last).select("key", "seconds", "_last.*")


def read_status_history(spark: SparkSession, path: str) -> DataFrame:
    """``key, ok, valid_from, valid_to``: the periods that all saved checks make."""
    return temporal.periods(_latest_status(spark.read.parquet(path)), "key", "seconds", "ok")


def device_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each device's audit checks passed or failed.

    Saves the history of the messages loaded so far, then brings it up to date with the others.
    """
    path = new_job_dir(spark, "device_status_history")
    for batch in _old_and_new(spark, tables_dir):
        extend_status_history(batch, path)
    return read_status_history(spark, path)


DEVICE_STATUS_HISTORY_SQL = f"""
WITH c AS (SELECT key, seconds, json_extract(value, '$.ok') = 'true' AS ok FROM ({_TIMED_SQL})
           WHERE topic = 'audit_log' AND json_type(value, '$.ok') = 'BOOLEAN'
           QUALIFY row_number() OVER (PARTITION BY key, seconds ORDER BY partition DESC, "offset" DESC) = 1),
p AS (SELECT *, lag(ok) OVER (PARTITION BY key ORDER BY seconds) AS before FROM c)
SELECT key, ok, seconds AS valid_from, lead(seconds) OVER (PARTITION BY key ORDER BY seconds) AS valid_to
FROM p WHERE before IS NULL OR before <> ok
"""


def extend_active_devices(log: DataFrame, path: str) -> None:
    """Add a summary of the devices active on each event day in ``log`` to those below ``path``.

    Nothing saved before is read, and adding the same messages again changes no estimate.
    """
    parsed = with_message_day(log.select("key", "value")).where(F.col("status") == STATUS_OK)
    statistics.day_sketches(parsed, "dt", "key").write.mode("append").parquet(path)


def rolling_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices active in the 7 and 28 days up to each event day, estimated from saved daily summaries."""
    path = new_job_dir(spark, "rolling_active_devices")
    for batch in _old_and_new(spark, tables_dir):
        extend_active_devices(batch, path)
    return statistics.rolling_distinct(spark.read.parquet(path), "dt", (7, 28), "approx_keys")


ROLLING_ACTIVE_DEVICES_SQL = f"""
WITH k AS (SELECT DISTINCT dt, strptime(dt, '%Y%m%d') AS day, key FROM ({MESSAGE_STATUS_SQL}) WHERE status = 'ok')
SELECT d.dt, count(DISTINCT k.key) FILTER (k.day > d.day - INTERVAL 7 DAY) AS approx_keys_7d,
       count(DISTINCT k.key) AS approx_keys_28d
FROM (SELECT DISTINCT dt, day FROM k) d JOIN k ON k.day <= d.day AND k.day > d.day - INTERVAL 28 DAY GROUP BY d.dt
"""


# ---------------------------------------------------------------- delays and samples


def delivery_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 95th and 99th percentile of the seconds from event to sending, by topic and day of sending."""
    timed = ops.well_formed(
        _log(spark, tables_dir), ("append_time",), {"own_time": lambda doc: json_number(doc, "timestamp").isNotNull()}
    ).where("own_time")
    sent = F.unix_seconds("append_time")
    day = F.date_format(F.date_from_unix_date(F.floor(sent / 86400).cast("int")), "yyyyMMdd")
    delays = timed.select("topic", day.alias("send_dt"), (sent - F.col("seconds")).alias("delay"))
    return statistics.exact_percentiles(delays, ["topic", "send_dt"], "delay").withColumnRenamed("rows", "messages")


DELIVERY_DELAY_PERCENTILES_SQL = f"""
WITH d AS (SELECT topic, strftime(append_time, '%Y%m%d') AS send_dt,
                  CAST(floor(epoch(append_time)) AS BIGINT) - seconds AS delay FROM ({MESSAGE_STATUS_SQL})
           WHERE status = 'ok' AND json_type(value, '$.timestamp') {_NUMBER})
SELECT topic, send_dt, count(*) AS messages, quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.95) AS p95,
       quantile_disc(delay, 0.99) AS p99
FROM d GROUP BY topic, send_dt
"""


def message_spot_checks(spark: SparkSession, tables_dir: str, size: int = 20, seed: int = 7) -> DataFrame:
    """Random messages of each topic and event day, for people to look at what a load stores."""
    parsed = with_message_day(_log(spark, tables_dir).select(*mlog.MESSAGE_KEY, "value")).where(F.col("status") == STATUS_OK)
    rows = parsed.select("topic", "dt", "partition", "offset", "value")
    drawn = statistics.random_sample(rows, ["topic", "dt"], ["partition", "offset"], size, seed)
    return drawn.select("topic", "dt", "place", "partition", "offset", "value")


# ---------------------------------------------------------------- searches


def top_search_results(spark: SparkSession, tables_dir: str, queries: int = 100, k: int = 10) -> DataFrame:
    """The ten lines of the text corpus that match each of the hundred most frequent searches best."""
    log = _log(spark, tables_dir).where(F.col("topic") == "app_events")
    fields = {"event": lambda doc: json_string(doc, "event"), "query": lambda doc: json_string(doc, "query")}
    searches = ops.well_formed(log, (), fields).where((F.col("event") == "search") & F.col("query").isNotNull())
    asked = searches.groupBy("query").count().orderBy(F.desc("count"), "query").limit(queries).select("query")
    return search.best_lines(table(spark, tables_dir, "doc_lines"), asked, k)


_WORDS_SQL = r"list_filter(regexp_split_to_array({}, '[ \t\n\x0B\f\r]+'), lambda w: w <> '')"
TOP_SEARCH_RESULTS_SQL = f"""
WITH q AS (SELECT json_extract_string(value, '$.query') AS query, count(*) AS n FROM ({MESSAGE_STATUS_SQL})
           WHERE status = 'ok' AND topic = 'app_events' AND json_type(value, '$.query') = 'VARCHAR'
             AND json_type(value, '$.event') = 'VARCHAR' AND json_extract_string(value, '$.event') = 'search'
           GROUP BY 1 ORDER BY n DESC, query LIMIT 100),
qw AS (SELECT DISTINCT query, unnest({_WORDS_SQL.format('query')}) AS word FROM q),
l AS (SELECT file_path, line_no, line, {_WORDS_SQL.format('line')} AS words FROM doc_lines),
s AS (SELECT count(*) AS n, avg(len(words)) AS a FROM l),
f AS (SELECT file_path, line_no, size, word, count(*) AS f
      FROM (SELECT file_path, line_no, len(words) AS size, unnest(words) AS word FROM l)
      WHERE word IN (SELECT word FROM qw) GROUP BY ALL),
d AS (SELECT word, ln(1 + (any_value(s.n) - count(*) + 0.5) / (count(*) + 0.5)) AS weight FROM f, s GROUP BY word),
r AS (SELECT query, file_path, line_no, round(sum(weight * f * 2.2 / (f + 0.3 + 0.9 * size / s.a)), 6) AS score
      FROM qw JOIN f USING (word) JOIN d USING (word), s GROUP BY ALL)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, file_path, line_no) AS INTEGER) AS rank,
       file_path, line_no, line, score
FROM r JOIN l USING (file_path, line_no)
QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- shared users


def linked_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that the same users were active on, directly or through other devices, as groups."""
    log = _log(spark, tables_dir).where((F.col("topic") == "app_events") & F.col("key").isNotNull())
    seen = with_message_day(log.select("key", "value"), keep_doc=True).where(F.col("status") == STATUS_OK)
    seen = seen.select("key", json_integer(F.col("doc"), "user").alias("user")).dropna().distinct()
    used = materialize(seen, new_job_dir(spark, "device_users"))
    return graph.linked_groups(used, "key", "user").select(
        F.col("node").alias("key"), F.col("component").alias("group_key"), F.col("size").alias("devices")
    )


LINKED_DEVICES_SQL = f"""
WITH RECURSIVE u AS (
  SELECT DISTINCT key, json_extract_string(value, '$.user') AS user_id FROM ({MESSAGE_STATUS_SQL})
  WHERE status = 'ok' AND topic = 'app_events' AND key IS NOT NULL
    AND json_type(value, '$.user') IN ('BIGINT', 'UBIGINT', 'HUGEINT')),
links AS (SELECT DISTINCT a.key AS a, b.key AS b FROM u a JOIN u b USING (user_id)),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS key, min(b) AS group_key, count(*) AS devices FROM reached GROUP BY a
"""
