"""Day-partitioned message tables: ``<output>/<table>/dt=yyyyMMdd/`` of raw values.

A load appends the new messages of one topic, from the ledger's offsets to the
log end, to the topic's table as compressed text lines (each line a message
value, verbatim), partitioned by the message's UTC event day however late it
is. Malformed messages are dropped but still consumed.

Exactly-once: each load writes below ``dt=.../run=<id>/``, where the run ID is
derived from the topic's ledger rows before the load. A rerun after a failure
starts from the same ledger, however much the log has grown meanwhile, so it
replaces the files of the failed run. The ledger is saved only after the data is
committed, as a new numbered version, and a rerun with nothing new writes
nothing.

A backfill or compaction replaces whole days without touching their files: see
``replace_days``. Read the tables with ``read_day_table``, which knows what is current.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.messages import STATUS_OK, with_message_day
from skein.session import materialize, new_job_dir
from skein.sources import log as mlog
from skein.sources.lines import LZOP_CODEC

REQUIRED_SETTINGS = ("table", "base_path", "output_path", "topic", "brokers")


def check_settings(settings: Mapping[str, str]) -> None:
    """Fail unless every required load setting is present and non-empty."""
    missing = [k for k in REQUIRED_SETTINGS if not settings.get(k)]
    if missing:
        raise ValueError(f"missing load settings: {', '.join(missing)}")


def run_id(ledger_rows) -> str:
    """A run ID determined by the ledger that a load starts from, so a rerun reuses it."""
    key = ";".join(
        f"{r['topic']}/{r['partition']}@{r['next_offset']}"
        for r in sorted(ledger_rows, key=lambda r: (r["topic"], r["partition"]))
    )
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def table_path(output_path: str, table: str) -> str:
    return f"{output_path.rstrip('/')}/{table}"


def ledger_path(base_path: str, table: str) -> str:
    return f"{base_path.rstrip('/')}/_offsets/{table}"


LEDGER_SCHEMA = "topic string, partition int, next_offset bigint, committed_at timestamp"


def load_ledger(spark: SparkSession, base_path: str, table: str, initial: DataFrame | None = None) -> DataFrame:
    """The latest saved ledger of ``table``, or ``initial`` (else empty) before the first save.

    Ledgers are saved as numbered versions ``batch=<n>`` and never rewritten
    in place, so a crash while saving leaves the previous version intact.
    """
    saved, latest = _saved_versions(spark, ledger_path(base_path, table), LEDGER_SCHEMA)
    if latest is None:
        return initial if initial is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    return saved.where(F.col("batch") == latest).drop("batch")


def _saved_versions(spark: SparkSession, root: str, schema: str) -> tuple[DataFrame | None, int | None]:
    """All saved versions ``batch=<n>`` and the number of the latest; unreadable files are an error."""
    try:
        saved = spark.read.schema(schema + ", batch int").parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None
    # Counting rows opens the files, so a damaged one can't pass for an older version.
    return saved, saved.where(F.col(saved.columns[1]).isNotNull()).agg(F.max("batch")).first()[0]


def save_ledger(spark: SparkSession, base_path: str, table: str, ledger: DataFrame) -> None:
    """Save ``ledger`` as the next version; it holds one row per topic partition."""
    root = ledger_path(base_path, table)
    latest = _saved_versions(spark, root, LEDGER_SCHEMA)[1]
    version = 0 if latest is None else latest + 1
    rows = ledger.select("topic", "partition", "next_offset", "committed_at").collect()
    frozen = spark.createDataFrame(rows, LEDGER_SCHEMA)
    frozen.coalesce(1).write.mode("errorifexists").parquet(f"{root}/batch={version}")


ACCOUNT_SCHEMA = "topic string, partition int, from_offset bigint, until_offset bigint, loaded bigint, dropped bigint"


def write_days(rows: DataFrame, path: str, run: str, codec: str = LZOP_CODEC) -> None:
    """Write ``value`` as text lines below ``dt=.../run=<run>``, replacing what that run wrote before.

    Rows are rebalanced on the day: few files per day folder, and a hot day is split
    over several tasks.
    """
    (
        rows.select("value", "dt", F.lit(run).alias("run"))
        .hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", codec)
        .partitionBy("dt", "run")
        .text(path)
    )


def load_batch(
    log: DataFrame, ledger: DataFrame, settings: Mapping[str, str], codec: str = LZOP_CODEC
) -> tuple[DataFrame, DataFrame]:
    """Load one topic's new messages into its day table, then save the new ledger.

    The log is read once, into a Parquet copy in a new job folder; the text lines and
    the new offsets come from that copy, so messages that arrive meanwhile wait for the
    next load. Returns the loaded rows ``topic, partition, offset, dt, value`` and an
    account with one row per partition of the ledger or the batch: ``from_offset,
    until_offset`` and how many messages were ``loaded`` and ``dropped``.
    """
    check_settings(settings)
    spark = log.sparkSession
    own = ledger.where(F.col("topic") == settings["topic"])
    parsed = with_message_day(mlog.new_messages(log.where(F.col("topic") == settings["topic"]), own))
    read = materialize(parsed.select(*mlog.MESSAGE_KEY, "status", "dt", "value"), new_job_dir(spark, "loaded"))
    ok = F.col("status") == STATUS_OK
    counts = read.groupBy(*mlog.PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("_end"), F.count_if(ok).alias("loaded"), F.count_if(~ok).alias("dropped")
    )
    start = F.coalesce("next_offset", F.lit(0)).cast("bigint")
    account = counts.join(own.select(*mlog.PARTITION_KEY, "next_offset"), mlog.PARTITION_KEY, "full").select(
        *mlog.PARTITION_KEY,
        start.alias("from_offset"),
        F.coalesce("_end", start).alias("until_offset"),
        F.coalesce("loaded", F.lit(0)).alias("loaded"),
        F.coalesce("dropped", F.lit(0)).alias("dropped"),
    )
    account = spark.createDataFrame(account.collect(), ACCOUNT_SCHEMA)
    loaded = read.where(ok).drop("status")
    if account.where("until_offset > from_offset").isEmpty():
        return loaded, account
    write_days(loaded, table_path(settings["output_path"], settings["table"]), run_id(own.collect()), codec)
    save_ledger(spark, settings["base_path"], settings["table"], mlog.new_ledger(own, account))
    return loaded, account


def load_by_day(
    log: DataFrame, ledger: DataFrame, settings: Mapping[str, str], codec: str = LZOP_CODEC
) -> DataFrame:
    """``load_batch``, returning only the loaded rows."""
    return load_batch(log, ledger, settings, codec)[0]


def load_from_broker(
    spark: SparkSession, settings: Mapping[str, str], partitions: int | None = None, codec: str = LZOP_CODEC
) -> DataFrame:
    """Load a live Kafka topic's messages from the saved offsets on; returns the account.

    ``partitions`` as in ``starting_offsets``. Needs the Spark Kafka connector.
    """
    check_settings(settings)
    ledger = load_ledger(spark, settings["base_path"], settings["table"])
    starting = mlog.starting_offsets(ledger, settings["topic"], partitions)
    log = mlog.kafka_log(spark, settings["brokers"], settings["topic"], starting=starting)
    return load_batch(log, ledger, settings, codec)[1]


HIDDEN_SCHEMA = "dt string, run string"


def _hidden_root(path: str) -> str:
    return f"{path.rstrip('/')}/_published/hidden"


def hidden_runs(spark: SparkSession, path: str) -> list:
    """The day folders ``(dt, run)`` that readers skip; without ``dt``, all folders of the run."""
    saved, latest = _saved_versions(spark, _hidden_root(path), HIDDEN_SCHEMA)
    return [] if latest is None else [tuple(r) for r in saved.where(F.col("batch") == latest).drop("batch").collect()]


def _hide(spark: SparkSession, path: str, folders: list) -> None:
    latest = _saved_versions(spark, _hidden_root(path), HIDDEN_SCHEMA)[1]
    version = 0 if latest is None else latest + 1
    marker = ("", "")  # names no folder, and keeps a version that hides nothing from looking absent
    rows = spark.createDataFrame(sorted({marker, *folders}, key=str), HIDDEN_SCHEMA)
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{_hidden_root(path)}/batch={version}")


def replace_days(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    from_dt: str | None = None,
    until_dt: str | None = None,
) -> None:
    """Put what ``write(run)`` writes in place of the days ``from_dt <= dt < until_dt``.

    The new run is hidden from ``read_day_table`` until it is complete; then one saved
    list shows it and hides the folders that it replaces, so readers switch over at
    once. What a failed attempt wrote stays hidden. No file is deleted: clear out hidden
    folders when no reader needs them. One load or replacement may run at a time.
    """
    run = uuid.uuid4().hex[:16]
    hidden = hidden_runs(spark, path)
    try:
        old = _day_rows(spark, path, from_dt, until_dt).select("dt", "run").distinct().collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        old = []  # nothing was loaded into this table yet
    _hide(spark, path, [*hidden, (None, run)])
    write(run)
    _hide(spark, path, [*hidden, *[tuple(r) for r in old]])


def backfill_days(
    log: DataFrame, ledger: DataFrame, settings: Mapping[str, str], from_dt: str, until_dt: str, codec: str = LZOP_CODEC
) -> None:
    """Rebuild the days ``from_dt <= dt < until_dt`` of a topic's table from its whole stored log.

    Messages at or above the offsets of ``ledger``, which says what was loaded so far,
    are left to the next load. Other days and the saved offsets stay as they are.
    """
    check_settings(settings)
    saved = F.broadcast(ledger.select(*mlog.PARTITION_KEY, "next_offset"))
    own = log.where(F.col("topic") == settings["topic"]).select(*mlog.MESSAGE_KEY, "value")
    consumed = own.join(saved, mlog.PARTITION_KEY).where(F.col("offset") < F.col("next_offset")).drop("next_offset")
    days = with_message_day(consumed).where((F.col("dt") >= from_dt) & (F.col("dt") < until_dt))
    rows = mlog.distinct_messages(days.select(*mlog.MESSAGE_KEY, "dt", "value"))
    path = table_path(settings["output_path"], settings["table"])
    replace_days(log.sparkSession, path, lambda run: write_days(rows, path, run, codec), from_dt, until_dt)


def _day_rows(spark: SparkSession, path: str, from_dt: str | None, until_dt: str | None) -> DataFrame:
    """Visible lines with their ``dt`` and ``run``; hidden folders are pruned before any file is read."""
    df = (
        spark.read.schema("value string, dt string, run string")
        .option("io.compression.codecs", LZOP_CODEC)
        .option("lineSep", "\n")
        .text(path)
    )
    by_run: dict = {}
    for dt, run in hidden_runs(spark, path):
        by_run.setdefault(run, []).append(dt)
    for run, days in by_run.items():
        hidden = F.col("run").eqNullSafe(F.lit(run))
        df = df.where(~hidden if None in days else ~(hidden & F.col("dt").isin(days)))
    if from_dt is not None:
        df = df.where(F.col("dt") >= F.lit(from_dt))
    if until_dt is not None:
        df = df.where(F.col("dt") < F.lit(until_dt))
    return df


def read_day_table(
    spark: SparkSession,
    path: str,
    from_dt: str | None = None,
    until_dt: str | None = None,
    with_file: bool = False,
) -> DataFrame:
    """``dt, value`` of a day table, ``from_dt <= dt < until_dt`` as text.

    The schema is explicit so ``dt`` stays text with its leading zeros, and
    the day filter prunes folders outside the range before any file is read.
    ``with_file`` adds the file each line was read from as ``file``.
    """
    df = _day_rows(spark, path, from_dt, until_dt)
    if with_file:
        return df.select("dt", "value", F.col("_metadata.file_path").alias("file"))
    return df.select("dt", "value")
