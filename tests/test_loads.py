"""Message loads: resume, late data, idle reruns, failure reruns, and streams."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from skein.sources import log as mlog
from skein.sources.day_table import (
    backfill_days,
    load_batch,
    load_by_day,
    load_ledger,
    read_day_table,
    replace_days,
    write_days,
)
from skein.streaming.day_load import (
    read_daily_counts,
    read_delivered,
    read_log_stream,
    stream_daily_counts,
    stream_load_by_day,
)

SCHEMA = "topic string, partition int, offset bigint, key string, value string, append_time timestamp"
LEDGER = "topic string, partition int, next_offset bigint, committed_at timestamp"


def _log(spark, rows):
    return spark.createDataFrame(
        [(t, p, o, None, v, None) for t, p, o, v in rows], SCHEMA
    ).withColumn("append_time", F.current_timestamp())


def _settings(work):
    return {"table": "t", "base_path": work + "/base", "output_path": work + "/out", "topic": "t", "brokers": "b"}


def test_ranges_resume_from_ledger(spark):
    log = _log(spark, [("t", 0, 0, "{}"), ("t", 0, 1, "{}"), ("t", 0, 4, "{}")])
    empty = spark.createDataFrame([], LEDGER)
    r = mlog.advance_offsets(log, empty).first()
    assert (r.from_offset, r.until_offset) == (0, 5)
    log2 = log.unionByName(_log(spark, [("t", 0, 5, "{}")]))
    led = mlog.new_ledger(empty, mlog.advance_offsets(log, empty))
    r2 = mlog.advance_offsets(log2, led).first()
    assert (r2.from_offset, r2.until_offset) == (5, 6)
    led2 = mlog.new_ledger(led, mlog.advance_offsets(log2, led))
    r3 = mlog.advance_offsets(log2, led2).first()
    assert (r3.from_offset, r3.until_offset) == (6, 6)


def test_load_is_exactly_once(spark, work):
    s = _settings(work)
    # Bodies made up for the test; one is cut off and must be dropped but consumed.
    first = _log(spark, [("t", 0, 0, '{"timestamp":1704067200}'), ("t", 0, 1, "{bad"), ("t", 1, 0, '{"timestamp":-1}')])
    empty = spark.createDataFrame([], LEDGER)
    loaded = load_by_day(first, empty, s)
    assert loaded.count() == 2
    led = load_ledger(spark, work + "/base", "t")
    assert sorted((r.partition, r.next_offset) for r in led.collect()) == [(0, 2), (1, 1)]

    # A rerun from the same offsets (as after a crash before the ledger was saved) replaces its own files.
    load_by_day(first, empty, s)
    assert read_day_table(spark, f"{work}/out/t").count() == 2

    # New data, including a message for an old day, goes to its own day.
    more = first.unionByName(_log(spark, [("t", 0, 2, '{"timestamp":86400}'), ("t", 0, 2, '{"timestamp":86400}')]))
    load_by_day(more, load_ledger(spark, work + "/base", "t"), s)
    days = sorted((r.dt, r.value) for r in read_day_table(spark, f"{work}/out/t").collect())
    assert days == [
        ("19691231", '{"timestamp":-1}'),
        ("19700102", '{"timestamp":86400}'),
        ("20240101", '{"timestamp":1704067200}'),
    ]
    # Nothing new: nothing is written.
    before = len(glob.glob(f"{work}/out/t/**/part-*", recursive=True))
    assert load_by_day(more, load_ledger(spark, work + "/base", "t"), s).count() == 0
    assert len(glob.glob(f"{work}/out/t/**/part-*", recursive=True)) == before
    assert all(f.endswith(".lzo") for f in glob.glob(f"{work}/out/t/**/part-*", recursive=True))
    assert read_day_table(spark, f"{work}/out/t", "19700101", "20240101").count() == 1


def _days(spark, work):
    return sorted((r.dt, r.value) for r in read_day_table(spark, f"{work}/out/t").collect())


def test_backfill_replaces_only_its_days(spark, work):
    s = _settings(work)
    # A made-up log of three days; only its last two messages are above the first saved offset.
    days = ["20240101", "20240102", "20240102", "20240103"]
    seconds = [1704067200, 1704153600, 1704153601, 1704240000]
    rows = [("t", 0, i, '{"timestamp":%d}' % t) for i, t in enumerate(seconds)]
    every = [(d, r[3]) for d, r in zip(days, rows)]
    start = spark.createDataFrame([("t", 0, 2, None)], LEDGER)
    load_by_day(_log(spark, rows), start, s)
    assert _days(spark, work) == every[2:]
    saved = load_ledger(spark, work + "/base", "t")
    grown = _log(spark, [*rows, ("t", 0, 4, '{"timestamp":1704153602}')])
    for _ in range(2):
        backfill_days(grown, saved, s, "20240102", "20240103")
        assert _days(spark, work) == every[1:]
    # What arrived after the load is loaded next, into a rebuilt day, and once.
    load_by_day(grown, saved, s)
    assert _days(spark, work) == sorted([*every[1:], ("20240102", '{"timestamp":1704153602}')])


def test_backfill_of_a_table_without_loads(spark, work):
    ledger = spark.createDataFrame([("t", 0, 1, None)], LEDGER)
    backfill_days(_log(spark, [("t", 0, 0, "{}")]), ledger, _settings(work), "19700101", "19700102")
    assert _days(spark, work) == [("19700101", "{}")]


def test_readers_never_see_a_failed_replacement(spark, work):
    s = _settings(work)
    load_by_day(_log(spark, [("t", 0, 0, "{}")]), spark.createDataFrame([], LEDGER), s)
    path = f"{work}/out/t"
    rows = spark.createDataFrame([("{}", "19700101")], "value string, dt string")

    def fail(run):
        write_days(rows, path, run)
        raise RuntimeError("stopped before the switch")

    with pytest.raises(RuntimeError):
        replace_days(spark, path, fail)
    assert _days(spark, work) == [("19700101", "{}")]
    replace_days(spark, path, lambda run: write_days(rows.union(rows), path, run))
    assert _days(spark, work) == [("19700101", "{}")] * 2


def test_account_of_a_batch(spark, work):
    log = _log(spark, [("t", 0, 3, "{}"), ("t", 0, 3, "{}"), ("t", 0, 5, None), ("t", 0, 1, "{}"), ("t", 1, 0, "x")])
    ledger = spark.createDataFrame([("t", 0, 2, None), ("t", 2, 9, None)], LEDGER)
    account = load_batch(log, ledger, _settings(work))[1]
    assert sorted(tuple(r) for r in account.collect()) == [("t", 0, 2, 6, 1, 1), ("t", 1, 0, 1, 0, 1), ("t", 2, 9, 9, 0, 0)]


def test_broker_offsets_name_every_partition(spark):
    ledger = spark.createDataFrame([("t", 0, 5, None), ("u", 3, 7, None)], LEDGER)
    assert mlog.starting_offsets(ledger, "new") == "earliest"
    assert mlog.starting_offsets(ledger, "t") == '{"t": {"0": 5}}'
    assert mlog.starting_offsets(ledger, "t", partitions=2) == '{"t": {"0": 5, "1": -2}}'


def test_load_requires_settings(spark, work):
    log = _log(spark, [("t", 0, 0, "{}")])
    s = _settings(work)
    del s["brokers"]
    try:
        load_by_day(log, spark.createDataFrame([], LEDGER), s)
    except ValueError as e:
        assert "brokers" in str(e)
    else:
        raise AssertionError("missing setting accepted")


def test_stream_resumes_without_loss_or_repeats(spark, work):
    src = work + "/log"
    _log(spark, [("t", 0, 0, '{"timestamp":0}'), ("t", 0, 1, '{"timestamp":86400}')]).write.parquet(src + "/b1")
    stream = read_log_stream(spark, src, "*.parquet")
    # The stream source lists files directly in the folder; link each batch's files into it.
    files = glob.glob(src + "/b1/*.parquet")
    for i, f in enumerate(files):
        os.link(f, f"{src}/one-{i}.parquet")
    for q in stream_load_by_day(stream, work + "/out", work + "/ck", ["t"]):
        q.awaitTermination()
    q = stream_daily_counts(read_log_stream(spark, src), work + "/counts", work + "/ck_counts")
    q.awaitTermination()
    # A redelivered copy and a late message arrive later.
    _log(spark, [("t", 0, 1, '{"timestamp":86400}'), ("t", 0, 2, '{"timestamp":0}')]).write.parquet(src + "/b2")
    for i, f in enumerate(glob.glob(src + "/b2/*.parquet")):
        os.link(f, f"{src}/two-{i}.parquet")
    for q in stream_load_by_day(read_log_stream(spark, src), work + "/out", work + "/ck", ["t"]):
        q.awaitTermination()
    stream_daily_counts(read_log_stream(spark, src), work + "/counts", work + "/ck_counts").awaitTermination()
    table = read_day_table(spark, work + "/out/t")
    assert sorted((r.dt, r.value) for r in table.collect()) == [
        ("19700101", '{"timestamp":0}'),
        ("19700101", '{"timestamp":0}'),
        ("19700102", '{"timestamp":86400}'),
    ]
    # The loads' own record lists each delivered message once, over both runs.
    assert sorted((r.offset, r.dt) for r in read_delivered(spark, work + "/out/t").collect()) == [
        (0, "19700101"), (1, "19700102"), (2, "19700101"),
    ]
    counts = {(r.topic, r.dt): r.messages for r in read_daily_counts(spark, work + "/counts").collect()}
    assert counts == {("t", "19700101"): 2, ("t", "19700102"): 1}


def test_jobs_with_a_fully_loaded_topic(spark, work):
    from skein.plans import messages

    folder = work + "/tables"
    # A made-up log: topic a is fully loaded already, topic b has one new message.
    _log(spark, [("a", 0, 0, '{"timestamp":0}'), ("a", 0, 1, '{"timestamp":0}'), ("b", 0, 0, '{"timestamp":86400}')]) \
        .write.parquet(folder + "/log_messages.parquet")
    spark.createDataFrame([("a", 0, 2)], "topic string, partition int, next_offset bigint") \
        .withColumn("committed_at", F.current_timestamp()).write.parquet(folder + "/offset_ledger.parquet")
    assert [(r.topic, r.dt) for r in messages.message_day_load(spark, folder).collect()] == [("b", "19700102")]
    assert [(r.topic, r.dt) for r in messages.day_range_read(spark, folder, "19700101", "19700103").collect()] == [("b", "19700102")]
    assert [(r.topic, r.dt) for r in messages.compact_day_table(spark, folder).collect()] == [("b", "19700102")]


def test_rerun_after_another_partition_grew_loads_nothing_twice(spark, work):
    s = _settings(work)
    start = spark.createDataFrame([("t", 1, 1, None), ("u", 0, 7, None)], LEDGER)
    rows = [("t", 0, 0, '{"timestamp":0}'), ("t", 1, 0, '{"timestamp":0}')]
    load_by_day(_log(spark, rows), start, s)
    # As after a crash before the ledger was saved: the same ledger, but partition 1 has a new message.
    again = load_by_day(_log(spark, [*rows, ("t", 1, 1, '{"timestamp":86400}')]), start, s)
    expected = [("19700101", '{"timestamp":0}'), ("19700102", '{"timestamp":86400}')]
    assert sorted((r.dt, r.value) for r in read_day_table(spark, f"{work}/out/t").collect()) == expected
    assert sorted((r.dt, r.value) for r in again.collect()) == expected
    saved = load_ledger(spark, work + "/base", "t").collect()
    assert sorted((r.topic, r.partition, r.next_offset) for r in saved) == [("t", 0, 1), ("t", 1, 2)]


def test_ledger_rows_without_new_messages_stay(spark):
    ledger = spark.createDataFrame([("old", 0, 5, None), ("t", 0, 1, None)], LEDGER)
    log = _log(spark, [("t", 0, 0, "{}"), ("t", 1, 0, "{}")])
    rows = {(r.topic, r.partition): r for r in mlog.new_ledger(ledger, mlog.advance_offsets(log, ledger)).collect()}
    assert {k: r.next_offset for k, r in rows.items()} == {("old", 0): 5, ("t", 0): 1, ("t", 1): 1}
    assert rows["old", 0].committed_at is None and rows["t", 0].committed_at is None


def test_unreadable_ledger_is_an_error(spark, work):
    folder = f"{work}/base/_offsets/t/batch=0"
    os.makedirs(folder)
    with open(f"{folder}/part-0.parquet", "w") as f:
        f.write("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        load_ledger(spark, work + "/base", "t")


def test_streams_read_a_log_of_many_part_files(spark, work):
    from skein.plans import streams

    rows = [("t", 0, i, '{"timestamp":%d}' % (86400 * (i % 2))) for i in range(10)]
    _log(spark, rows).repartition(3).write.parquet(f"{work}/log_messages.parquet")
    counts = {r.dt: r.messages for r in streams.stream_daily_counts(spark, work).collect()}
    assert counts == {"19700101": 5, "19700102": 5}
