"""Operator properties that SQL cannot state: brute-force equality, guarantees,
layouts and laws. Inputs are small rows built here, odd rows included.
"""

import glob
import gzip
import itertools
import os
import random
import re
from decimal import Decimal
from urllib.parse import unquote

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skein.operators import bloom, ids, organize
from skein.operators.aggregates import approx_distinct
from skein.operators.joins import cross_join, order_amounts, sort_merge_join
from skein.operators.running import running_positions
from skein.sources.compact import compact
from skein.sources.lines import read_lines, read_lines_with_offset, write_text
from skein.sources.sequence import read_sequence_file, write_sequence_file


def test_running_positions_match_window_under_skew(spark):
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        g = "hot" if rng.random() < 0.5 else (None if rng.random() < 0.05 else f"g{rng.randint(0, 40)}")
        rows.append((g, i, rng.randint(0, 100)))
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = running_positions(df, ["g"], ["o"], value_col="v", last_col="o", num_partitions=7)
    w = Window.partitionBy("g").orderBy("o")
    want = (
        df.withColumn("pos", F.row_number().over(w))
        .withColumn("before", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("prev", F.lag("o").over(w))
    )
    cols = ["g", "o", "v", "pos", "before", "prev"]
    a, b = got.select(*cols), want.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_running_by_block_matches_window_under_skew(spark):
    from skein.operators.running import running_by_block

    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 30)}", i * 3 + rng.randint(0, 2), rng.randint(0, 9)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = running_by_block(df, ["g"], "o", value_col="v", last_col="o", block_size=64)
    w = Window.partitionBy("g").orderBy("o")
    want = (
        df.withColumn("pos", F.row_number().over(w))
        .withColumn("before", F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("prev", F.lag("o").over(w))
    )
    cols = ["g", "o", "v", "pos", "before", "prev"]
    a, b = got.select(*cols), want.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dense_ids_gap_free_under_any_partitioning(spark):
    df = spark.range(0, 2500).select((F.col("id") * 7919 % 2500).alias("k")).repartition(13)
    out = ids.dense_ids(df, [F.col("k")])
    assert out.where(F.col("id") != F.col("k") + 1).count() == 0


def test_unique_ids_distinct_and_positive(spark):
    df = spark.createDataFrame([("x",)] * 500, "line string").repartition(6)
    out = ids.unique_ids(df)
    r = out.agg(F.countDistinct("id"), F.min("id")).first()
    assert r[0] == 500 and r[1] > 0


def test_line_offsets_count_utf8_bytes(spark):
    rows = [("f", 1, "é a"), ("f", 2, "bb"), ("f", 3, ""), ("f", 4, "😀"), ("g", 1, "x"), ("f", 5, "c")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = {(r.file_path, r.line_no): r.offset for r in ids.line_offsets(df).collect()}
    assert got == {("f", 1): 0, ("f", 2): 5, ("f", 3): 8, ("f", 4): 9, ("f", 5): 14, ("g", 1): 0}


def test_hadoop_line_offsets(spark, work):
    path = os.path.join(work, "in.txt")
    with open(path, "wb") as f:
        f.write("é a\r\nbb\n\n😀\rc".encode())
    got = [(r.offset, r.line) for r in read_lines_with_offset(spark, path).orderBy("offset").collect()]
    assert [o for o, _ in got] == [0, 6, 9, 10, 15]


def test_range_offsets_keep_empty_ranges(spark):
    df = spark.createDataFrame([(0,), (0,), (2,)], "bucket int")
    got = sorted(tuple(r) for r in ids.range_offsets(df, "bucket", 3).collect())
    assert got == [(0, 2, 1), (1, 0, 3), (2, 1, 3)]


def _java_ws_split(s):
    if s == "":
        return [""]
    s = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", s)
    return [] if s == "" else re.split(r"[ \t\n\x0b\f\r]", s)


@pytest.mark.parametrize("n,p,m,k", [(1000, 0.01, 9585, 7), (100, 0.1, 479, 3), (0, 0.01, 9, 6)])
def test_bloom_sizes(n, p, m, k):
    got = bloom.bloom_size(n, p)
    if n == 0:
        assert got[0] >= 1 and got[1] >= 1
    else:
        assert got == (m, k)


def test_bloom_size_rejects_bad_rates():
    for bad in (0.0, 1.0, -0.1, 2.0):
        with pytest.raises(ValueError):
            bloom.bloom_size(10, bad)


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_bloom_no_false_negatives_and_low_false_positives(spark, broadcast_bytes):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        _check_bloom(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _check_bloom(spark):
    members = spark.createDataFrame([(f"dev-{i:09d}",) for i in range(0, 4000, 2)] + [("",), ("x ",)], "k string")
    f = bloom.bloom_build(members, "k", members.count(), 0.01)
    probe = spark.createDataFrame(
        [(f"dev-{i:09d}",) for i in range(4000)] + [("",), ("x ",), ("x",), (None,), ("dev-000000000",)], "k string"
    )
    kept = {r.k for r in bloom.might_contain(probe, "k", f).collect()}
    kept_rows = bloom.might_contain(probe, "k", f).count()
    member_set = {f"dev-{i:09d}" for i in range(0, 4000, 2)} | {"", "x "}
    assert member_set <= kept
    assert None not in kept
    fp = len(kept - member_set) / 2001
    assert fp <= 0.02
    assert kept_rows >= len(member_set) + 1


def test_bloom_save_and_load(spark, work):
    members = spark.createDataFrame([("a",), ("b",)], "k string")
    f = bloom.bloom_build(members, "k", 2, 0.01)
    f.save(work + "/bf")
    g = bloom.BloomFilter.load(spark, work + "/bf")
    assert (g.m, g.k, g.hash_name) == (f.m, f.k, "xxhash64")
    assert {r.k for r in bloom.might_contain(members, "k", g).collect()} == {"a", "b"}


def test_join_strategies_agree_and_skip_empty_keys(spark):
    orders = spark.createDataFrame(
        [(1, 1, "1", 2), (2, 1, "2", 1), (3, 2, "2", 3), (4, 3, "01", 1), (5, 3, None, 1), (6, 3, "", 1), (6, 3, "", 1)],
        "order_id bigint, user_id bigint, product_id string, count bigint",
    )
    products = spark.createDataFrame(
        [("1", "Pencil", Decimal("10.00")), ("2", "Calendar", Decimal("50.00")), ("", "Blank", Decimal("1.00"))],
        "product_id string, product_name string, unit_price decimal(12,2)",
    )
    a = order_amounts(orders, products)
    b = order_amounts(orders, products, join=sort_merge_join)
    want = {(1, "20.00"), (2, "50.00"), (3, "150.00")}
    assert {(r.order_id, r.amount) for r in a.collect()} == want
    assert sorted(a.collect()) == sorted(b.collect())


def test_cross_join_counts(spark):
    left = spark.range(7)
    right = spark.range(3).withColumnRenamed("id", "r")
    assert cross_join(left, right).count() == 21


def test_total_sort_layout(spark):
    df = spark.createDataFrame([(x,) for x in [2, 8, 4, 9, 6, 7, 3, 5, 1, 4]], "n bigint").repartition(3)
    parts = organize.total_sort(df, "n", [4, 7]).rdd.glom().map(lambda rows: [r.n for r in rows]).collect()
    assert parts == [[1, 2, 3], [4, 4, 5, 6], [7, 8, 9]]


def test_sampled_sort_laws(spark):
    rng = random.Random(1)
    df = spark.createDataFrame([(rng.randint(-50, 50),) for _ in range(3000)], "n bigint")
    out = organize.sampled_sort(df, "n")
    spans = out.groupBy("bucket").agg(F.min("n").alias("lo"), F.max("n").alias("hi")).orderBy("bucket").collect()
    for x, y in zip(spans, spans[1:]):
        assert x.hi < y.lo


def test_quantile_bounds_within_tolerance(spark):
    vals = list(range(1000)) * 3
    df = spark.createDataFrame([(v,) for v in vals], "n bigint")
    for q, b in enumerate(organize.quantile_bounds(df, "n", 3), start=1):
        below = sum(v < b for v in vals) / len(vals)
        at_or_below = sum(v <= b for v in vals) / len(vals)
        assert below <= q / 3 + 0.01 and at_or_below >= q / 3 - 0.01


def test_shuffle_is_seeded_permutation(spark):
    df = spark.createDataFrame([("f", i, "same") for i in range(300)], "file_path string, line_no long, line string")
    a = organize.shuffle_rows(df, 5, ["file_path", "line_no"])
    b = organize.shuffle_rows(df.repartition(5), 5, ["file_path", "line_no"])
    pa = {(r.line_no, r.position) for r in a.collect()}
    assert sorted(p for _, p in pa) == list(range(300))
    assert pa == {(r.line_no, r.position) for r in b.collect()}
    c = {(r.line_no, r.position) for r in organize.shuffle_rows(df, 6, ["file_path", "line_no"]).collect()}
    assert c != pa


def test_partition_by_id_clamps(spark):
    df = spark.createDataFrame([(-3,), (0,), (1,), (9,), (4294967296,)], "n bigint")
    parts = organize.partition_by_id(df, "n", 2).rdd.glom().map(lambda rows: [r.n for r in rows]).collect()
    assert parts == [[-3, 0], [1, 9, 4294967296]]


def test_bin_rows(spark):
    df = spark.createDataFrame([("hadoop",), ("hive",), ("Hive",), ("",)], "t string")
    got = [r.bin for r in organize.bin_rows(df, "t", ["hadoop", "hive"]).collect()]
    assert got == ["hadoop", "hive", "unknown", "unknown"]


def test_approx_distinct_within_five_percent(spark):
    rows = [("g1", f"u{i}") for i in range(20000)] + [("g2", f"u{i % 37}") for i in range(1000)] + [("g3", None)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.n for r in approx_distinct(df, "g", "v", "n").collect()}
    assert abs(got["g1"] - 20000) <= 1000 and got["g2"] == 37 and got["g3"] == 0


def test_sequence_file_keeps_nulls_and_empties(spark, work):
    # Names made up for the test, including odd ones.
    rows = [("1", "Pencil"), ("2", None), ("3", ""), ("4", "Ünïcode 😀 "), (None, "orphan"), ("5", "x" * 5000)]
    df = spark.createDataFrame(rows, "k string, v string")
    write_sequence_file(df, work + "/seq", "k", "v")
    back = read_sequence_file(spark, work + "/seq", "k string, v string")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_compaction_files_codec_and_grouping(spark, work):
    rows = [(f"f{i % 9}", i, f"line {i}\r" if i % 5 == 0 else (" " if i % 7 == 0 else f"line {i}")) for i in range(400)]
    rows += [("f0", 1000, ""), ("f0", 1001, "")]
    df = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    compact(df, work + "/out", num_files=5, group_by=["file_path"], order_by=["line_no"])
    files = sorted(glob.glob(work + "/out/part-*"))
    assert len(files) == 5 and all(f.endswith(".lzo") for f in files)
    for f in files:
        with open(f, "rb") as h:
            assert h.read(9) == b"\x89LZO\x00\r\n\x1a\n"
    back = read_lines(spark, work + "/out", line_sep="\n")
    assert sorted(r.line for r in back.collect()) == sorted(r[2] for r in rows)
    # Each input file's lines come back contiguous and in their original order.
    src = {}
    for f, no, line in sorted(rows, key=lambda r: (r[0], r[1])):
        src.setdefault(f, []).append(line)
    for path in files:
        with_path = read_lines(spark, path, line_sep="\n").collect()
        text = [r.line for r in with_path]
        for lines in src.values():
            if lines[0] in text and all(x in text for x in lines):
                start = text.index(lines[0])
                if text[start:start + len(lines)] == lines:
                    break
        else:
            raise AssertionError(f"no input file found contiguously in {path}")


def test_write_text_and_read_gzip(spark, work):
    df = spark.createDataFrame([("a b", 1), ("c", None)], "k string, v int")
    write_text(df, work + "/t", ["k", "v"], compression="gzip")
    assert glob.glob(work + "/t/*.gz")
    assert sorted(r.line for r in read_lines(spark, work + "/t").collect()) == ["a b\t1", "c"]


def test_bloom_build_job_reads_gzip_folder(spark, work):

    from skein.plans.members import bloom_build_job

    os.makedirs(work + "/members")
    with open(work + "/members/a.txt", "w") as f:
        f.write("dev-1\ndev-2\n\ndev-2\n")
    with gzip.open(work + "/members/b.txt.gz", "wt") as f:
        f.write("dev-3\n")
    bf = bloom_build_job(spark, work + "/members", work + "/bf")
    assert bf.expected == 5 and bf.hash_name == "xxhash64"
    probe = spark.createDataFrame([("dev-1",), ("dev-2",), ("dev-3",), ("",)], "k string")
    assert bloom.might_contain(probe, "k", bf).count() == 4


def test_many_to_many_keys_and_nulls(spark):
    from skein.operators.joins import inner_join

    left = spark.createDataFrame([("1", "l1"), ("1", "l2"), ("01", "l3"), (None, "l4")], "k string, a string")
    right = spark.createDataFrame([("1", "r1"), ("1", "r2"), (None, "r3")], "k string, b string")
    got = sorted((r.a, r.b) for r in inner_join(left, right, "k").collect())
    assert got == [("l1", "r1"), ("l1", "r2"), ("l2", "r1"), ("l2", "r2")]
    assert sorted(sort_merge_join(left, right, "k").collect()) == sorted(inner_join(left, right, "k").collect())


def test_positional_operators_on_empty_input(spark):
    from skein.operators.messages import offset_gaps

    lines = spark.createDataFrame([], "file_path string, line_no bigint, line string")
    assert ids.line_offsets(lines).count() == 0
    assert ids.dense_ids(lines, [F.col("line"), F.col("file_path"), F.col("line_no")]).count() == 0
    assert organize.shuffle_rows(lines, 1, ["file_path", "line_no"]).count() == 0
    log = spark.createDataFrame([], "topic string, partition int, offset bigint")
    assert offset_gaps(log).count() == 0
    counts = ids.range_offsets(spark.createDataFrame([], "bucket int"), "bucket", 3).collect()
    assert sorted(tuple(r) for r in counts) == [(0, 0, 1), (1, 0, 1), (2, 0, 1)]


def test_expand_copies_numbers_every_copy(spark):
    from skein.operators.running import expand_copies

    df = spark.createDataFrame([("a", 3, 1), ("b", 1, 4), ("c", 10, 5), ("d", 0, 15)], "k string, n bigint, s bigint")
    got = sorted((r.k, r.i) for r in expand_copies(df, "n", "s", "i", chunk=4, num_partitions=3).collect())
    want = sorted([("a", i) for i in (1, 2, 3)] + [("b", 4)] + [("c", i) for i in range(5, 15)])
    assert got == want


def test_offsets_with_path(spark, work):
    for name, body in (("a.txt", "x\ny\n"), ("b.txt", "é\r\nz")):
        with open(os.path.join(work, name), "wb") as f:
            f.write(body.encode())
    got = sorted((os.path.basename(r.path), r.offset, r.line) for r in read_lines_with_offset(spark, work, with_path=True).collect())
    assert got == [("a.txt", 0, "x"), ("a.txt", 2, "y"), ("b.txt", 0, "é"), ("b.txt", 4, "z")]


def test_offsets_of_split_and_compressed_files(spark, work):
    rng = random.Random(6)
    ends = ["\n"] * 6 + ["\r\n", "\r", "\r\r\n", "\n\n"]
    want = []
    for name in ("a.txt", "b b.txt", "c.txt.gz", "mark.txt", "open.txt", "empty.txt"):
        mark = b"\xef\xbb\xbf" if name == "mark.txt" else b""
        body = mark + "".join("é😀x "[: rng.randint(0, 4)] * rng.randint(0, 9) + rng.choice(ends) for _ in range(700)).encode()
        body = b"" if name == "empty.txt" else body + b"last" if name == "open.txt" else body
        with (gzip.open if name.endswith("gz") else open)(os.path.join(work, name), "wb") as f:
            f.write(body)
        at = 0
        for line in re.findall(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+$", body):
            want.append((name, at, line.rstrip(b"\r\n").removeprefix(mark if at == 0 else b"").decode()))
            at += len(line)
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = read_lines_with_offset(spark, work, with_path=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert sorted((unquote(os.path.basename(r.path)), r.offset, r.line) for r in got) == sorted(want)


def test_extract_field_and_filter_integers(spark):
    from pyspark.errors import PySparkException

    from skein.functions.text import extract_field, filter_integers

    df = spark.createDataFrame([("12 a",), ("u1#news",), ("  ",), ("x",)], "line string")
    assert [r.field for r in extract_field(df, "line", None, 0).collect()] == ["12", "u1#news", None, "x"]
    assert [r.field for r in extract_field(df, "line", "#", 1).collect()] == [None, "news", None, None]
    nums = spark.createDataFrame([("7",), ("+5",), ("5.0",)], "line string")
    assert [r.number for r in filter_integers(nums, "line").collect()] == [7, 5]
    with pytest.raises(PySparkException):
        filter_integers(nums, "line", on_error="fail").collect()


def test_one_huge_file_is_spread_over_tasks(spark):
    # A single file holding every row: offsets must still be computed by many tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(1, 40001).select(F.lit("big.txt").alias("file_path"), F.col("id").alias("line_no"),
                                          F.lit("ab").alias("line"))
        out = ids.line_offsets(df, block_size=1000).withColumn("task", F.spark_partition_id())
        per_task = [r["count"] for r in out.groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_task) >= 4 and max(per_task) < 40000 / 2
    assert out.where(F.col("offset") != (F.col("line_no") - 1) * 3).count() == 0


def test_one_hot_group_is_numbered_by_many_tasks(spark):
    # Small inputs are merged into one task by adaptive coalescing; turn it off to see the layout.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(20000).select(F.lit("hot").alias("g"), F.col("id").alias("o"))
        out = running_positions(df, ["g"], ["o"], num_partitions=8).withColumn("task", F.spark_partition_id())
        per_task = [r["count"] for r in out.groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_task) >= 4 and max(per_task) < 20000 / 2
    assert out.where(F.col("pos") != F.col("o") + 1).count() == 0


def test_secondary_sort_colocates_and_orders(spark):
    from skein.operators.joins import secondary_sort

    rows = [(f"k{i % 5}", (i * 37) % 101) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int")
    parts = secondary_sort(df, ["k"], ["v"], num_partitions=3).rdd.glom().collect()
    seen = {}
    for idx, part in enumerate(parts):
        keys = [r.k for r in part]
        assert keys == sorted(keys)
        for k in set(keys):
            assert seen.setdefault(k, idx) == idx
            vals = [r.v for r in part if r.k == k]
            assert vals == sorted(vals)


def test_kafka_offset_maps():
    from skein.sources.log import offsets_json

    rows = [
        {"topic": "t", "partition": 0, "from_offset": 5, "until_offset": 9},
        {"topic": "t", "partition": 1, "from_offset": 0, "until_offset": 0},
        {"topic": "u", "partition": 0, "from_offset": 2, "until_offset": 3},
    ]
    import json

    assert json.loads(offsets_json(rows, "from_offset")) == {"t": {"0": 5, "1": 0}, "u": {"0": 2}}
    assert json.loads(offsets_json(rows, "until_offset")) == {"t": {"0": 9, "1": 0}, "u": {"0": 3}}


def test_word_count_job_over_gzip_folder(spark, work):

    from skein.plans.text import word_count_job

    os.makedirs(work + "/in")
    with open(work + "/in/a.txt", "w") as f:
        f.write("a b  a\n\nB a\t\n")
    with gzip.open(work + "/in/b.txt.gz", "wt") as f:
        f.write("a \n")
    got = {r.word: r["count"] for r in word_count_job(spark, work + "/in", work + "/out").collect()}
    assert got == {"a": 3, "b": 1, "": 2, "B": 1, "a\t": 1}
    with pytest.raises(Exception):
        word_count_job(spark, work + "/in", work + "/out")
    word_count_job(spark, work + "/in", work + "/out", replace=True)
    lines = sorted(r.line for r in read_lines(spark, work + "/out").collect())
    assert "a\t3" in lines


@pytest.mark.parametrize("codec,ext", [("bzip2", ".bz2"), ("io.airlift.compress.lzo.LzopCodec", ".lzo"), ("gzip", ".gz")])
def test_read_lines_decompresses(spark, work, codec, ext):
    # Lines made up for the test, with odd whitespace kept byte for byte.
    rows = [("a b",), ("",), ("  x\t",), ("é😀",)]
    write_text(spark.createDataFrame(rows, "line string"), work + "/c", ["line"], compression=codec)
    assert all(f.endswith(ext) for f in glob.glob(work + "/c/part-*"))
    back = read_lines(spark, work + "/c", with_path=True, line_sep="\n")
    assert sorted(r.line for r in back.collect()) == sorted(r[0] for r in rows)
    assert all(r.file_path.endswith(ext) for r in back.collect())


def test_dense_ids_move_rows_once(spark):
    from skein.operators.ids import dense_ids
    from skein.operators.running import running_positions

    moved = []
    checkpoint = type(spark.range(1)).checkpoint

    def seen(df, eager=True):
        moved.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        return checkpoint(df, eager)

    type(spark.range(1)).checkpoint = seen
    try:
        ids = [r.id for r in dense_ids(spark.range(500).selectExpr("500 - id as k"), ["k"]).orderBy("k").collect()]
        running_positions(spark.range(5).selectExpr("id % 2 as g", "id"), ["g"], ["id"]).collect()
    finally:
        type(spark.range(1)).checkpoint = checkpoint
    assert ids == list(range(1, 501))
    assert moved[0] == 1
