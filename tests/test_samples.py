"""Small hand-built inputs run through the jobs end to end, written as Parquet
tables in a temporary folder. Values are made up for the tests.
"""

import glob
import os
from decimal import Decimal

import pytest

from skein.plans import members, numbers, orders, text
from skein.sources.delimited import read_delimited, write_delimited

LINES = "file_path string, line_no bigint, line string"


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _lines(spark, folder, name, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    _write(spark, folder, name, rows, LINES)


@pytest.fixture()
def tables(spark, work):
    folder = os.path.join(work, "tables")
    # Product "07" is not "7", "K-3" is not "k-3", and one price is unknown.
    _write(
        spark, folder, "order_rows",
        [(501, 40, "07", 3), (502, 41, "7", 1), (503, 40, "K-3", 5), (504, None, "k-3", -2), (505, 42, None, 1)],
        "order_id bigint, user_id bigint, product_id string, count bigint",
    )
    _write(
        spark, folder, "products",
        [("07", "Paper lamp, large", Decimal("1234.50")), ("7", "Clay mug", None), ("k-3", "Rope", Decimal("0.99"))],
        "product_id string, product_name string, unit_price decimal(12,2)",
    )
    _lines(spark, folder, "number_lines", {"north.txt": ["-15", "+4", "4.0"], "south.txt": ["7", "4", "", "1000000"]})
    _lines(spark, folder, "timed_lines", {"mon.txt": ["18:45 close", "09:30 open", "12:00 lunch"], "tue.txt": ["12:59 tea"]})
    _lines(spark, folder, "tool_lines", {"log.txt": ["hive", "hive\tstarted", "Hadoop up", "hadoop  down", " hadoop"]})
    _lines(spark, folder, "doc_lines", {"p.txt": ["h\u00e9ron", "", "  two"], "q.txt": ["x"]})
    _lines(spark, folder, "member_lines", {"clubs.txt": ["ann#chess", "bo#chess", "ann#go", "ann#chess"]})
    return folder


def test_order_report(spark, tables):
    got = {r.order_id: (r.user_id, r.product_name, r.amount) for r in orders.order_amounts(spark, tables).collect()}
    assert got == {501: (40, "Paper lamp, large", "3,703.50"), 502: (41, "Clay mug", None), 504: (None, "Rope", "-1.98")}
    assert {r.order_id: r.amount for r in orders.order_amounts_reduce_side(spark, tables).collect()} == {k: v[2] for k, v in got.items()}


def test_sorts_and_top_ten(spark, tables):
    got = sorted((r.bucket, r.number) for r in numbers.total_sort(spark, tables).collect())
    assert got == [(0, -15), (1, 4), (1, 4), (2, 7), (2, 1000000)]
    assert [r.number for r in numbers.top_ten(spark, tables).orderBy("rank").collect()] == [1000000, 7, 4, 4, -15]


def test_range_counts_and_dense_ids(spark, tables):
    assert sorted(tuple(r) for r in text.range_counts(spark, tables).collect()) == [(0, 1, 1), (1, 2, 2), (2, 1, 4)]
    ids = {r.id: r.line[6:] for r in text.dense_line_ids(spark, tables).collect()}
    assert ids == {1: "open", 2: "lunch", 3: "tea", 4: "close"}


def test_offsets_and_fan_out(spark, tables):
    offsets = {(r.file_path, r.line_no): r.offset for r in text.line_offsets(spark, tables).collect()}
    assert offsets == {("mon.txt", 1): 0, ("mon.txt", 2): 12, ("mon.txt", 3): 23, ("tue.txt", 1): 0}
    routes = text.fan_out_by_offset(spark, tables).collect()
    assert sorted(r.line for r in routes if r.route == "even") == ["  two", "h\u00e9ron", "x"]
    assert sum(r.route == "main" for r in routes) == 4
    assert [(r.offset, r.length) for r in routes if r.route == "odd"] == [(7, 0)]


def test_binning_and_counts(spark, tables):
    bins = {r.line: r.bin for r in text.bin_by_tool(spark, tables).collect()}
    assert bins == {"hive": "hive", "hive\tstarted": "hive", "Hadoop up": "unknown", "hadoop  down": "hadoop", " hadoop": "unknown"}
    assert {r.bin: r.lines for r in text.tool_bin_counts(spark, tables).collect()} == {"hadoop": 1, "hive": 2, "unknown": 2}


def test_few_files_are_compacted_into_five(spark, tables, work):
    _lines(spark, tables, "doc_lines", {"one.txt": ["a", " b", "", "c", "a", "d", "e"]})
    out = os.path.join(work, "compacted")
    got = text.compress_compact(spark, tables, output_path=out).collect()
    assert sorted(r.line for r in got) == ["", " b", "a", "a", "c", "d", "e"]
    assert len(glob.glob(out + "/part-*.lzo")) == 5


def test_group_distinct(spark, tables):
    assert {r.group: r["count"] for r in members.group_distinct_count(spark, tables).collect()} == {"chess": 2, "go": 1}
    got = {r.member: (r.groups, r.lines) for r in members.member_group_memberships(spark, tables).collect()}
    assert got == {"ann": (2, 3), "bo": (1, 1)}


def test_csv_round_trip_quotes_amounts(spark, work):
    # A made-up export with a header and an unquoted comma-free body.
    src = os.path.join(work, "orders.csv")
    with open(src, "w") as f:
        f.write("order_id,user_id,product_id,count\n90,3,05,12\n91,,5,\n92,8\n")
    df = read_delimited(spark, src, "order_id bigint, user_id bigint, product_id string, count bigint")
    assert sorted(tuple(r) for r in df.collect()) == [(90, 3, "05", 12), (91, None, "5", None), (92, 8, None, None)]
    out = os.path.join(work, "report")
    report = spark.createDataFrame([(1, "1,234.50")], "order_id bigint, amount string")
    write_delimited(report, out)
    body = "".join(open(p).read() for p in glob.glob(out + "/part-*"))
    assert 'order_id,amount\n1,"1,234.50"\n' in body


def test_grouped_orders_number_repeated_rows(spark, work):
    folder = os.path.join(work, "grouped")
    # Made-up export: an exact catalogue copy and an order sent three times.
    _write(
        spark, folder, "products",
        [("t9", "Tent", Decimal("89.90")), ("t9", "Tent", Decimal("89.90")), ("t9", "Tarp", None), ("u2", None, Decimal("3.15"))],
        "product_id string, product_name string, unit_price decimal(12,2)",
    )
    _write(
        spark, folder, "order_rows",
        [(77, 5, "t9", 4)] * 3 + [(31, 6, "t9", 1), (48, 6, "w", 2), (59, 6, None, 1), (60, 6, "", 1)],
        "order_id bigint, user_id bigint, product_id string, count bigint",
    )
    got = sorted((r.product_id, r.seq, r.tag, r.product_name, r.order_id) for r in orders.orders_grouped_by_product(spark, folder).collect())
    assert got == [
        ("t9", 1, 1, "Tarp", None), ("t9", 2, 1, "Tent", None), ("t9", 3, 1, "Tent", None),
        ("t9", 4, 2, None, 31), ("t9", 5, 2, None, 77), ("t9", 6, 2, None, 77), ("t9", 7, 2, None, 77),
        ("u2", 1, 1, None, None), ("w", 1, 2, None, 48),
    ]
