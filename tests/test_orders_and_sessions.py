"""Checked orders from files, and sessions, on small rows made up for the tests."""

import os

from skein.operators.messages import latest_by_key, sessions
from skein.operators.orders import bought_together
from skein.plans.orders import clean_order_report_from_files
from skein.sources.delimited import read_delimited


def _write(path, text):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part.csv", "w") as f:
        f.write(text)


def test_order_report_from_files(spark, work):
    _write(f"{work}/orders", "order_id,user_id,product_id,count\n1,7,a,3\n1,7,a,3\n2,7, a,1\n3,,a,1\n4,7,b,0\n5,7,c,1\n6,7,d,2\n")
    _write(f"{work}/products", 'product_id,product_name,unit_price\na,"Pen, ""red""",1.25\nb,B,1\nc,C,1\nc,C,2\nd,D,\n')
    for _ in range(2):  # the second run replaces the files of the first
        found = clean_order_report_from_files(spark, f"{work}/orders", f"{work}/products", f"{work}/out")
    assert {r.order_id: r.status for r in found.collect()} == {
        1: "ok", 2: "unknown_product", 3: "invalid", 4: "invalid", 5: "ambiguous_product", 6: "no_price",
    }
    schema = "order_id bigint, user_id bigint, product_id string, count bigint, product_name string, unit_price string, amount_value string"
    report = read_delimited(spark, f"{work}/out/report", schema, quoted=True).collect()
    assert [tuple(r) for r in report] == [(1, 7, "a", 3, 'Pen, "red"', "1.25", "3.75")]
    rejected = read_delimited(spark, f"{work}/out/quarantine", "order_id bigint, user_id bigint, product_id string, count bigint, status string")
    assert sorted((r.order_id, r.product_id) for r in rejected.collect()) == [(2, " a"), (3, "a"), (4, "b"), (5, "c"), (6, "d")]


def _sessions(times, gap):
    out = []
    for t in sorted(times):
        if out and t - out[-1][2] <= gap:
            out[-1] = ("k", out[-1][1], t, out[-1][3] + 1)
        else:
            out.append(("k", t, t, 1))
    return out


def test_sessions_continue_at_the_gap_and_over_blocks(spark):
    times = [0, 1800, 1800, 3601, 86000, 87000, 200000, -5]
    events = spark.createDataFrame([("k", t) for t in times] + [("", 5)], "k string, s bigint")
    for block in (1000, 86400):
        found = sessions(events, "k", "s", 1800, block_seconds=block).collect()
        assert sorted(tuple(r) for r in found) == [("", 5, 5, 1), *_sessions(times, 1800)]


def test_latest_message_wins_whatever_its_value(spark):
    rows = [("t", 0, 1, "k", "old", None), ("t", 0, 2, "k", None, None), ("t", 0, 2, "k", None, None), ("t", 1, 0, "k", "x", None), ("t", 0, 3, None, "y", None)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string, append_time timestamp")
    assert sorted((r.partition, r.offset, r.value) for r in latest_by_key(log).collect()) == [(0, 2, None), (1, 0, "x")]


def test_bought_together_counts_users_once(spark):
    rows = [(1, 1, "a", 1), (2, 1, "b", 1), (3, 1, "b", 2), (4, 2, "a", 1), (5, 2, "b", 1), (6, 2, "c", 1), (7, None, "c", 1), (8, 3, "", 1), (9, 3, "z", 1)]
    orders = spark.createDataFrame(rows, "order_id bigint, user_id bigint, product_id string, count bigint")
    assert sorted(tuple(r) for r in bought_together(orders, 1).collect()) == [("a", 1, "b", 2), ("b", 1, "a", 2), ("c", 1, "a", 1)]
