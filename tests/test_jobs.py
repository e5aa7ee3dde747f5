"""Jobs whose results have no single SQL statement: checked against exact
counterparts, brute force or their stated tolerances on the shared tables.
"""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.plans import activity, members, messages, numbers, orders, text
from tests.oracle import bags, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


def test_token_overlap_pairs_brute_force(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    a, b, common = bags(text.token_overlap_pairs(spark, path), duck(path), text.TOKEN_OVERLAP_PAIRS_SQL)
    assert len(common) == 7 and a == b


def test_bloom_prefilter_orders(spark, sf, con):
    kept = Counter(tuple(r) for r in orders.bloom_prefilter_orders(spark, sf).collect())
    rows = con.execute("SELECT order_id, user_id, product_id, count FROM order_rows").fetchall()
    ids = {r[0] for r in con.execute("SELECT product_id FROM products").fetchall()}
    members_ = Counter(r for r in rows if r[2] in ids)
    assert all(kept[r] == n for r, n in members_.items())
    strangers = [r for r in rows if r[2] is not None and r[2] not in ids]
    false_pos = sum(kept[r] > 0 for r in set(strangers))
    assert false_pos <= 0.02 * max(len(set(strangers)), 1) + 1
    assert not any(r[2] is None for r in kept)


def test_bloom_probe_messages(spark, sf, con):
    kept = Counter(tuple(r) for r in messages.bloom_probe_messages(spark, sf).collect())
    rows = con.execute('SELECT topic, partition, "offset", key FROM log_messages').fetchall()
    watch = {r[0] for r in con.execute("SELECT line FROM watch_lines").fetchall()}
    for r, n in Counter(r for r in rows if r[3] in watch).items():
        assert kept[r] == n
    stranger_keys = {r[3] for r in rows if r[3] is not None and r[3] not in watch}
    kept_strangers = {r[3] for r in kept if r[3] not in watch}
    assert len(kept_strangers) <= 0.02 * len(stranger_keys) + 1


def test_bloom_build(spark, sf, con):
    r = members.bloom_build_members(spark, sf).first()
    n = con.execute("SELECT count(*) FROM watch_lines").fetchone()[0]
    assert (r.expected, r.fpp, r.lines_added) == (n, 0.01, n)
    assert r.m >= 1 and r.k >= 1


@pytest.mark.parametrize(
    "job,sql,key,col",
    [
        (messages.approx_daily_distinct_keys, messages.APPROX_DAILY_DISTINCT_KEYS_SQL, "dt", "approx_keys"),
        (members.approx_group_distinct, members.GROUP_DISTINCT_COUNT_SQL.replace("AS count", "AS approx_count"), "group", "approx_count"),
    ],
)
def test_approx_counts_within_five_percent(spark, sf, con, job, sql, key, col):
    got = {r[key]: r[col] for r in job(spark, sf).collect()}
    want = dict(con.execute(f"SELECT {key if key != 'group' else chr(34) + 'group' + chr(34)}, {col} FROM ({sql})").fetchall())
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_number_quantile_bounds(spark, sf, con):
    vals = [r[0] for r in con.execute(numbers.VALID_NUMBERS_SQL).fetchall()]
    got = {r.q: r.bound for r in numbers.number_quantile_bounds(spark, sf).collect()}
    assert set(got) == {1, 2}
    for q, v in got.items():
        assert v in set(vals)
        assert sum(x < v for x in vals) / len(vals) <= q / 3 + 0.01
        assert sum(x <= v for x in vals) / len(vals) >= q / 3 - 0.01


def test_sampled_sort(spark, sf, con):
    out = numbers.sampled_sort(spark, sf)
    assert Counter(r.number for r in out.collect()) == Counter(r[0] for r in con.execute(numbers.VALID_NUMBERS_SQL).fetchall())
    spans = out.groupBy("bucket").agg(F.min("number").alias("lo"), F.max("number").alias("hi")).orderBy("bucket").collect()
    assert {s.bucket for s in spans} <= {0, 1, 2}
    assert all(x.hi < y.lo for x, y in zip(spans, spans[1:]))


def test_shuffle_rows(spark, sf, con):
    out = text.shuffle_rows(spark, sf).collect()
    n = con.execute("SELECT count(*) FROM tool_lines").fetchone()[0]
    assert sorted(r.position for r in out) == list(range(n))
    again = {(r.file_path, r.line_no): r.position for r in text.shuffle_rows(spark, sf).collect()}
    assert again == {(r.file_path, r.line_no): r.position for r in out}


def test_unique_line_ids(spark, sf, con):
    out = text.unique_line_ids(spark, sf)
    r = out.agg(F.count("id"), F.countDistinct("id"), F.min("id")).first()
    assert r[0] == r[1] and r[2] > 0
    a, b, _ = bags(out.drop("id"), con, text.LINE_OFFSETS_SQL)
    assert a == b


def test_fan_out_by_offset(spark, sf, con):
    out = text.fan_out_by_offset(spark, sf)
    routes = Counter(r.route for r in out.collect())
    n = con.execute("SELECT count(*) FROM doc_lines").fetchone()[0]
    assert routes["main"] == n and routes["even"] + routes["odd"] == n
    odd = out.where("route = 'odd'").collect()
    assert all(r.offset % 2 == 1 and r.line is None for r in odd)
    src = {(r[0], r[1]): r[2] for r in con.execute("SELECT file_path, line_no, line FROM doc_lines").fetchall()}
    assert all(r.length == len(src[(r.file_path, r.line_no)].encode("utf-16-be")) // 2 for r in odd)
    even = out.where("route = 'even'").collect()
    assert all(r.offset % 2 == 0 and r.line == src[(r.file_path, r.line_no)] for r in even)


def _java_split(s, mode):
    delim = {"space": " ", "ws": "[ \t\n\x0b\f\r]", "ws_plus": "[ \t\n\x0b\f\r]+"}[mode]
    trail = {"space": " +\\Z", "ws": "[ \t\n\x0b\f\r]+\\Z", "ws_plus": "[ \t\n\x0b\f\r]+\\Z"}[mode]
    if s == "":
        return [""]
    s = re.sub(trail, "", s)
    return [] if s == "" else re.split(delim, s)


def test_token_rows(spark, sf, con):
    got = Counter(tuple(r) for r in text.token_rows(spark, sf).collect())
    want = Counter()
    for path, no, line in con.execute("SELECT file_path, line_no, line FROM doc_lines").fetchall():
        for mode in ("space", "ws", "ws_plus"):
            for i, tok in enumerate(_java_split(line, mode)):
                want[(mode, path, no, i, tok)] += 1
    assert got == want


def test_rolling_active_devices_within_five_percent(spark, sf, con):
    got = {r.dt: (r.approx_keys_7d, r.approx_keys_28d) for r in activity.rolling_active_devices(spark, sf).collect()}
    want = {r[0]: r[1:] for r in con.execute(activity.ROLLING_ACTIVE_DEVICES_SQL).fetchall()}
    assert set(got) == set(want)
    assert all(abs(g - w) <= 0.05 * w for dt in want for g, w in zip(got[dt], want[dt], strict=True))


def test_message_spot_checks(spark, sf, con):
    got = activity.message_spot_checks(spark, sf).collect()
    stored = con.execute(f"SELECT topic, dt, partition, \"offset\", value FROM ({messages.MESSAGE_STATUS_SQL}) WHERE status = 'ok'")
    stored = {tuple(r) for r in stored.fetchall()}
    assert all((r.topic, r.dt, r.partition, r.offset, r.value) in stored for r in got)
    sizes = Counter((topic, dt) for topic, dt, *_ in stored)
    places = Counter((r.topic, r.dt) for r in got)
    assert places == {g: min(20, n) for g, n in sizes.items()}
    assert len({(r.topic, r.dt, r.place) for r in got}) == len(got) == len({(r.topic, r.partition, r.offset) for r in got})


def test_frequent_product_sets(spark, sf, con):
    got = [(tuple(r.products), r.users) for r in orders.frequent_product_sets(spark, sf).orderBy("rank").collect()]
    con.execute("""CREATE OR REPLACE TEMP TABLE b AS SELECT DISTINCT user_id AS u, product_id AS p FROM order_rows
                   WHERE user_id IS NOT NULL AND product_id <> ''""")
    triples = con.execute("""SELECT a.p, b.p, c.p, count(*) AS n FROM b a JOIN b ON b.u = a.u AND b.p > a.p
                             JOIN b c ON c.u = a.u AND c.p > b.p GROUP BY ALL HAVING n > 1""").fetchall()
    counts = {r[:3]: r[3] for r in triples}
    least = got[-1][1]
    assert {s: n for s, n in got if len(s) == 3 and n > least} == {s: n for s, n in counts.items() if n > least}
    for products, n in got:
        holders = "SELECT u FROM b WHERE p IN (SELECT unnest(?)) GROUP BY u HAVING count(*) = ?"
        assert len(con.execute(holders, [list(products), len(products)]).fetchall()) == n
    assert got == sorted(got, key=lambda r: (-r[1], len(r[0]), r[0])) and len(got) == 100
