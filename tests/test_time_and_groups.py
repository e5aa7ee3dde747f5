"""Time joins, percentiles, samples and product sets against plain Python, on rows made up for the tests."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from skein.operators import graph, statistics, temporal
from skein.operators.baskets import amount_subtotals, frequent_sets

KEYS = ["a", "a", "a", "a", "b", "c", None]  # most rows have one key


def _points(draw, n, times=400):
    """Keys and times with nulls, repeated rows, negative times and several rows a second."""
    rows = [(draw.choice(KEYS), draw.choice([None, *range(-5, 5), *range(times)]), i) for i in range(n)]
    return [*rows, rows[0], rows[0]]


@pytest.mark.parametrize("same_time", [True, False])
def test_as_of_join(spark, same_time):
    draw = random.Random(1)
    left, right = _points(draw, 300), _points(draw, 120)
    got = temporal.as_of_join(
        spark.createDataFrame(left, "k string, t long, id int"),
        spark.createDataFrame(right, "k string, at long, id int"),
        ["k"], "t", "at", ["id"], same_time=same_time, block=50,
    )
    want = Counter()
    for k, t, i in left:
        before = [(at, j) for x, at, j in right if None not in (k, t, at) and x == k and (at <= t if same_time else at < t)]
        want[k, t, i, max(before, default=None)] += 1
    assert Counter((r.k, r.t, r.id, r.last and (r.last.at, r.last.id)) for r in got.collect()) == want


def test_last_row_is_carried_over_empty_blocks(spark):
    known = spark.createDataFrame([("a", 3, "x")], "k string, at long, v string")
    asked = spark.createDataFrame([("a", 1), ("a", 10**9), ("b", 5)], "k string, t long")
    got = temporal.as_of_join(asked, known, ["k"], "t", "at", block=10).collect()
    assert {(r.k, r.t): r.last and r.last.v for r in got} == {("a", 1): None, ("a", 10**9): "x", ("b", 5): None}


def test_interval_join_makes_each_match_once(spark):
    draw = random.Random(2)
    points = _points(draw, 200)
    ranges = [(k, t, None if t is None else t + draw.choice([-1, 0, 5, 120]), i) for k, t, i in _points(draw, 60)]
    got = temporal.interval_join(
        spark.createDataFrame(points, "k string, t long, id int"),
        spark.createDataFrame(ranges, "k string, since long, until long, range int"),
        ["k"], "t", "since", "until", bucket=20,
    )
    want = Counter(
        (k, t, i, j) for k, t, i in points for x, s, u, j in ranges if None not in (k, t, s) and x == k and s <= t <= u
    )
    assert Counter((r.k, r.t, r.id, r.range) for r in got.collect()) == want


def test_steps_in_order(spark):
    draw = random.Random(3)
    events = [(k, t, draw.choice(["A", "B", "C", "D", None]), i) for k, t, i in _points(draw, 400) if k]
    frame = spark.createDataFrame(events, "k string, t long, kind string, id int")
    got = temporal.steps_in_order(frame, ["k"], "t", "kind", ["A", "B", "C"], block=40)

    def latest(key, kind, before):
        return max((t for k, t, x, _ in events if k == key and x == kind and t is not None and t < before), default=None)

    want = Counter()
    for k, t, kind, i in events:
        b = latest(k, "B", t) if kind == "C" and t is not None else None
        a = latest(k, "A", b) if b is not None else None
        if a is not None:
            want[k, i, a, b] += 1
    assert want and Counter((r.k, r.id, *r.steps) for r in got.collect()) == want
    with pytest.raises(ValueError):
        temporal.steps_in_order(frame, ["k"], "t", "kind", ["A", "A"])


def test_periods(spark):
    draw = random.Random(4)
    points = {(draw.choice("aab"), t): draw.random() < 0.5 for t in draw.sample(range(-300, 300), 250)}
    frame = spark.createDataFrame([(k, t, v) for (k, t), v in points.items()], "k string, t long, ok boolean")
    want = set()
    for key in "ab":
        runs = []
        for (_, t), v in sorted(p for p in points.items() if p[0][0] == key):
            if not runs or runs[-1][0] != v:
                runs.append((v, t))
        want |= {(key, v, t, nxt[1] if nxt else None) for (v, t), nxt in zip(runs, [*runs[1:], None], strict=True)}
    assert {tuple(r) for r in temporal.periods(frame, "k", "t", "ok", block=30).collect()} == want


def test_exact_percentiles(spark):
    draw = random.Random(5)
    ends = [-(2**63), 2**63 - 1, 0, -1, 65535, 65536]
    rows = [(draw.choice(KEYS), draw.choice([None, *ends, draw.randrange(-(10**12), 10**12), draw.randrange(9)])) for _ in range(500)]
    rows.append(("one", 7))
    got = statistics.exact_percentiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", (1, 50, 99, 100)).collect()
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    want = {g: (len(v), *[sorted(v)[-(-p * len(v) // 100) - 1] for p in (1, 50, 99, 100)]) for g, v in groups.items()}
    assert {r.g: tuple(r)[1:] for r in got} == want


def test_random_sample(spark):
    rows = [(g, i, f"{g}{i}") for g, n in (("a", 2000), ("b", 5), (None, 30)) for i in range(n)]
    frame = spark.createDataFrame([*rows, *rows[:500], *[rows[0]] * 50], "g string, id int, v string")
    drawn = statistics.random_sample(frame, ["g"], ["id"], 10, seed=1)
    places = defaultdict(list)
    for r in drawn.collect():
        assert (r.g, r.id, r.v) in rows
        places[r.g].append(r.place)
    assert {g: sorted(p) for g, p in places.items()} == {"a": [*range(1, 11)], "b": [*range(1, 6)], None: [*range(1, 11)]}
    again = statistics.random_sample(spark.createDataFrame(rows[::-1], frame.schema).repartition(7), ["g"], ["id"], 10, seed=1)
    assert set(again.collect()) == set(drawn.collect())
    # Over many seeds each row is drawn about as often; with 5 of 30 rows and 60 seeds, 10 times.
    times = Counter(r.id for s in range(60) for r in statistics.random_sample(frame.where("g is null and id >= 0"), ["g"], ["id"], 5, s).collect())
    assert len(times) == 30 and max(times.values()) < 25


def test_rolling_distinct_from_repeated_summaries(spark):
    days = {"20261230": "ab", "20261231": "bc", "20270106": "d", "20270107": "", "20270301": "a"}
    frame = spark.createDataFrame([(d, v) for d, vs in days.items() for v in (vs or [None])], "dt string, v string")
    sketches = statistics.day_sketches(frame, "dt", "v")
    for saved in (sketches, sketches.unionByName(sketches)):
        got = {r.dt: (r.n_7d, r.n_28d) for r in statistics.rolling_distinct(saved, "dt", (7, 28), "n").collect()}
        assert got == {"20261230": (2, 2), "20261231": (3, 3), "20270106": (3, 4), "20270107": (1, 4), "20270301": (1, 1)}


@pytest.mark.parametrize("products,k", [("abcdef", 100), ("abcdefghijkl", 20), ("abc", 5)])
def test_frequent_sets(spark, products, k):
    draw = random.Random(6)
    orders = [(u, p) for u in range(25) for p in draw.sample(products, draw.randrange(len(products)))]
    frame = spark.createDataFrame([*orders, *orders, (None, "a"), (1, None), (1, "")], "user_id long, product_id string")
    users = defaultdict(set)
    for u, p in orders:
        users[u].add(p)
    counts = Counter(s for own in users.values() for n in range(3, len(own) + 1) for s in combinations(sorted(own), n))
    best = sorted((-n, len(s), s) for s, n in counts.items() if n > 1)[:k]
    got = sorted(frequent_sets(frame, k).collect())
    assert [(r.rank, tuple(r.products), r.users) for r in got] == [(i + 1, s, -n) for i, (n, _, s) in enumerate(best)]


def test_subtotals_without_orders(spark):
    empty = spark.createDataFrame([], "user_id long, product_id string, amount_value decimal(38,2)")
    assert [tuple(r) for r in amount_subtotals(empty).collect()] == [("all", None, None, 0, 0, None)]
    one = empty.unionByName(spark.range(2).select(F.lit(None).cast("long").alias("user_id"), F.lit("p").alias("product_id"), F.lit(1.5).cast("decimal(38,2)").alias("amount_value")))
    assert {(r.level, r.lines, r.buyers, float(r.total)) for r in amount_subtotals(one).collect()} == {
        (level, 2, 0, 3.0) for level in ("user_product", "user", "product", "all")
    }


def test_linked_groups(spark):
    draw = random.Random(8)
    # One value that many nodes share, a long chain, random links, nulls and repeated rows.
    rows = [(f"n{i:03}", 0) for i in range(0, 90, 3)] + [(f"c{i + d:02}", 100 + i) for i in range(40) for d in (0, 1)]
    rows += [(f"r{draw.randrange(60):02}", 200 + draw.randrange(50)) for _ in range(70)]
    rows += [("alone", 999), ("unused", None), (None, 0), (None, None), *rows[:5]]
    group = {node: {node} for node, _ in rows if node}
    holders = defaultdict(set)
    for node, value in rows:
        if node and value is not None:
            holders[value].add(node)
    for nodes in holders.values():
        merged = set().union(*(group[n] for n in nodes))
        group.update(dict.fromkeys(merged, merged))
    for parts in (1, 7):
        got = graph.linked_groups(spark.createDataFrame(rows, "device string, user int"), "device", "user", parts)
        assert sorted(map(tuple, got.collect())) == sorted((n, min(g), len(g)) for n, g in group.items())
    none = spark.createDataFrame([], "device string, user int")
    assert graph.linked_groups(none, "device", "user").count() == 0
