import itertools
import math

import numpy as np

from skein.llm import sharding, topk


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 3), (3, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        order = np.argsort(sharding.hilbert_index(cells, bits))
        assert sorted(sharding.hilbert_index(cells, bits)) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i % 7 == 0 else "ab"[i % 2], i * 1.5, "old") for i in range(95)] + [(1, "a", 1.0, "same")] * 60
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size double, shard string")
    out = sharding.hilbert_shards(docs, ["lang", "size"], 8, ["doc_id"]).collect()
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in rows)
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {19, 20}


def test_written_shards(spark, work):
    docs = spark.createDataFrame([(i, i % 3) for i in range(20)], "doc_id long, size long")
    sharding.write_shards(sharding.hilbert_shards(docs, ["size"], 4, ["doc_id"]), f"{work}/shards")
    assert spark.read.parquet(f"{work}/shards").groupBy("shard").count().count() == 4


def test_empty_shards(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, size long")
    assert sharding.hilbert_shards(empty, ["lang", "size"], 4).count() == 0


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (300, 12))
    vectors[50:80] = vectors[10]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (310, [math.nan] * 12), (320, [math.inf] + [0.0] * 11), (330, [None] * 12)]
    table = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "embedding", 256)
    out = topk.nearest_by_product(table, table.where("vec_id % 10 = 0"), 5, block=64).collect()
    whole = np.floor(vectors * 256).astype(int)
    for q in range(0, 300, 10):
        best = sorted((-int(whole[q] @ whole[j]), j) for j in range(300) if j != q)[:5]
        own = sorted((r for r in out if r.query_id == q), key=lambda r: r["rank"])
        assert [(-r.score, r.vec_id) for r in own] == best
    assert {r.query_id for r in out} == set(range(0, 300, 10))


def test_search_in_few_or_no_rows(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in topk.nearest_by_product(rows, rows.limit(1), 5).collect()] == [(0, 1, 1, 11)]
    assert topk.nearest_by_product(rows.limit(0), rows.limit(0), 5).count() == 0
