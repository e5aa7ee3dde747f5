import random

import pytest

from skein.llm import simhash
from skein.operators.graph import connected_components


def _components(values, max_bits):
    """Brute force: the smallest position that links reach."""
    names = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits and names[j] < names[i]:
                    names[i], changed = names[j], True
    return names


def test_links_match_brute_force(spark):
    rng = random.Random(5)
    values = [0, 1, 3, 7, 15, -1, -2]
    for _ in range(25):
        base = rng.getrandbits(64) - 2**63
        for _ in range(4):
            values.append(base)
            base ^= 1 << rng.randrange(63)
            base ^= 1 << rng.randrange(63)
    distinct = sorted(set(values))
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in distinct], "fingerprint long"), 2)
    expected = {
        (a, b) for a in distinct for b in distinct if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2
    }
    assert {(r.a, r.b) for r in found.collect()} == expected


def test_documents_and_their_groups(spark):
    text = " ".join(f"word{i}" for i in range(400))
    texts = [text, None, text.upper(), "", text + " more", " \t ", "one two", "One  TWO", "something else"]
    docs = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    values = [simhash.fingerprint(t) for t in texts]
    assert [rows[i + 10].fingerprint for i in range(len(texts))] == values
    assert [rows[i + 10].component_id for i in range(len(texts))] == [n + 10 for n in _components(values, 2)]
    assert rows[11].fingerprint == 0 and rows[16].component_id == rows[17].component_id
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows.values()}


def test_documents_without_an_id(spark):
    shared, other = (" ".join(f"{w}{i}" for i in range(400)) for w in ("word", "term"))
    rows = [(1, shared), (None, shared), (None, other), (None, other), (None, other + " more"), (None, None), (None, "unique")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 1), (None, 1)] + [(None, None)] * 5, key=str)
    kept = simhash.drop_near_duplicates(docs).collect()
    assert len(kept) == 4 and {(r.doc_id, (r.text or "")[:5]) for r in kept} == {(1, "word0"), (None, "term0"), (None, ""), (None, "uniqu")}


def test_rows_that_share_an_id(spark):
    first, other = (" ".join(f"{w}{i}" for i in range(400)) for w in ("word", "term"))
    rows = [(1, first, "a"), (1, first, "a"), (2, first, "b"), (2, other, "c"), (2, other, "c"), (3, other, "d"), (4, "unique", "e")]
    rows += [(5, None, "f"), (5, "", "f"), (None, first, "g"), (None, "unnamed", "h"), (None, "unnamed", "h")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, first string")).collect()
    assert sorted(r.first for r in kept) == ["a", "c", "e", "f", "h"]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_thresholds_sum_and_avoid_costly_partitions():
    assert simhash.allot_thresholds([[0, 5, 50, 500]] * 3, 2) == [0, 0, 0]
    assert sorted(simhash.allot_thresholds([[0, 1, 9, 99], [0, 1, 9, 99], [0, 1000, 9000, 9e4]], 2)) == [-1, 0, 1]


@pytest.mark.parametrize("pairs", [[(i, i + 1) for i in range(30)], [(9, i) for i in range(9)] + [(20, 21), (21, 21)], []])
def test_components(spark, pairs):
    found = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    expected = {n: n for p in pairs for n in p}
    for _ in pairs:
        for a, b in pairs:
            expected[a] = expected[b] = min(expected[a], expected[b])
    assert found == expected
