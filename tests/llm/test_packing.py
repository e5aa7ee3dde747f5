import numpy as np
from tokenizers import Tokenizer

from skein.llm import packing

# Made-up texts: null, empty, odd white space, a special token's name, letters of many scripts, and a long one.
TEXTS = [
    None, "", " ", "one", "two  spaces", " lead and trail ", "tab\tand\nnew \n line", "it's <|endoftext|> here",
    "naïve Ünïcode 漢字 ١٢٣ 🙂 é", "a b   c", "word " * 3000 + "end", "dup", "dup",
]


def test_pieces_hold_the_tokenizer_ids(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    reference = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs, capacity=64).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        expected = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == expected
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.length == 64 for r in own[1:])
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    end = {}
    for sequence, offset, length in places:
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= 64


def test_plan_fills_bins_and_replaces_the_smallest():
    # Greedy gives 6 + 3 with one unit free; 2 + 2 fits the room of the 3 exactly.
    plan = packing.plan_bins({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(plan[plan["sequence"] == 0]["length"]) == [2, 2, 6]


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(3)
    counts = {int(k): int(v) for k, v in zip(rng.integers(1, 101, 60), rng.integers(1, 40, 60), strict=True)}
    plan = packing.plan_bins(counts, 100).sort_values(["length", "first"])
    used = {}
    for length, rows in plan.groupby("length"):
        bounds = [*rows["first"], counts[length]]
        assert bounds[0] == 0
        for row, n in zip(rows.itertuples(), np.diff(bounds), strict=True):
            assert n > 0
            for s in range(row.sequence, row.sequence + n):
                used.setdefault(s, []).append((row.offset, length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(used) <= _first_fit(counts, 100)


def _first_fit(counts, capacity):
    """Bins that first-fit takes with the largest pieces first."""
    room = []
    for size in sorted(counts, reverse=True):
        for _ in range(counts[size]):
            fitting = next((i for i, r in enumerate(room) if r >= size), None)
            if fitting is None:
                room.append(capacity - size)
            else:
                room[fitting] -= size
    return len(room)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, sequence_id string")
    assert packing.pack_documents(docs).count() == 0
    pieces = spark.createDataFrame([(1, 5, "x")], "doc_id long, length long, offset string")
    assert packing.place_pieces(pieces, 8).collect()[0].asDict() == {
        "doc_id": 1, "length": 5, "sequence_id": 0, "offset": 0,
    }


def test_replacing_saves_bins_over_first_fit():
    rng = np.random.default_rng(1)
    for low, high in ((200, 500), (150, 700), (1, 1025)):
        sizes, n = np.unique(rng.integers(low, high, 2000), return_counts=True)
        counts = dict(zip(sizes.tolist(), n.tolist(), strict=True))
        plan = packing.plan_bins(counts, 1024).sort_values(["length", "first"])
        # Each row of the plan reaches up to the next row of its length.
        after = plan.groupby("length")["first"].shift(-1).fillna(plan["length"].map(counts)) - plan["first"]
        bins = int((plan["sequence"] + after).max())
        assert bins < _first_fit(counts, 1024) or low == 1 and bins == _first_fit(counts, 1024)
