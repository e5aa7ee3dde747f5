"""Ranked search and source divergence against plain Python over small rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from skein.llm import divergence, lexical
from skein.llm.divergence import source_divergence


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _texts(n, seed):
    """Texts of made-up words, some repeated, some empty, one long."""
    draw = random.Random(seed)
    words = ["the", "of", *[a + b for a in "abcdeéß漢" for b in "xyzK7"]]
    texts = [" ".join(draw.choices(words, [20, 10] + [1 + i % 4 for i in range(40)], k=draw.randrange(40))) for _ in range(n)]
    return [*texts, texts[0], texts[0], "", None, "  \n-", "The;" * 3000, "ÉX ex Ex"]


def _best(docs, query, k):
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    counted = [(i, Counter(find(_lower(t or "")))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    total = sum(n for _, _, n in counted)
    scores = []
    for i, c, n in counted:
        score = 0
        for term in set(find(_lower(query or ""))) & c.keys():
            holding = sum(term in other for _, other, _ in counted)
            weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding + 1)))
            score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * (10 + 90 * n * len(counted) // total)))
        scores.append((-score, i))
    return [(r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k]) if s]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    docs = list(enumerate(_texts(300, 1)))
    queries = [(i, t) for i, t in enumerate(_texts(12, 2))]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, query int")
    asked = spark.createDataFrame(queries, "item_id int, text string")
    for at_once in (2000, 5):
        got = lexical.ranked_documents(frame.repartition(3), asked, 4, queries_at_once=at_once).collect()
        for item, text in queries:
            assert sorted((r.rank, r.doc_id, r.score) for r in got if r.item_id == item) == _best(docs, text, 4)
    assert lexical.ranked_documents(frame.limit(0), asked).count() == 0
    assert lexical.ranked_documents(frame, asked.limit(0)).count() == 0


def test_blocks_are_searched_exactly_without_scoring_all():
    draw = np.random.default_rng(3)
    docs, terms = 5000, 30
    doc, term = np.nonzero(draw.random((docs, terms)) < 0.1)
    impact = draw.integers(1, 50, len(doc)) ** 3
    block = lexical.Block(docs, term, doc, impact)
    scored = []
    block._scores = lambda t, d, f=block._scores: scored.append(len(d)) or f(t, d)
    for query in ([0, 1, 2], [5], list(range(8))):
        scores = np.zeros(docs, np.int64)
        np.add.at(scores, doc[np.isin(term, query)], impact[np.isin(term, query)])
        want = np.lexsort((np.arange(docs), -scores))[:10]
        got, found = block.search(np.array(query), 10)
        assert got.tolist() == want.tolist() and found.tolist() == scores[want].tolist()
    assert sum(scored) < docs


def _divergence(rows, min_docs, best):
    find = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
    out = set()
    for lang in {r[0] or "" for r in rows}:
        own = [(s or "", find(_lower(t or ""))) for x, s, t in rows if (x or "") == lang]
        holding = Counter(w for _, words in own for w in set(words))
        kept = [w for w, n in holding.items() if n >= min_docs]
        counts = {s: Counter() for s, _ in own}
        for s, words in own:
            counts[s].update(w for w in words if w in set(kept))

        def billionths(c, kept=kept):
            return {w: 1 + 1_000_000_000 * (c[w] + 2) // (c.total() + 2 * len(kept)) for w in kept}

        p = {s: billionths(c) for s, c in counts.items()}
        q = billionths(sum(counts.values(), Counter()))
        for s in p:
            pairs = [(-sum((p[s][w] - p[o][w]) ** 2 // (p[s][w] + p[o][w]) for w in kept), o.encode()) for o in p if o != s]
            terms = [(-((p[s][w] - q[w]) ** 2 // (p[s][w] + q[w])), w.encode()) for w in kept if counts[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:best])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


def test_divergence_equals_whole_vectors(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "é$1\\ %+\0\1", None]), draw.choice(["s", "t", "u", None]), t) for t in _texts(200, 5)]
    rows += [("c", "s", "alone"), ("c", "t", None), ("d", "only", "word")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, count int, index string")
    for min_docs in (3, 1000):
        got = source_divergence(docs, min_docs=min_docs, best_terms=4)
        assert {tuple(r) for r in got.collect()} == _divergence(rows, min_docs, 4)
    assert source_divergence(docs.limit(0)).count() == 0


def test_term_counts_are_whole_however_few_terms_a_task_holds(monkeypatch):
    texts = [(t or "").encode() for t in _texts(60, 6)]
    batch = pa.RecordBatch.from_pydict({"lang": [b"a"] * len(texts), "source": [b"st"[i % 2 :][:1] for i in range(len(texts))], "text": texts})
    find = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
    count, docs = Counter(), Counter()
    for i, text in enumerate(texts):
        words = [(b"st"[i % 2 :][:1], w.encode()) for w in find(_lower(text.decode()))]
        count.update(words)
        docs.update(set(words))
    for held in (1_000_000, 5):
        monkeypatch.setattr(divergence, "_HELD", held)
        rows = [r for part in divergence._counted(iter([batch, batch.slice(0, 0)])) for r in part.to_pylist()]
        assert (len(rows) > len(count)) == (held == 5)
        got_count, got_docs = Counter(), Counter()
        for r in rows:
            got_count[r["source"], r["term"]] += r["count"]
            got_docs[r["source"], r["term"]] += r["docs"]
        assert (got_count, got_docs) == (count, docs)
