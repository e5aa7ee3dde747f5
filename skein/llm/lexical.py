"""Ranked lexical search: the best documents for each of many queries, exactly.

Documents are taken apart once, keeping the terms that some query has. Blocks of
documents then get a posting list for each term, in document order, with a sparse
table over it that tells the largest impact in any interval of documents. A query
starts with the whole block as one interval. The sum of its terms' largest impacts
bounds every document inside. The most promising intervals are split at the
document of the largest impact, which is scored, until no interval can hold one of
the best documents. The best of all blocks are ranked in the end.

All scores are whole numbers, so blocks and retries can't change a rank.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.common import send_library, stored

#: Bytes of terms: digits, letters and all of UTF-8 beyond ASCII. Capital letters become small, other bytes spaces.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Postings of a block; its sparse table takes about 80 bytes for each.
BLOCK_POSTINGS = 1 << 19
#: Intervals that are split at a time.
_AT_ONCE = 256


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in UTF-8: runs of letters, digits and characters beyond ASCII, A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_BYTES).split()


def rarity(docs: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``docs`` documents have."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * holding + 1)))


def impacts(weight: np.ndarray, times: np.ndarray, size: np.ndarray, docs: int, total: int) -> np.ndarray:
    """What a term adds to the score of a document with ``size`` terms that has it ``times`` times."""
    norm = 10 + (90 * size * docs) // max(total, 1)
    return weight * ((1_000_000_000 * times) // (1000 * times + 8 * norm))


class Block:
    """Posting lists of some documents, with a sparse table for the largest impact of any interval."""

    def __init__(self, docs: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        """``doc`` has places from 0 to ``docs``; postings may come in any order."""
        self.docs = docs
        key = term.astype(np.int64) * (docs + 1) + doc
        order = np.argsort(key, kind="stable")
        self.key, self.doc = key[order], doc[order].astype(np.int64)
        self.impact = np.append(impact[order], 0)  # the last one stands for an empty interval
        longest = int(np.bincount(term).max()) if len(term) else 1
        level = np.arange(len(key), dtype=np.int32)
        levels = [level]
        for j in range(longest.bit_length() - 1):
            level = level.copy()
            first, second = levels[-1][: len(key) - (1 << j)], levels[-1][1 << j :]
            level[: len(first)] = np.where(self.impact[first] >= self.impact[second], first, second)
            levels.append(level)
        self.levels = np.stack(levels)

    def _largest(self, terms: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals of documents: the sum of each term's largest impact, and the document of the very largest."""
        base = terms[:, None] * (self.docs + 1)
        first, last = np.searchsorted(self.key, base + start), np.searchsorted(self.key, base + end)
        size = last - first
        level = np.frexp(np.maximum(size, 1).astype(np.float64))[1] - 1
        some = size > 0
        one = self.levels[level, np.where(some, first, 0)]
        two = self.levels[level, np.where(some, last - (1 << level), 0)]
        best = np.where(some, np.where(self.impact[one] >= self.impact[two], one, two), len(self.key))
        impact = self.impact[best]
        top = best[impact.argmax(axis=0), np.arange(len(start))]
        return impact.sum(axis=0), self.doc[np.minimum(top, len(self.doc) - 1)]

    def _scores(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        key = terms[:, None] * (self.docs + 1) + docs
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, self.impact[at], 0).sum(axis=0)

    def search(self, terms: np.ndarray, k: int, reached: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with a score of ``reached`` or more, and their scores.

        Equal scores go to the earlier document.
        """
        docs = scores = np.zeros(0, np.int64)
        if not len(self.key) or not len(terms):
            return docs, scores
        start, end = np.array([0]), np.array([self.docs])
        bound, split = self._largest(terms, start, end)
        take = 1
        while True:
            full = len(docs) == k
            low, last = (scores[-1], docs[-1]) if full else (reached, self.docs)
            # An interval stays while it may hold a better document, or an equal one that comes earlier.
            open_ = (bound >= reached) & ((bound > low) | ((bound == low) & (start < last)))
            start, end, bound, split = start[open_], end[open_], bound[open_], split[open_]
            if not len(start):
                return docs, scores
            if len(start) > take:
                chosen = np.zeros(len(start), bool)
                chosen[np.argpartition(-bound, take - 1)[:take]] = True
            else:
                chosen = np.ones(len(start), bool)
            take = min(2 * take, _AT_ONCE)
            at = split[chosen]
            found = self._scores(terms, at)
            docs, scores = np.append(docs, at[found >= reached]), np.append(scores, found[found >= reached])
            best = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[best], scores[best]
            new_start, new_end = np.append(start[chosen], at + 1), np.append(at, end[chosen])
            some = new_start < new_end
            new_start, new_end = new_start[some], new_end[some]
            rest = ~chosen
            if len(new_start):
                new_bound, new_split = self._largest(terms, new_start, new_end)
                start, end = np.append(start[rest], new_start), np.append(end[rest], new_end)
                bound, split = np.append(bound[rest], new_bound), np.append(split[rest], new_split)
            else:
                start, end, bound, split = start[rest], end[rest], bound[rest], split[rest]


def _take_apart(vocabulary: dict[bytes, int]):
    """Batches of ``(id, text)`` as ``(id, size, terms, times)``; documents without a term are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times, ends = [], [], [], [0]
            for text in batch.column(1):
                words = terms_of(text.as_py())
                counts = Counter(words)
                known = counts.keys() & vocabulary.keys()
                terms += [vocabulary[w] for w in known]
                times += [counts[w] for w in known]
                sizes.append(len(words))
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            out = pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
                ],
                names=["id", "size", "terms", "times"],
            )
            yield out.filter(pc.greater(out.column(1), 0))

    return run


def _search_blocks(queries: list[np.ndarray], weights: np.ndarray, docs: int, total: int, k: int):
    """Batches of documents taken apart as ``(query, id, score)``: the best of each block."""

    def search(rows: list[pa.RecordBatch], reached: np.ndarray) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        table = table.take(pc.sort_indices(table, [("id", "ascending")])).combine_chunks()
        ids, terms, times = (table.column(c).combine_chunks() for c in ("id", "terms", "times"))
        if isinstance(terms, pa.ChunkedArray):
            ids, terms, times = ids.chunk(0), terms.chunk(0), times.chunk(0)
        held = np.diff(terms.offsets.to_numpy())
        doc = np.repeat(np.arange(len(held)), held)
        term, count = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        size = table.column("size").to_numpy()[doc]
        block = Block(len(held), term, doc, impacts(weights[term], count, size, docs, total))
        found = []
        for i, query in enumerate(queries):
            at, scores = block.search(query, k, int(reached[i, -1]))
            reached[i] = -np.sort(-np.append(reached[i], scores))[:k]
            found.append((np.full(len(at), i), at, scores))
        query, at, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), ids.take(pa.array(at)), pa.array(scores, pa.int64())], names=["query", "id", "score"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not queries:
            return
        # The k best scores so far of each query; documents below them needn't be found in later blocks.
        reached = np.ones((len(queries), k), np.int64)
        waiting, postings = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                waiting.append(part)
                postings += len(part.column("terms").flatten())
                if postings >= BLOCK_POSTINGS:
                    yield search(waiting, reached)
                    waiting, postings = [], 0
        if waiting:
            yield search(waiting, reached)

    return run


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
    queries_at_once: int = 2000,
) -> DataFrame:
    """``(query, rank, id, score)``: the ``k`` documents that match each query text best.

    Rare terms weigh more, repeats of a term in a document add ever less, and long
    documents need more of them. Documents that score 0 are left out; equal scores go
    to the smaller id. Query rows of one id count as one query with the terms of all,
    each once. Null and empty texts match nothing. Repeated documents each take a
    rank, and null ids come last among equals. Other columns play no part.

    The query table is read in slices of ``queries_at_once`` ids, each of which takes
    a pass over the documents; a slice's terms are all that workers hold of it.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text"))
    slices = max(1, -(-asked.select("query").distinct().count() // queries_at_once))
    kind = docs.schema[id_col].dataType.simpleString()
    out = None
    for i in range(slices):
        terms: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("query"), F.lit(slices)) == i).collect():
            terms.setdefault(row.query, set()).update(terms_of(row.text))
        vocabulary = {w: j for j, w in enumerate(sorted(set().union(*terms.values())))}
        send_library(docs)
        apart = stored(
            docs.select(id_col, text_col).mapInArrow(
                _take_apart(vocabulary), f"id {kind}, size long, terms array<int>, times array<int>"
            ),
            "terms",
        )
        count, total = apart.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, holding in apart.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = rarity(count, holding)
        names = list(terms)
        asked_terms = [np.array(sorted(vocabulary[w] for w in terms[n]), np.int64) for n in names]
        best = apart.mapInArrow(
            _search_blocks(asked_terms, weights, count, total, k), f"query int, id {kind}, score long"
        )
        numbered = spark.createDataFrame(list(enumerate(names)), f"query int, name {queries.schema[query_col].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = (
            best.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .join(numbered, "query")
            .select(F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score")
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out
