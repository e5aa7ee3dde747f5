"""How the sources of each language differ in their words.

Each task counts the terms of its documents for each source, and Spark adds the
counts up, so every text is split once and only counts are shuffled. Pairs of
sources are then compared on the terms that both use; the terms that only one of
them uses, and those that neither does, are added from a table of how many terms
have which count.

Probabilities are whole billionths with add-two smoothing, and all arithmetic is
exact. The divergence of two probabilities is ``(p - q)^2 / (p + q)``, rounded down.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.common import send_library, stored

#: Terms are letters and all characters beyond ASCII, whose UTF-8 bytes are all above 127:
#: other bytes become spaces, and only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
_HELD = 1_000_000  # terms that a task holds before it passes their counts on
_SENT = 100_000  # rows that it passes on at once


def _probability(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10^9 (count + 2) / (total + 2 terms))``, exact for any count; terms is above 0."""
    wide = "decimal(20,0)"
    scaled = (F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast(wide)).cast("decimal(38,0)")
    return F.call_function("div", scaled, (total + 2 * terms).cast(wide)) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each source's terms with their occurrences and documents; a term may come several times."""
    found, held = defaultdict(lambda: (Counter(), Counter())), 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            terms = text.translate(_TERM_BYTES).split()
            count, docs = found[lang, source]
            held -= len(docs)
            count.update(terms)
            docs.update(set(terms))
            held += len(docs)
            if held >= _HELD:
                yield from _as_rows(found)
                found.clear()
                held = 0
    yield from _as_rows(found)


def _as_rows(found: dict[tuple[bytes, bytes], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    which = np.repeat(np.arange(len(found)), [len(count) for count, _ in found.values()])
    columns = {name: pa.array([key[i] for key in found], pa.binary()).take(pa.array(which)) for i, name in enumerate(("lang", "source"))}
    columns["term"] = pa.array(chain.from_iterable(count for count, _ in found.values()), pa.binary())
    columns["count"] = pa.array(chain.from_iterable(count.values() for count, _ in found.values()), pa.int64())
    columns["docs"] = pa.array(chain.from_iterable(map(docs.get, count) for count, docs in found.values()), pa.int64())
    rows = pa.RecordBatch.from_pydict(columns)
    for start in range(0, len(rows), _SENT):
        yield rows.slice(start, _SENT)


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, source, term, count, in_lang, index, first)`` of the kept terms.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls. A language keeps the
    terms that at least ``min_docs`` of its documents have. ``in_lang`` is the term's
    count in the whole language, ``index`` a number for the language's term, and
    ``first`` is true in one row of each.
    """
    send_library(docs)
    found = docs.select(*[F.col(c).cast("binary") for c in ("lang", "source", "text")]).mapInArrow(
        _counted, "lang binary, source binary, term binary, count long, docs long"
    )
    rows = (
        found.select(*[F.col(c).cast("string") for c in ("lang", "source", "term")], "count", "docs")
        .repartition("lang", "term")  # serves the sums of each source and those of the language
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    same = Window.partitionBy("lang", "term")
    summed = rows.select(
        *("lang", "source", "term", "count", "row"),
        F.sum("count").over(same).alias("in_lang"),
        F.sum("docs").over(same).alias("docs"),
        F.min("row").over(same).alias("index"),
    )
    kept = summed.where(F.col("docs") >= min_docs)
    return stored(kept.select("lang", "source", "term", "count", "in_lang", "index", F.expr("row = index").alias("first")), "term-counts")


def source_divergence(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = 10,
    best_terms: int = 10,
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source apart within its language.

    Part ``pair`` has each other source of the language, with the divergence of the
    two sources summed over all kept terms. Part ``term`` has the ``best_terms`` terms
    that the source uses more than its language does, most divergent first. Ranks
    start at 1, equal values by item.

    Null languages, sources and texts count as empty text, and repeated rows count
    each time. A source without kept terms has the value that its smoothed
    probabilities give, or 0 if its language keeps none. Other columns play no part;
    an empty table gives an empty result.
    """
    texts = docs.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    )
    counts = term_counts(texts, min_docs)
    kept = counts.where("first").groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = stored(
        texts.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
        .withColumn("unused", F.when(F.col("terms") > 0, _probability(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)),
        "sources",
    )
    used = counts.join(sources, ["lang", "source"]).withColumn("p", _probability(F.col("count"), F.col("total"), F.col("terms")))
    pairs = _pairs(used, sources)
    return pairs.unionByName(_terms(used, sources, best_terms))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _terms(used: DataFrame, sources: DataFrame, best: int) -> DataFrame:
    overall = sources.groupBy("lang").agg(F.sum("total").alias("all"))
    rows = used.join(overall, "lang").withColumn("q", _probability(F.col("in_lang"), F.col("all"), F.col("terms"))).where("p > q")
    valued = rows.withColumn("item", F.col("term")).withColumn("value", _divergence(F.col("p"), F.col("q")))
    return _ranked(valued, "term").where(F.col("rank") <= best)


def _pairs(used: DataFrame, sources: DataFrame) -> DataFrame:
    """The divergence of each two sources: first as if they shared no term, then put right for those they share."""
    one, two = (sources.select("lang", *[F.col(c).alias(f"{c}_{i}") for c in ("source", "unused")], "terms") for i in "12")
    couples = one.join(two.drop("terms"), "lang").where("source_1 != source_2")
    neither = _divergence(F.col("unused_1"), F.col("unused_2"))
    same = used.groupBy("lang", F.col("source").alias("source_1"), "p").agg(F.count(F.lit(1)).alias("times"))
    only = _divergence(F.col("p"), F.col("unused_2")) - neither
    alone = couples.join(same, ["lang", "source_1"]).select("lang", "source_1", "source_2", (F.col("times") * only).alias("value"))

    left = used.select("index", "lang", F.col("source").alias("source_1"), F.col("p").alias("p_1"), F.col("unused").alias("unused_1"))
    right = used.select("index", F.col("source").alias("source_2"), F.col("p").alias("p_2"), F.col("unused").alias("unused_2"))
    both = left.join(right, "index").where("source_1 < source_2")
    change = (
        _divergence(F.col("p_1"), F.col("p_2"))
        - _divergence(F.col("p_1"), F.col("unused_2"))
        - _divergence(F.col("unused_1"), F.col("p_2"))
        + neither
    )
    shared = both.select("lang", "source_1", "source_2", change.alias("value"))
    start = couples.select("lang", "source_1", "source_2", (F.col("terms") * neither).alias("value"))
    # Each part once for either direction.
    halves = [start.where("source_1 < source_2"), alone, shared]
    summed = None
    for part in halves:
        low, high = F.least("source_1", "source_2"), F.greatest("source_1", "source_2")
        part = part.groupBy("lang", low.alias("low"), high.alias("high")).agg(F.sum("value").alias("value"))
        summed = part if summed is None else summed.unionByName(part)
    summed = summed.groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))
    ways = F.array(
        F.struct(F.col("low").alias("source"), F.col("high").alias("item")),
        F.struct(F.col("high").alias("source"), F.col("low").alias("item")),
    )
    return _ranked(summed.select("lang", "value", F.inline(ways)), "pair")
