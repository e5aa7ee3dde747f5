"""Near-duplicates by SimHash fingerprints and the general pigeonhole principle.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most
``max_bits``. The bits are dealt to ``max_bits + 1`` partitions, correlated bits
together. Each partition gets a threshold of its own, and the thresholds sum to
``max_bits - partitions + 1``: then every linked pair is within the threshold in
at least one partition, and a partition with threshold -1 needs no search. A
dynamic program picks the thresholds with the fewest expected candidates. Inside
a bucket the same principle is applied once more to the other bits, which keeps
buckets small where many documents are near each other; every candidate is
verified.

All of this runs on distinct fingerprints, so copies cost one row in total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.common import in_batches, stored
from skein.operators.graph import connected_components

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of
    fewer words than a shingle has is one shingle; one without words gives 0.
    A bit is set where more than half of the shingles' XXH64 have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest, total = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, n, 100_000):
        last = min(i + 100_000, n)
        spans = zip(starts[i:last].tolist(), ends[len(words) - n + i : len(words) - n + last].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every document; null texts count as empty."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.iloc[:, 1]]
            yield pd.DataFrame({id_col: batch.iloc[:, 0], "fingerprint": np.array(found, np.int64)})

    kind = docs.schema[id_col].dataType.simpleString()
    return in_batches(docs.select(id_col, text_col), of, f"{id_col} {kind}, fingerprint long")


def _mask(bits: list[int]) -> int:
    """The signed 64-bit integer with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def correlated_groups(together: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Deal bits to groups of near-equal size, correlated bits together.

    ``together[i, j]`` counts the fingerprints of ``n`` that have both bits.
    """
    share = together / max(n, 1)
    p = share.diagonal()
    spread = np.sqrt(np.maximum(np.outer(p * (1 - p), p * (1 - p)), 1e-12))
    link = np.abs(share - np.outer(p, p)) / spread
    np.fill_diagonal(link, 0)
    rest, out = list(range(len(p))), []
    for g in range(groups):
        size = len(rest) // (groups - g)
        group = [max(rest, key=lambda b: link[b, rest].max())]
        rest.remove(group[0])
        while len(group) < size:
            group.append(max(rest, key=lambda b: link[b, group].mean()))
            rest.remove(group[-1])
        out.append(sorted(group))
    return out


def allot_thresholds(costs: list[list[float]], max_bits: int) -> list[int]:
    """Thresholds of least total cost that sum to ``max_bits - partitions + 1``.

    ``costs[i][t + 1]`` is the expected number of candidates of partition ``i``
    at threshold ``t``, from -1 on.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for extra, more in enumerate(cost):
                option = (total + more, [*chosen, extra - 1])
                if spent + extra <= max_bits + 1 and option < step.get(spent + extra, (np.inf, [])):
                    step[spent + extra] = option
        best = step
    return best[max_bits + 1][1]


def _bits_together(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints have each pair of bits, and how many there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total, n = total + bits.T @ bits, n + len(bits)
        if n:
            yield pd.DataFrame({"bit": range(BITS), "n": n, "counts": list(total)})

    found = (
        in_batches(prints.select("fingerprint"), count, "bit int, n long, counts array<double>")
        .select("bit", "n", F.posexplode("counts").alias("other", "c"))
        .groupBy("bit", "other")
        .agg(F.sum("c"), F.sum("n"))
        .collect()
    )
    out = np.zeros((BITS, BITS))
    for bit, other, c, _ in found:
        out[bit, other] = c
    return out, (found[0][3] if found else 0)


def _expected_candidates(prints: DataFrame, groups: list[list[int]], share: np.ndarray, max_bits: int) -> list[list[float]]:
    """Expected pairs within each threshold of each partition.

    Pairs that agree in a whole partition are counted; how many more come in
    with each bit of distance follows from how often two fingerprints agree in
    single bits.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), _and(g).alias("v")) for i, g in enumerate(groups)]))
    buckets = prints.select(keys.alias("k")).groupBy("k").count()
    equal = dict(buckets.groupBy("k.i").agg(F.sum(F.col("count") * (F.col("count") - 1.0) / 2)).collect())
    costs = []
    for i, group in enumerate(groups):
        near = np.zeros(len(group) + 1)
        near[0] = 1.0
        for b in group:
            agree = share[b] ** 2 + (1 - share[b]) ** 2
            near = near * agree + np.concatenate([[0], near[:-1]]) * (1 - agree)
        growth = near[: max_bits + 1].cumsum() / max(near[0], 1e-300)
        costs.append([0.0, *(max(equal.get(i, 0.0), 1.0) * growth)])
    return costs


def _and(bits: list[int], column: str = "fingerprint") -> Column:
    return F.col(column).bitwiseAND(F.lit(_mask(bits)).cast("long"))


def _flips(bits: list[int], within: int) -> list[int]:
    """Masks that change at most ``within`` of ``bits``."""
    masks = {0}
    for _ in range(within):
        masks |= {m ^ (1 << b) for m in masks for b in bits}
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in sorted(masks)]


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints that differ in at most ``max_bits`` bits."""
    together, n = _bits_together(prints)
    groups = correlated_groups(together, n, max_bits + 1)
    costs = _expected_candidates(prints, groups, together.diagonal() / max(n, 1), max_bits)
    index, probe = [], []
    for i, (group, within) in enumerate(zip(groups, allot_thresholds(costs, max_bits), strict=True)):
        if within < 0:
            continue
        others = [b for b in range(BITS) if b not in group]
        for j in range(max_bits + 1):
            exact = _mask(group + others[j :: max_bits + 1])
            place = F.lit(i * (max_bits + 1) + j).alias("place")
            key = F.col("fingerprint").bitwiseAND(F.lit(exact).cast("long"))
            index.append(F.struct(place, key.alias("key")))
            probe += [F.struct(place, key.bitwiseXOR(F.lit(m).cast("long")).alias("key")) for m in _flips(group, within)]
    stored_side = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*index)))
    asking = prints.select(F.col("fingerprint").alias("a"), F.inline(F.array(*probe)))
    return (
        asking.join(stored_side, ["place", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
        .distinct()
    )


def _groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``(id, fingerprint, first)`` of every document; ``first`` names its group and is never null.

    It is ``(unnamed, id, fingerprint)`` of the group's smallest id, or of its
    smallest fingerprint if no document of the group has an id.
    """
    found = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    least = found.groupBy("fingerprint").agg(F.min(id_col).alias("id"))
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "fingerprint")
    prints = stored(least.select("fingerprint", first.alias("first")), "distinct-fingerprints")
    names = prints.select(F.col("fingerprint").alias("a"), F.col("first"))
    links = (
        linked_fingerprints(prints, max_bits)
        .join(names.withColumnRenamed("first", "x"), "a")
        .join(names.select(F.col("a").alias("b"), F.col("first").alias("y")), "b")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    )
    components = connected_components(links).withColumnRenamed("node", "first")
    named = prints.join(components, "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("first")
    )
    return found.join(named, "fingerprint").select(id_col, "fingerprint", "first")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links reach, a document's own
    if it has none. Null and empty texts have fingerprint 0 and are linked like
    any other. Rows that repeat an id are all returned; other columns are not.
    Documents without an id are linked too; a group of only such has a null
    ``component_id``.
    """
    groups = _groups(docs, id_col, text_col, shingle_words, max_bits)
    return groups.select(id_col, "fingerprint", F.col("first.id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns: that with the smallest id.

    Of a group in which no document has an id, one document is kept. Each row is
    judged by its own text: of rows with one id, those in other groups don't
    matter, and of repeated rows one is kept.
    """
    groups = _groups(docs, id_col, text_col, shingle_words, max_bits)
    is_first = F.col(id_col).eqNullSafe(F.col("first.id")) & (F.col("fingerprint") == F.col("first.fingerprint"))
    by_id = groups.groupBy(id_col).agg(F.count(F.lit(1)).alias("rows"), F.max(is_first).alias("kept")).where("kept")
    one_row = (F.col("rows") == 1) & F.col(id_col).isNotNull()
    kept = docs.join(by_id.where(one_row).select(id_col), id_col, "left_semi").select(docs.columns)
    shared = stored(by_id.where(~one_row).select(F.col(id_col).alias("_id")), "shared-ids")
    if shared.isEmpty():
        return kept

    # An id doesn't tell these rows apart, so their fingerprints are made once more.
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    unsure = docs.join(shared, docs[id_col].eqNullSafe(shared["_id"]), "left_semi").select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[id_col].alias("_id"),
        F.pandas_udf(of, "long")(docs[text_col]).alias("_print"),
    )
    firsts = groups.where(is_first).select(F.col(id_col).alias("_first"), "fingerprint").distinct()
    chosen = unsure.join(
        firsts, F.col("_id").eqNullSafe(F.col("_first")) & (F.col("_print") == F.col("fingerprint")), "left_semi"
    )
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    return kept.unionByName(chosen.groupBy("_id", "_print").agg(F.min_by("row", text).alias("row")).select("row.*"))
