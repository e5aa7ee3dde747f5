"""Finds benchmark passages in documents, allowing for edits.

By the q-gram lemma, a passage of ``L`` characters and a text region within
``k`` edits share at least ``L + 1 - q * (k + 1)`` character q-grams, and these
lie on neighbouring diagonals. Shared q-grams are counted in overlapping bands
of diagonals; bands that reach the bound are verified by an alignment that
stays within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.common import in_batches, send_library

#: Characters that are searched at a time; longer texts are searched in overlapping parts.
PART = 1 << 20
#: Ends each text where several are searched as one; no character has this code.
_BREAK = np.uint32(0xFFFFFFFF)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _codes(text: str) -> np.ndarray:
    """Code points in lower case, each white space a space; as many as ``text`` has."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[((codes >= 9) & (codes <= 13)) | (codes == 0xA0)] = 32
    return codes


def _joined(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes with each run of spaces made one, and the place each had before."""
    space = codes == 32
    places = np.flatnonzero(~(space & np.append(False, space[:-1])))
    return codes[places], places


def _qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of each run of ``q`` codes, made from runs of 1, 2, 4 and so on."""
    n = len(codes) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done = np.zeros(n, np.uint64), 0
    run, size = codes.astype(np.uint64), 1
    while True:
        if q & size:
            out *= np.uint64(pow(int(_MIX), size, 1 << 64))
            out += run[done : done + n]
            done += size
        if 2 * size > q:
            return out ^ out >> np.uint64(31)
        run = run[:-size] * np.uint64(pow(int(_MIX), size, 1 << 64)) + run[size:]
        size *= 2


class PassageFinder:
    """An index of the q-grams of some passages."""

    def __init__(self, items: list[tuple], q: int, edit_rate: float):
        self.q = q
        codes = [(key, _joined(_codes(text.strip()))[0]) for key, text in items if text]
        codes = [(key, c) for key, c in codes if len(c) >= q]
        self.keys, self.texts = [k for k, _ in codes], [c for _, c in codes]
        size = np.array([len(c) for c in self.texts], np.int64)
        # As many edits as the rate gives, but so few that the bound stays at one q-gram or more.
        self.budget = np.maximum(np.minimum((size * edit_rate).astype(np.int64), size // q - 1), 0)
        self.bound = size + 1 - q * (self.budget + 1)
        self.size = size
        grams = [_qgrams(c, q) for c in self.texts]
        all_grams = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(all_grams, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.grams, self.first, self.times = np.unique(all_grams[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << 20, bool)
        self.known[self.grams >> np.uint64(44)] = True
        self.reach = int((size + self.budget).max()) if len(size) else 0

    def find(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of each region of ``codes`` within a passage's budget.

        ``codes`` may hold several texts with a break after each; no region crosses one.
        """
        grams = _qgrams(codes, self.q)
        spots = np.flatnonzero(self.known[grams >> np.uint64(44)])
        if not len(spots) or not len(self.grams):
            return []
        place = np.minimum(np.searchsorted(self.grams, grams[spots]), len(self.grams) - 1)
        same = self.grams[place] == grams[spots]
        spots, place = spots[same], place[same]
        # A region needs this many hits in its reach; elsewhere no band can fill.
        filled = np.concatenate([[0], np.cumsum(np.bincount(spots, minlength=len(codes)))])
        ahead = filled[np.minimum(np.arange(len(codes)) + self.reach, len(codes))] - filled[:-1]
        dense = np.flatnonzero(ahead >= self.bound.min())
        if not len(dense):
            return []
        edge = np.zeros(len(codes) + 1, np.int64)
        np.add.at(edge, dense, 1)
        np.add.at(edge, np.minimum(dense + self.reach, len(codes)), -1)
        inside = np.cumsum(edge)[spots] > 0
        spots, place = spots[inside], place[inside]
        times = self.times[place]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        posting = np.repeat(self.first[place], times) + nth
        item, diagonal = self.item[posting], np.repeat(spots, times) - self.at[posting]
        breaks = np.append(np.flatnonzero(codes == _BREAK), len(codes))
        text = np.repeat(np.searchsorted(breaks, spots), times)
        width = 2 * self.budget[item] + 1
        found = []
        for shift in (0, 1):
            band = (diagonal + self.reach + shift * width) // (2 * width)
            key, nth = np.unique(item * (1 << 40) + band, return_inverse=True)
            in_text, count = np.unique(nth * len(breaks) + text, return_counts=True)
            key, last = key[in_text // len(breaks)], in_text % len(breaks)
            full = count >= self.bound[key >> 40]
            key, last = key[full], last[full]
            first = np.where(last > 0, breaks[last - 1] + 1, 0)
            found.append(np.stack([key >> 40, key % (1 << 40), np.full(len(key), shift), first, breaks[last]], axis=1))
        bands = np.concatenate(found)
        return self._verified(codes, bands) if len(bands) else []

    def _verified(self, codes: np.ndarray, bands: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Align each band's passage to the text, all bands at once, one character a step.

        A cell holds the edits so far, then where the region starts; the smaller
        of two cells is the better alignment. Cells outside the band's text are closed.
        """
        out: dict[tuple[int, int], tuple[int, int]] = {}
        for part in np.array_split(bands, -(-len(bands) // 256)):
            item, band, shift, first, last = part.T
            width = 2 * self.budget[item] + 1
            low = band * 2 * width - shift * width - self.reach
            columns = np.arange(int((2 * width).max()))
            edit = np.int64(1) << 40
            beyond = columns[None, :] >= (2 * width)[:, None]
            at = low[:, None] + columns
            outside = beyond | (at < first[:, None]) | (at > last[:, None])
            cells = np.where(outside, edit * (1 << 20), at)
            longest = int(self.size[item].max())
            passage = np.zeros((len(part), longest), np.uint32)
            for i, x in enumerate(item):
                passage[i, : self.size[x]] = self.texts[x]
            for step in range(longest):
                kept = cells + edit * (codes[np.clip(at, 0, len(codes) - 1)] != passage[:, step : step + 1])
                skipped = np.concatenate([cells[:, 1:], np.full((len(part), 1), edit * (1 << 20))], axis=1) + edit
                cells = np.minimum(kept, skipped)
                at += 1
                outside = beyond | (at < first[:, None]) | (at > last[:, None])
                cells = np.where(outside, edit * (1 << 20), cells)
                cells = np.minimum.accumulate(cells - edit * columns, axis=1) + edit * columns
                cells = np.where(outside, edit * (1 << 20), cells)
                for i in np.flatnonzero(self.size[item] == step + 1):
                    j = int(cells[i].argmin())
                    edits, start = int(cells[i, j] >> 40), int(cells[i, j] % edit)
                    end = int(at[i, j])
                    if edits <= self.budget[item[i]] and (int(item[i]), start) not in out:
                        out[int(item[i]), start] = (end, edits)
        return [(i, start, end, edits) for (i, start), (end, edits) in sorted(out.items())]


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    q: int = 8,
    edit_rate: float = 0.1,
    slice_chars: int = 4_000_000,
) -> DataFrame:
    """``(id, item, start, end, edits)``: where documents contain benchmark texts.

    A region counts if it is within ``edit_rate`` edits a character of the whole
    benchmark text, letter case and the kind and amount of white space aside.
    ``start`` and ``end`` are code points of the text as it is. Null texts and
    benchmark texts of under ``q`` characters take no part. The benchmark is held in memory in slices of about
    ``slice_chars`` characters; a larger one takes a pass over the documents for
    each slice.
    """
    item_kind = benchmark.schema[item_col].dataType.simpleString()
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, {item_col} {item_kind}, start long, end long, edits int"
    out = None
    for held in _slices(benchmark, item_col, slice_chars):
        texts = docs.select(id_col, text_col).where(F.col(text_col).isNotNull())
        found = in_batches(texts, _search(held, [id_col, item_col, "start", "end", "edits"], q, edit_rate), schema)
        out = found if out is None else out.unionByName(found)
    return out


def _slices(benchmark: DataFrame, item_col: str, slice_chars: int) -> Iterator[list[tuple]]:
    """The benchmark's different ``(item, text)``, in one or more slices of about ``slice_chars`` characters."""
    items = benchmark.select(F.col(item_col).alias("item"), benchmark["text"].alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, -(-total // slice_chars))
    for i in range(slices):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(slices)) == i).distinct().collect()]


def _search(items: list[tuple], names: list[str], q: int, edit_rate: float):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = PassageFinder(items, q, edit_rate)
        for batch in batches:
            rows: list[tuple] = []
            waiting: list[tuple] = []  # (id, offset in the codes searched together, places in the text, codes)
            size = 0

            def flush() -> None:
                nonlocal size
                if waiting:
                    starts = np.array([w[1] for w in waiting])
                    for item, start, end, edits in finder.find(np.concatenate([w[3] for w in waiting])):
                        key, at, places, _ = waiting[int(np.searchsorted(starts, start, "right")) - 1]
                        rows.append((key, finder.keys[item], places[start - at], places[end - at - 1] + 1, edits))
                waiting.clear()
                size = 0

            for key, text in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True):
                codes, places = _joined(_codes(text))
                for offset in range(0, max(len(codes), 1), PART):
                    here = slice(offset, offset + PART + finder.reach)
                    part = np.append(codes[here], _BREAK)
                    waiting.append((key, size, places[here], part))
                    size += len(part)
                    if size >= PART:
                        flush()
            flush()
            yield pd.DataFrame(rows, columns=names).drop_duplicates()

    return search


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    q: int = 8,
    edit_rate: float = 0.1,
    slice_chars: int = 4_000_000,
) -> DataFrame:
    """The documents without any benchmark text, with all their columns; options as in ``benchmark_passages``.

    Each row is judged by its own text, so ids may be missing, shared or repeated.
    Rows without a text are kept.
    """
    send_library(docs)
    for held in _slices(benchmark, item_col, slice_chars):
        docs = docs.where(F.pandas_udf(_without_passage(held, q, edit_rate), "boolean")(F.col(text_col)))
    return docs


def _without_passage(items: list[tuple], q: int, edit_rate: float):
    """Whether each text has none of the passages."""
    search = _search(items, ["at", "item", "start", "end", "edits"], q, edit_rate)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes: list[int] = []

        def rows() -> Iterator[pd.DataFrame]:
            for texts in batches:
                sizes.append(len(texts))
                yield pd.DataFrame({"at": range(len(texts)), "text": texts.to_numpy()}).dropna()

        for found in search(rows()):
            clean = np.ones(sizes.pop(), bool)
            clean[found["at"].to_numpy(np.int64)] = False
            yield pd.Series(clean)

    return judge
