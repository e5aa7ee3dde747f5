"""Best-two-fit packing of tokenized documents into fixed-length sequences.

``tokenize_documents`` turns texts into pieces of at most ``capacity`` tokens.
``place_pieces`` packs pieces: bins are filled greedily, largest piece first;
then a bin's smallest piece gives way to the two unpacked pieces that fill the
room it leaves most tightly. Only how many pieces have each length matters for
that, so the plan is made on a histogram of at most ``capacity`` rows, whatever
the size of the corpus, and equal bins are planned together. Pieces then find
their places by their number among the pieces of their length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.common import in_batches, send_library, stored

#: Words whose tokens a Python worker remembers.
REMEMBERED = 300_000


class _Unsplittable(Exception):
    """A text whose white space ties neighbouring words together."""


class WordTokenizer(dict):
    """Byte-level BPE ids of texts, as little-endian unsigned 32-bit integers.

    Reads a ``tokenizers`` JSON file with a byte-level vocabulary. A word with
    the space before it has the same ids in every text, as the split pattern
    never joins it to its neighbours, so ids are remembered per word. Texts
    with other white space next to a space are encoded in one go.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bpe = tiktoken.Encoding(
            "vocabulary",
            pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
            mergeable_ranks={
                bytes(to_byte[c] for c in token): i
                for token, i in spec["model"]["vocab"].items()
                if token not in special
            },
            special_tokens=special,
        )

    def whole(self, text: str) -> bytes:
        return np.array(self.bpe.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace() or "<|" in word:
            raise _Unsplittable
        ids = self.whole(" " + word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        first, _, rest = text.partition(" ")
        if not rest or not first or first[-1].isspace():
            return self.whole(text)
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest.split(" ")))
        except _Unsplittable:
            return self.whole(text)


#: One tokenizer for each file in a Python worker.
_loaded: dict[str, WordTokenizer] = {}


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """The token pieces of every text: ``(id, piece, start, length, ids)``.

    A document is the ids of its text followed by ``end_id``; a null text is
    empty, so it still has that one token. Only documents longer than
    ``capacity`` are cut, into full pieces after a shorter first one. ``ids``
    holds little-endian unsigned 32-bit integers.
    """
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids binary"
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_file not in _loaded:
            _loaded[tokenizer_file] = WordTokenizer(tokenizer_file)
        words = _loaded[tokenizer_file]
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for key, text in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True):
                ids = words.ids(text or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [
                    (key, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
                held += len(ids)
                if held > 32 << 20:
                    yield pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids"])
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids"])

    return in_batches(docs.select(id_col, text_col), pieces, schema)


def plan_bins(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Pack ``counts[length]`` pieces of each length; one row per run of equal places.

    Pieces number ``first`` and on of a ``length`` go to sequence ``sequence``
    and on, at ``offset``, one each, up to the next row of that length.

    Small pieces fill the last gaps, so two pieces replace a bin's smallest one
    only if they fill more of its room by at least half of the smaller piece.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes = np.arange(capacity + 1)
    used_up = np.zeros(capacity + 1, np.int64)
    places, sequence = [], 0
    while left.any():
        need: dict[int, int] = {}
        free = left.copy()
        gap = capacity
        while gap and (fitting := np.flatnonzero(free[1 : gap + 1])).size:
            size = int(fitting[-1]) + 1
            n = int(min(gap // size, free[size]))
            need[size] = need.get(size, 0) + n
            free[size] -= n
            gap -= n * size
        times = min(left[s] // n for s, n in need.items())
        smallest = min(need)
        if gap and sum(need.values()) > 1:
            room = gap + smallest
            below = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            larger = np.flatnonzero(free[:room])
            if larger.size:
                partner = below[np.minimum(larger, room - larger)]
                alone = (partner == larger) & (free[larger] < 2)
                partner = np.where(alone, below[np.maximum(partner - 1, 0)], partner)
                gain = larger + partner - smallest
                gain[(partner == 0) | (2 * gain < partner)] = 0
                best = int(gain.argmax())
                if gain[best] > 0:
                    need[smallest] -= 1
                    for size in (int(larger[best]), int(partner[best])):
                        need[size] = need.get(size, 0) + 1
                    need = {s: n for s, n in need.items() if n}
                    times = min(times, *(left[s] // n for s, n in need.items()))
        offset = 0
        for size in sorted(need, reverse=True):
            for _ in range(need[size]):
                places.append((size, used_up[size], sequence, offset))
                used_up[size] += times
                offset += size
            left[size] -= times * need[size]
        sequence += int(times)
    return pd.DataFrame(places, columns=["length", "first", "sequence", "offset"], dtype=np.int64)


def place_pieces(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Every sequence is gapless from offset 0 and holds at most ``capacity``
    tokens. All columns are kept; columns of the two new names are replaced.
    An empty table gives an empty result. A piece is numbered within its length
    and its stored part, so a length that very many pieces share stays spread
    over tasks.
    """
    kept = stored(
        pieces.drop("sequence_id", "offset")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        "pieces",
    )
    in_part = kept.groupBy("_part", length_col).agg(F.count(F.lit(1)).alias("_n"))
    totals = {r[0]: r[1] for r in in_part.groupBy(length_col).agg(F.sum("_n")).collect()}
    plan = plan_bins(totals, capacity).sort_values(["length", "first"])
    # Lengths follow each other on one axis, so that one search finds a place.
    base = np.zeros(capacity + 2, np.int64)
    for length, n in totals.items():
        base[length + 1] = n
    base = base.cumsum()
    starts = plan["first"].to_numpy() + base[plan["length"].to_numpy()]
    sequences, offsets = plan["sequence"].to_numpy(), plan["offset"].to_numpy()

    send_library(pieces)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = base[length.to_numpy()] + number.to_numpy()
        run = np.searchsorted(starts, at, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + at - starts[run], "offset": offsets[run]})

    earlier = Window.partitionBy(length_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = in_part.select("_part", length_col, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", length_col).orderBy("_row")
    numbered = kept.withColumn("_number", F.row_number().over(within) - 1).join(before, ["_part", length_col])
    return numbered.withColumn("_place", place(F.col(length_col), F.col("_number") + F.col("_before"))).select(
        *[c for c in kept.columns if c not in ("_part", "_row")], "_place.sequence_id", "_place.offset"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 1024, **columns) -> DataFrame:
    """Tokenize and pack ``docs``: one row per piece, with its ids and its place.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or default_tokenizer()
    return place_pieces(tokenize_documents(docs, path, capacity=capacity, **columns), capacity)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
