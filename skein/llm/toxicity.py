"""Toxicity by class-conditional Kneser-Ney models of characters.

Two models, of toxic and of ordinary labelled documents, give each word a
likelihood from its characters. Longer n-grams have counts of each class, from
all labelled documents. Below them both models share continuation counts, the
number of different characters an n-gram follows in any document, so that rare
and unseen words get sound likelihoods in both.
The two log-likelihoods are compared for each run of some words, wherever it
starts, and for the whole text, normalised by length, and a logistic fit on other
labelled documents turns the differences into a probability.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.common import in_batches, sampled_by_class, send_library

#: Characters of the longest n-gram, and of the longest whose counts are shared.
LONGEST, SHARED = 5, 2
DISCOUNT = 0.75
#: Words in a run.
RUN = 6
#: Words whose scores a Python worker remembers.
REMEMBERED = 400_000
#: Different words that are counted before their n-grams are handed on.
COUNTED = 100_000
#: Classes of documents in counts: ordinary, toxic, the same two kept for calibration, and unlabelled.
ORDINARY, TOXIC, HELD, UNLABELLED = 0, 1, 2, 4
_MIX = 0x9E3779B97F4A7C15


def _ngrams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each character, by length, and each character's word.

    A word has one mark before it and one after it. N-grams that would start
    before a word's first mark are 0; so is the first mark itself.
    """
    codes = np.frombuffer("".join(f"\n{w}\r" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.uint64)
    first = codes == 10
    begin = np.maximum.accumulate(np.where(first, np.arange(len(codes)), 0))
    depth = np.arange(len(codes)) - begin
    out, gram = [], np.zeros(len(codes), np.uint64)
    for n in range(LONGEST):
        gram[n:] += (codes[: len(codes) - n] + np.uint64(1)) * np.uint64(pow(_MIX, n, 1 << 64))
        mixed = (gram ^ gram >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        out.append(np.where(depth >= n, (mixed << np.uint64(3)) + np.uint64(n + 1), np.uint64(0)))
    return out, np.cumsum(first) - 1


def count_ngrams(words: dict[str, int], kind: int) -> Iterator[pd.DataFrame]:
    """Rows ``(gram, context, suffix, n, kind, count)`` of the n-grams of some words and their counts, by length.

    Unlabelled documents only give the n-grams that continuation counts need.
    """
    grams, word = _ngrams(list(words))
    times = np.fromiter(words.values(), np.int64, len(words))[word]
    for n in range(SHARED + 1 if kind == UNLABELLED else LONGEST):
        here = np.flatnonzero(grams[n][1:]) + 1
        # An n-gram settles its context and its suffix.
        gram, first, nth = np.unique(grams[n][here], return_index=True, return_inverse=True)
        at = here[first]
        context = grams[n - 1][at - 1] if n else np.ones(len(at), np.uint64)
        suffix = grams[n - 1][at] if n else np.zeros(len(at), np.uint64)
        count = np.bincount(nth, times[here], len(gram)).astype(np.int64)
        frame = pd.DataFrame({"gram": gram.view(np.int64), "context": context.view(np.int64), "suffix": suffix.view(np.int64)})
        yield frame.assign(n=n + 1, kind=kind, count=count)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-grams of batches of ``(text, kind)``, each word taken apart once for many documents."""
    words: dict[int, Counter] = {}
    for batch in batches:
        for text, kind in zip(batch["text"], batch["kind"].tolist(), strict=True):
            words.setdefault(kind, Counter()).update(text.lower().split())
            if len(words[kind]) > COUNTED:
                yield from count_ngrams(words.pop(kind), kind)
    for kind, counted in words.items():
        if counted:
            yield from count_ngrams(counted, kind)


def _with_kinds(texts: DataFrame, kinds: DataFrame, id_col: str) -> DataFrame:
    """``(text, kind)`` of every text, where ``kinds(id, kind)`` has some of the ids.

    A bitmap of fixed size tells most texts that have no kind; these aren't moved to
    be joined. The more ids have a kind, the fewer it spares.
    """
    words, bit = 1 << 17, F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(64)).cast("int"))
    place = F.pmod(F.xxhash64(id_col), F.lit(words))
    bitmap = F.broadcast(kinds.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits")))
    marked = texts.withColumn("place", place).join(bitmap, "place", "left")
    possible = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    joined = marked.where(possible).join(kinds, id_col, "left").select("text", F.coalesce("kind", F.lit(UNLABELLED)).alias("kind"))
    return joined.unionByName(marked.where(~possible).select("text", F.lit(UNLABELLED).alias("kind")))


class ToxicityModel:
    """Both classes' n-gram tables, and the weights that make a probability.

    ``counts`` has a row ``(gram, context, suffix, n, 0, 1)`` for each n-gram,
    the last two its counts in ordinary and in toxic documents. Both are 0 for
    n-grams that only unlabelled documents have.
    """

    def __init__(self, counts: pd.DataFrame):
        self.weights = np.array([-3.0, 1.0, 0.0, 0.0])
        self.name = uuid.uuid4().hex
        self.scores: dict[str, float] = {}
        if counts.empty:
            self.keys, self.table = np.array([np.iinfo(np.int64).min]), np.array([[0, 0, 1, 1]], np.float32)
            return
        counts = counts.rename(columns={"0": 0, "1": 1})
        parts = []
        for n, rows in counts.groupby("n"):
            rows = rows.copy()
            if n <= SHARED:
                # How many different characters come before the n-gram, in either class.
                longer = counts[counts["n"] == n + 1].groupby("suffix").size()
                rows[0] = rows[1] = np.maximum(rows["gram"].map(longer).fillna(1), 1)
            for label in (0, 1):
                seen = rows.groupby("context")[label].transform("sum")
                kinds = (rows[label] > 0).groupby(rows["context"]).transform("sum")
                known = seen > 0
                rows[f"own{label}"] = np.where(known, np.maximum(rows[label] - DISCOUNT, 0) / np.maximum(seen, 1), 0)
                rows[f"left{label}"] = np.where(known, DISCOUNT * kinds / np.maximum(seen, 1), 1)
            parts.append(rows)
        rows = pd.concat(parts)
        contexts = rows.drop_duplicates("context").set_index("context")[["left0", "left1"]]
        keys = np.union1d(rows["gram"].to_numpy(), contexts.index.to_numpy())
        own = rows.drop_duplicates("gram").set_index("gram")[["own0", "own1"]].reindex(keys).fillna(0)
        left = contexts.reindex(keys).fillna(1)
        self.keys = np.concatenate([[np.iinfo(np.int64).min], keys])
        self.table = np.vstack([[0, 0, 1, 1], np.hstack([own.to_numpy(), left.to_numpy()])]).astype(np.float32)

    def differences(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word as toxic less that as ordinary."""
        grams, word = _ngrams(words)
        p = left = np.ones((2, len(word)), np.float32)
        for n in range(LONGEST):
            key = grams[n].view(np.int64)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            at[(self.keys[at] != key) | (key == 0)] = 0
            found = self.table[at].T
            if n == 0:
                p = found[:2] + 1e-5
            else:
                valid = key != 0
                before = np.concatenate([np.ones((2, 1), np.float32), left[:, :-1]], axis=1)
                p = np.where(valid, found[:2] + before * p, p)
            left = found[2:]
        gain = np.log(p[1]) - np.log(p[0])
        gain[grams[0] == grams[0][0]] = 0  # the first mark is given
        return np.bincount(word, gain, len(words))

    def word_scores(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.scores]
        if len(self.scores) + len(new) > REMEMBERED:
            self.scores.clear()
            new = list(dict.fromkeys(words))
        for i in range(0, len(new), 50_000):
            part = new[i : i + 50_000]
            self.scores.update(zip(part, self.differences(part).tolist(), strict=True))
        return np.fromiter(map(self.scores.__getitem__, words), np.float64, len(words))

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """1, the difference of the most toxic run of words, that of the whole text, and its log length."""
        return self._features((text or "").lower().split())

    def _features(self, words: list[str]) -> tuple[float, float, float, float]:
        if not words:
            return 1.0, 0.0, 0.0, 0.0
        best = total = 0.0
        before = np.zeros(0)  # the last scores of the part before, for runs that start there
        for i in range(0, len(words), 200_000):
            scores = self.word_scores(words[i : i + 200_000])
            total += float(scores.sum())
            scores = np.concatenate([before, scores])
            sums = np.concatenate([[0.0], np.cumsum(scores)])
            runs = sums[RUN:] - sums[:-RUN] if len(scores) >= RUN else sums[-1:]
            best, before = max(best, float(runs.max()) / RUN), scores[1 - RUN :]
        return 1.0, best, total / len(words), float(np.log(len(words)))

    def calibrate(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the weights by Newton steps on documents that the counts don't have."""
        if len(set(toxic.tolist())) < 2:
            return
        w = np.zeros(features.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
            hessian = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(len(w))
            w += np.linalg.solve(hessian, features.T @ (toxic - p) - 1e-2 * w)
        self.weights = w

    def _probability(self, words: list[str]) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, self._features(words)), -30, 30))))

    def probabilities(self, texts: list[str | None]) -> list[float]:
        """The probability of each text; new words of neighbouring texts are scored together."""
        out: list[float] = []
        waiting: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            waiting.append((text or "").lower().split())
            size += len(waiting[-1])
            if size > 200_000 or i == len(texts) - 1:
                self.word_scores([w for w in set().union(*waiting) if w not in self.scores])
                out += map(self._probability, waiting)
                waiting, size = [], 0
        return out


#: The model a Python worker used last, with the word scores it remembers.
_held: dict[str, ToxicityModel] = {}


def _hold(model: ToxicityModel) -> ToxicityModel:
    if model.name not in _held:
        _held.clear()
        _held[model.name] = model
    return _held[model.name]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_class: int = 1500,
) -> ToxicityModel:
    """Fit the models on all labelled documents.

    ``labels`` has the ids to learn from, with 1 for toxic and 0 for ordinary;
    documents without a label add to the shared continuation counts. The
    probability is fitted on a third of about ``per_class`` labelled documents of
    each class, scored by a model that doesn't count them. Without documents of
    both classes every score stays below one half.
    """
    known = labels.select(id_col, F.col(label_col).cast("int").alias("toxic")).where("toxic is not null")
    part = F.crc32(F.col(id_col).cast("string").cast("binary")).bitwiseAND(F.lit(0xFFFF)) % 3
    # A bounded number of ids.
    held = F.broadcast(sampled_by_class(known, id_col, "toxic", per_class).where(part == 0).distinct())
    kinds = known.join(held.select(id_col, F.lit(HELD).alias("held")).distinct(), id_col, "left").select(
        id_col, (F.col("toxic") + F.coalesce("held", F.lit(0))).alias("kind")
    )
    texts = docs.select(id_col, F.col(text_col).alias("text")).where("text is not null")
    labelled = _with_kinds(texts, kinds, id_col)
    counts = (
        in_batches(labelled, _count, "gram long, context long, suffix long, n int, kind int, count long")
        .groupBy("gram", "context", "suffix", "n")
        .agg(*[F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)).alias(str(k)) for k in range(UNLABELLED)])
        .toArrow()
        .to_pandas()
    )
    names = ["gram", "context", "suffix", "n", str(ORDINARY), str(TOXIC)]
    model = ToxicityModel(counts[names])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"f": [list(model.features(t)) for t in batch["text"]], "toxic": batch["toxic"]})

    rows = in_batches(texts.join(held, id_col).select("text", "toxic"), measure, "f array<double>, toxic int").collect()
    for label in (ORDINARY, TOXIC):
        counts[str(label)] += counts[str(label + HELD)]
    whole = ToxicityModel(counts[names])
    if rows:
        whole.calibrate(np.array([r.f for r in rows]), np.array([r.toxic for r in rows]))
    return whole


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every document: the probability that it is toxic.

    Null, empty and blank texts get the same low score.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = _hold(model)
        own.weights = model.weights
        for batch in batches:
            yield pd.DataFrame({id_col: batch.iloc[:, 0], "score": own.probabilities(batch.iloc[:, 1].tolist())})

    kind = docs.schema[id_col].dataType.simpleString()
    return in_batches(docs.select(id_col, text_col), score, f"{id_col} {kind}, score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text"
) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""

    def keep(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _hold(model)
        own.weights = model.weights
        for texts in batches:
            yield pd.Series([p < threshold for p in own.probabilities(texts.tolist())], dtype=bool)

    send_library(docs)
    return docs.where(F.pandas_udf(keep, "boolean")(F.col(text_col)))
