"""Text quality by a byte-level convolutional network in numpy.

Learned filters run over the bytes of a text. Each byte has an embedding, and
one more input tells if its word repeats the word before. The filters' largest
values are taken in overlapping chunks that cover the whole text; their mean
and maximum over all chunks make one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.common import in_batches, sampled_by_class

WIDTH, DEPTH, FILTERS = 5, 8, 12
#: Bytes between the starts of chunks; a chunk is twice as long.
HALF = 256
#: Bytes whose filter values are held at a time.
HELD = 1 << 18


def encode(text: str | None) -> np.ndarray:
    """The bytes of a text plus 256 where a word repeats the one before, padded to whole half chunks."""
    words = (text or "").encode("utf-8", "surrogatepass").split(b" ")
    joined = np.frombuffer(b" ".join(words), np.uint8).astype(np.int16)
    same = np.fromiter((a == b != b"" for a, b in zip(words, words[1:], strict=False)), bool, len(words) - 1)
    if same.any():
        length = np.fromiter(map(len, words), np.int64, len(words)) + 1
        joined = joined + 256 * np.repeat(np.append(False, same), length)[: len(joined)].astype(np.int16)
    size = -(-max(len(joined), 1) // HALF) * HALF
    return np.concatenate([joined, np.full(size - len(joined), 32, np.int16)])


class ByteNetwork:
    """The network's weights, with forward and training steps."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.w = {
            "bytes": rng.normal(0, 0.5, (256, DEPTH)),
            "repeat": rng.normal(0, 0.5, (1, DEPTH)),
            "filters": rng.normal(0, 0.4, (WIDTH, DEPTH, FILTERS)),
            "bias": np.zeros(FILTERS),
            "out": rng.normal(0, 0.2, 2 * FILTERS),
            "out_bias": np.zeros(1),
        }

    def tables(self) -> np.ndarray:
        """What each input value adds to each filter, at each place of the window."""
        values = np.concatenate([self.w["bytes"], self.w["bytes"] + self.w["repeat"]])
        return np.einsum("vd,wdf->wvf", values, self.w["filters"]).astype(np.float32)

    def chunks(self, codes: np.ndarray, tables: np.ndarray, where: bool = False):
        """The filters' largest values in each half chunk, and the places of these if asked for."""
        values = tables[0][codes]
        for i in range(1, WIDTH):
            values[:-i] += tables[i][codes[i:]]
        halves = values.reshape(-1, HALF, FILTERS)
        if where:
            return halves.max(1), halves.argmax(1)
        return halves.max(1)

    def pooled(self, halves: np.ndarray) -> np.ndarray:
        """Mean and maximum over overlapping chunks of the filters' values."""
        chunk = np.maximum(np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves, -self.w["bias"])
        chunk = chunk + self.w["bias"]
        return np.concatenate([chunk.mean(0), chunk.max(0)])

    def probabilities(self, texts: list[str | None], tables: np.ndarray) -> list[float]:
        out, held, size = [], [], 0

        def flush() -> None:
            if held:
                halves = self.chunks(np.concatenate(held), tables)
                ends = np.cumsum([len(c) // HALF for c in held])[:-1]
                for part in np.split(halves, ends):
                    out.append(self._sigmoid(self.pooled(part) @ self.w["out"] + self.w["out_bias"][0]))

        for text in texts:
            codes = encode(text)
            if size + len(codes) > HELD:
                flush()
                held, size = [], 0
            if len(codes) > HELD:
                parts = [self.chunks(codes[i : i + HELD], tables) for i in range(0, len(codes), HELD)]
                out.append(self._sigmoid(self.pooled(np.concatenate(parts)) @ self.w["out"] + self.w["out_bias"][0]))
                continue
            held.append(codes)
            size += len(codes)
        flush()
        return out

    @staticmethod
    def _sigmoid(x: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))

    def train(self, texts: list[str], good: np.ndarray, epochs: int = 12, rate: float = 0.01, halves: int = 8) -> None:
        """Adam steps on the log loss; of long texts ``halves`` half chunks in a row are used, others each time."""
        rng = np.random.default_rng(11)
        encoded = [encode(t) for t in texts]
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        step = 0
        for epoch in range(epochs):
            for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
                grads = {k: np.zeros_like(v) for k, v in self.w.items()}
                tables = self.tables()
                for i in batch:
                    codes = encoded[i]
                    spare = len(codes) // HALF - halves
                    if spare > 0:
                        at = int(rng.integers(spare + 1)) * HALF
                        codes = codes[at : at + halves * HALF]
                    self._add_gradient(codes, float(good[i]), tables, grads)
                step += 1
                for k, (m, v) in moments.items():
                    g = grads[k] / len(batch)
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.w[k] -= pace * m / (np.sqrt(v) + 1e-8)

    def _add_gradient(self, codes: np.ndarray, good: float, tables: np.ndarray, grads: dict[str, np.ndarray]) -> None:
        top, at = self.chunks(codes, tables, where=True)
        at = at + np.arange(len(top))[:, None] * HALF
        if len(top) > 1:
            second = top[1:] > top[:-1]
            top, at = np.where(second, top[1:], top[:-1]), np.where(second, at[1:], at[:-1])
        value = np.maximum(top + self.w["bias"], 0)
        pooled = np.concatenate([value.mean(0), value.max(0)])
        error = self._sigmoid(pooled @ self.w["out"] + self.w["out_bias"][0]) - good
        grads["out"] += error * pooled
        grads["out_bias"] += error
        back = np.tile(error * self.w["out"][:FILTERS] / len(value), (len(value), 1))
        back[value.argmax(0), np.arange(FILTERS)] += error * self.w["out"][FILTERS:]
        back = np.where(value > 0, back, 0)
        grads["bias"] += back.sum(0)
        for i in range(WIDTH):
            inside = at + i < len(codes)
            code = codes[np.minimum(at + i, len(codes) - 1)]
            vector = self.w["bytes"][code % 256] + (code >= 256)[..., None] * self.w["repeat"][0]
            part = np.where(inside, back, 0)
            grads["filters"][i] += np.einsum("cf,cfd->df", part, vector)
            down = part[..., None] * self.w["filters"][i].T[None]
            np.add.at(grads["bytes"], code % 256, down)
            grads["repeat"][0] += down[code >= 256].sum(0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_class: int = 600,
    longest: int = 20_000,
) -> ByteNetwork:
    """Train the network on about ``per_class`` labelled documents of each class.

    ``labels`` has the ids to learn from, with 1 for good text. Of a training
    text longer than ``longest`` characters, so many from its middle are used;
    scores always cover whole texts. Both bounds fix the size of the training.
    """
    chosen = sampled_by_class(labels.select(id_col, F.col(label_col).cast("int").alias("good")), id_col, "good", per_class)
    text = F.expr(f"substring(text, greatest(1, length(text) div 2 - {longest // 2}), {longest})").alias("text")
    rows = (
        docs.select(id_col, F.col(text_col).alias("text"))
        .where("text is not null")
        .join(F.broadcast(chosen), id_col)
        .select(id_col, text, "good")
        .orderBy(id_col)
        .collect()
    )
    network = ByteNetwork()
    if rows:
        network.train([r.text for r in rows], np.array([r.good for r in rows]))
    return network


def quality(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` of every document: the probability that its text is good.

    Null texts are scored as empty ones.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = network.tables()
        for batch in batches:
            scores = network.probabilities(batch.iloc[:, 1].tolist(), tables)
            yield pd.DataFrame({id_col: batch.iloc[:, 0], "score": scores})

    kind = docs.schema[id_col].dataType.simpleString()
    return in_batches(docs.select(id_col, text_col), score, f"{id_col} {kind}, score double")
