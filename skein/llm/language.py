"""Language identification by compression.

Each language has a raw-content zstandard dictionary made of its labelled
texts. A text is encoded with every dictionary; the one that gives the fewest
bytes names the language. Texts are encoded in short pieces, so that a long
text doesn't become its own dictionary. A narrow margin between the best two
languages marks the answer as not reliable.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.common import in_batches, sampled_by_class

#: Bytes that are encoded at a time.
PIECE = 2048
UNKNOWN = "und"


class LanguageModel:
    """Compressors with a dictionary for each language."""

    def __init__(self, dictionaries: dict[str, bytes], margin: float = 0.02):
        self.dictionaries, self.margin = dict(sorted(dictionaries.items())), margin
        self._compressors: list = []

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": []}

    def sizes(self, text: str) -> list[int]:
        """Encoded bytes of ``text`` with each dictionary."""
        if not self._compressors:
            import zstandard

            # Short matches count: word stems and endings tell languages apart.
            params = zstandard.ZstdCompressionParameters.from_level(
                3,
                min_match=3,
                strategy=zstandard.STRATEGY_LAZY2,
                search_log=5,
                write_content_size=0,
                write_checksum=0,
                write_dict_id=0,
            )
            for content in self.dictionaries.values():
                kept = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                kept.precompute_compress(compression_params=params)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=kept, compression_params=params).compress)
        raw = text.lower().encode("utf-8", "surrogatepass")
        pieces = [raw[i : i + PIECE] for i in range(0, len(raw), PIECE)]
        return [sum(len(compress(p)) for p in pieces) for compress in self._compressors]

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether the margin is wide enough."""
        if not self.dictionaries or not text or not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0, False
        sizes = self.sizes(text)
        best = min(range(len(sizes)), key=sizes.__getitem__)
        second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
        gap = 1 - sizes[best] / second
        return list(self.dictionaries)[best], min(1.0, 0.5 + gap), gap >= self.margin


def fit_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 200,
    dictionary_bytes: int = 110_000,
    margin: float = 0.02,
) -> LanguageModel:
    """Make a dictionary of each language from about ``per_language`` of its documents.

    Rows without a language or text are left out. Each document gives an equal
    share of at most ``dictionary_bytes`` bytes, cut from its middle.
    """
    share = dictionary_bytes // per_language
    known = docs.where(F.col(text_col).isNotNull()).select(
        id_col, F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    rows = (
        sampled_by_class(known, id_col, "lang", per_language)
        .select("lang", F.expr(f"substring(text, greatest(1, length(text) div 2 - {share // 2}), {share})").alias("text"))
        .distinct()
        .orderBy("lang", "text")
        .collect()
    )
    parts: dict[str, list[str]] = {}
    for lang, text in rows:
        parts.setdefault(lang, []).append(text.lower())
    cut = {k: "\n".join(v).encode("utf-8", "surrogatepass")[-dictionary_bytes:] for k, v in parts.items()}
    return LanguageModel(cut, margin)


def languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, reliable)`` of every document.

    Null texts and texts without a letter are ``und`` with score 0. Where the
    two best languages are within the model's margin, ``reliable`` is false.
    """

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(
                [model.identify(t) for t in batch.iloc[:, 1]], columns=["lang_pred", "score", "reliable"]
            )
            found.insert(0, id_col, batch.iloc[:, 0].to_numpy())
            yield found

    kind = docs.schema[id_col].dataType.simpleString()
    return in_batches(
        docs.select(id_col, text_col),
        identify,
        f"{id_col} {kind}, lang_pred string, score double, reliable boolean",
    )
