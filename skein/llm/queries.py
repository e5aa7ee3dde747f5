"""The corpus operators applied to whole tables.

Each function takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet``
and returns one row per document, piece, page or query with digests of what the
operator made. Labels are learned only from the rows that a function names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import (
    decontaminate,
    divergence,
    html_text,
    language,
    lexical,
    packing,
    pii,
    quality,
    secret_scan,
    sharding,
    simhash,
    topk,
    toxicity,
)
from skein.llm.common import fold_of
from skein.session import table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    pieces = packing.tokenize_documents(table(spark, tables_dir, "documents"), packing.default_tokenizer())
    # Pieces move with their checksums; whoever wants the sequences keeps the ids.
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards along a Hilbert curve over language, source and size."""
    docs = table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.withColumn("size", F.octet_length(text).cast("long") + 8).withColumn("text_crc32", F.crc32(text))
    return sharding.hilbert_shards(sized, ["lang", "source", "size"], 24, ["text_crc32", "doc_id"]).select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's spans of personal data, with counts and a digest of the checked ones."""
    found = pii.personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    checked = F.filter("pii", lambda s: s["checked"])
    counts = [F.size(F.filter("pii", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in pii.CHECKED]
    return found.select(
        "doc_id", *counts, F.sha2(pii.as_text(checked), 256).alias("base_sha256"), pii.as_text(F.col("pii")).alias("spans")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the documents is held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = fold_of("doc_id", 3) == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of largest inner product for each vector whose id is divisible by 50."""
    vectors = topk.quantised(table(spark, tables_dir, "embeddings"), "embedding", 256)
    return topk.nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"), 5)


def leaked_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents contain benchmark texts, up to some edits."""
    return decontaminate.benchmark_passages(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a third of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold_of("doc_id", 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    return language.languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the documents is held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = fold_of("doc_id", 5) == 0
    network = quality.fit_quality(docs, labels.where(~held_out))
    return quality.quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages")
    carried = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return html_text.extract_text(carried, "page").select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's spans of secrets, with counts and a digest of the checked ones."""
    found = secret_scan.secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    checked = F.filter("secrets", lambda s: s["checked"])
    counts = [
        F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in secret_scan.CHECKED
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(pii.as_text(checked), 256).alias("base_sha256"),
        pii.as_text(F.col("secrets")).alias("spans"),
    )


def source_word_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and in which most."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best by their words."""
    return lexical.ranked_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
