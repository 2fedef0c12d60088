"""Named jobs over the document and embedding tables: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import (decontamination, divergence, embeddings, language, licenses, line_spread, packing,
                            pieces, quality, secrets, simhash, toxicity)
from roomledger.llm.common import hash_slot
from roomledger.sources.tables import table_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    return toxicity.toxicity_scores(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    ).select("doc_id", "held_out", "score", "predicted")


def document_simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, source_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def document_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that many sites repeat, and how many went."""
    return line_spread.remove_boilerplate(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed_lines", "text")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate credential in the documents with the forest's verdict."""
    return secrets.scan(_table(spark, source_dir, "documents")).select(
        "doc_id", "secret", *secrets.FEATURES, "score", "is_secret")


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return packing.pack(_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document, whether it is kept, and its text without its site's frequent lines."""
    return quality.judge(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "frequent_chars", "n_frequent_lines", "text")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document by profiles that a fourth of the documents had no part in."""
    docs = _table(spark, source_dir, "documents")
    fold = hash_slot(F.col("doc_id"), 4)
    identify = language.language_column(language.learn(docs.where(fold != 2)))
    return docs.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
                       identify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, their number, and whether they decode to its text."""
    encode = pieces.encode_column(tokenizer_path("piece_bpe_32k.model"))
    return _table(spark, source_dir, "documents").select("doc_id", encode("text").alias("encoded")).select(
        "doc_id", F.size("encoded.ids").alias("n_pieces"), F.col("encoded.ids").alias("piece_ids"),
        "encoded.round_trip")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(_table(spark, source_dir, "documents"))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicate_groups(_table(spark, source_dir, "embeddings"))


def document_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items it comes from."""
    found = decontamination.find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("found_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the documents' sources differ in their words, from each other and from their language."""
    return divergence.source_divergence(_table(spark, source_dir, "documents"))
