"""Ready-made corpus jobs over a folder of tables: `documents`, `embeddings` and `labels`.

The folder of tokenizer definitions comes from TOKENIZER_DIR unless it is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    language_model,
    near_copies,
    packing,
    personal_data,
    priority_merging,
    quality_model,
    quality_rules,
    rank_synchronous_merging,
    repeated_passages,
    similar_vectors,
    source_divergence,
    wavelet_files,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests that show the round trip."""
    return priority_merging.encoding_digests(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped with their near-copies: 85 % of three-word shingles in common."""
    return near_copies.near_copy_groups(table(spark, folder, "documents"), percent=85, size=3)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return rank_synchronous_merging.count_tokens(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), 2048)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped with all others of cosine 0.9 or more."""
    return similar_vectors.similar_vector_groups(table(spark, folder, "embeddings"), 0.9)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written to wavelet files and read back."""
    return wavelet_files.store_texts(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=2)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(table(spark, folder, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a model that learns from nine documents in ten."""
    docs = table(spark, folder, "documents")
    held_out = quality_model.held_out(F.col("doc_id"), 10)
    return language_model.train_and_score(docs, held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that stand earlier are taken out."""
    return repeated_passages.digests(repeated_passages.remove_repeats(table(spark, folder, "documents"), 100))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048 tokens."""
    return packing.pack_texts(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=0, capacity=2048)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from labelled documents outside the test part."""
    docs, held_out = table(spark, folder, "documents"), quality_model.held_out(F.col("doc_id"), 5)
    model = quality_model.fit_quality_model(docs, table(spark, folder, "labels").where(~held_out))
    return quality_model.score_quality(docs.select("doc_id", "text"), model).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of what is proven, and all spans."""
    return personal_data.summary(personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text")))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How every source departs from the other sources of its language, and by which terms."""
    return source_divergence.audit_sources(table(spark, folder, "documents"))
