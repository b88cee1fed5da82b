"""From raw documents to packed training sequences, in stages that are each written and read again.

    spark-submit corpus_pipeline.py TABLES

TABLES is a folder with `documents` and `labels`; TOKENIZER_DIR names the folder of tokenizer definitions.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import near_copies, packing, quality_model, quality_rules, repeated_passages
from salesmart.llm.queries import table, tokenizer
from salesmart.llm.shared_folder import SharedFolder
from salesmart.operators.loading import ordinal


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model scores 0.3 or more; it learns from the labelled ones among docs."""
    model = quality_model.fit_quality_model(docs, table(spark, tables, "labels"))
    return quality_model.score_quality(docs, model).where("score >= 0.3").select("row.*")


def passing_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.apply_rules(docs).where("kept").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-copies, the one with the smallest id.

    If ids repeat, each row is judged by its own text, under its place in the order of ids.
    """
    rows, key = docs, "doc_id"
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        key = "_place"
        rows = ordinal(docs.withColumn("_text_hash", F.xxhash64("text")), ["doc_id", "_text_hash"], key) \
            .withColumn(key, F.when(F.col("doc_id").isNotNull(), F.col(key)))
    copies = near_copies.near_copy_groups(rows, percent=80, size=5, id_column=key).where("not kept").select(key).distinct()
    return rows.join(copies, key, "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents less the passages that stand earlier; a document with nothing left goes."""
    cleaned = repeated_passages.remove_repeats(docs, 100)
    changed = F.col("n_removed") > 0
    text = F.when(changed, repeated_passages.whole_characters("kept")).otherwise(F.col("row.text"))
    fields = [F.col(f"row.`{c}`") if c not in ("text", "n_chars")
              else text.alias("text") if c == "text"
              else F.when(changed, F.length(text)).otherwise(F.col("row.n_chars")).alias("n_chars") for c in docs.columns]
    return cleaned.where("n_removed = 0 or n_removed < n_bytes").select(*fields)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 2,048 tokens."""
    return packing.pack_texts(docs, tokenizer("byte_bpe_50k.json"), end_id=0, capacity=2048)


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", passing_rules),
    ("near-copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents, each written to shared storage before the next begins."""
    shared = SharedFolder(spark, "corpus")
    docs = table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = shared.keep(stage(spark, docs, tables))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("sequence_id").count().describe().show()
