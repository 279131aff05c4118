"""Corpus jobs: each takes a session and the folder of the text tables, runs
one operator over a whole table with its production settings, and returns one
row per document (or vector, or piece) with counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import (
    balanced_packing,
    causal_lm,
    decontaminate,
    embedding_dedup,
    line_dedup,
    minhash,
    packing,
    personal_data,
    quality,
    toxicity,
)
from staylake.llm.storage import read_table

FOLDS = 5


def fold(key: Column) -> Column:
    """One of :data:`FOLDS` even folds, fixed by the key's text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(FOLDS))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and
    whether they make it contaminated."""
    return decontaminate.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in training sequences."""
    packed = packing.pack_documents(read_table(spark, root, "documents"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def cost_balanced_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in short sequences that cost
    about the same to train on."""
    return balanced_packing.pack_balanced(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return minhash.near_duplicates(read_table(spark, root, "documents"), width=2)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of
    the held-out fold."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.train(documents, labels.where(fold(F.col("doc_id")) != 0))
    return toxicity.score(documents, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document that an earlier document holds already, and a
    digest of the rest."""
    return line_dedup.line_report(read_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly parallel embeddings with the same label."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in each text."""
    return personal_data.personal_data(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each text by word counts and by an attention model, both
    learnt without the held-out fold."""
    return causal_lm.language_scores(read_table(spark, root, "documents"), fold(F.col("doc_id")) == 1)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each text, learnt from rough rules without true labels."""
    return quality.quality_scores(read_table(spark, root, "documents"))
