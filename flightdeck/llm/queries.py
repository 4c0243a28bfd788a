"""The operators with production settings, each over a whole table of a folder.

Every function takes the session and a folder of ``<name>.parquet`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import (ball_tree, languages, mixing, ngram_model, outliers, packing, passages, secret_scan, simhash,
                            token_alignment, toxicity, weak_labels)
from flightdeck.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from overlapping heuristics."""
    return weak_labels.quality(spark, read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(spark, read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by known formats and by entropy."""
    return secret_scan.scan(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2048."""
    return packing.pack_documents(spark, read_table(spark, folder, "documents"), size=2048)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mixed_sizes(spark, read_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return outliers.judge(spark, read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth vector."""
    return ball_tree.top_k(spark, read_table(spark, folder, "embeddings"), every=100, k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return languages.identify(spark, read_table(spark, folder, "documents"), folds=3, held_out=1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                             folds=3, held_out=1)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    return ngram_model.score_texts(spark, read_table(spark, folder, "documents"), folds=10, held_out=0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return token_alignment.align_documents(spark, read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds, as a digest."""
    kept = passages.without_repeats(spark, read_table(spark, folder, "documents"), size=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
