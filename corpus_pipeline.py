"""Prepare a table of documents for training: filter, deduplicate, redact, mix and pack.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it left, and the folder of tables.  ``run`` applies them to the
folder's ``documents`` and writes each step's result to the shared folder.

All steps accept empty tables, repeated rows, and extra columns whatever their
names; all but the last pass such columns on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.llm import mixing, packing, secret_scan, simhash, weak_labels
from flightdeck.llm.words import stored
from flightdeck.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, among them those without a word or with a NULL text."""
    return weak_labels.good_documents(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; those without words form one group."""
    return simhash.distinct_documents(spark, docs, shingle_words=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; a NULL text stays NULL."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A document without words stays once; NULL is a source of its own.
    """
    return mixing.mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences; a NULL text is an empty one, which is only its end token."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("keep_good", keep_good),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_secrets", mask_secrets),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), spark, name)
    return docs
