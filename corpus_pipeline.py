"""Prepares a corpus for training: from raw ``documents`` to packed token sequences.

Each stage takes ``(spark, docs, folder)``, works on everything its predecessor kept, and is written
as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import contamination, language, overlap, packing, secrets
from mercato.llm.storage import Workspace, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: without letters, or rejected as too uncertain."""
    return language.identify(docs, language.train_on(docs)).where("accepted").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    copies = overlap.link_documents(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination.mark_contamination(docs, read_table(spark, folder, "benchmark")).where("NOT contaminated").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mark; every document stays."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    space, docs = Workspace(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = space.save(stage(spark, docs, sf_dir))
    return docs
