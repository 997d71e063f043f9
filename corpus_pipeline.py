"""Prepares the documents table for language-model training.

Toxic and low-quality documents go, one document of each class of near copies
stays, and what is left is packed into training sequences. Every stage takes
``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examflow.llm.compression_quality import drop_low_quality
from examflow.llm.jaccard_join import drop_similar
from examflow.llm.packing import pack_sequences
from examflow.llm.rows import stored
from examflow.llm.toxicity import score_toxicity, train_toxicity
from examflow.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, score_col="__toxicity").where("__toxicity < 0.7").select(docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the word and compression rules."""
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class that shares 80 % of its five-word runs."""
    return drop_similar(docs, n=5, percent=80)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes, in sequences of 4096 tokens."""
    return pack_sequences(docs, capacity=4096, end_id=1)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
