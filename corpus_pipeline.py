"""Prepare a text corpus for training: keep good documents once, without personal data, packed into sequences.

Each stage takes what the one before kept. :func:`run` writes every stage's
result as a table in the shared work folder and reads it back, so a lost
executor never sets the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backlogkit.llm import near_copies, packing, pseudonyms, quality_model, quality_rules
from backlogkit.session import new_run_dir


def classify_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier scores as bad."""
    return quality_model.good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too repetitive or too far from their language. Short ones are fine for training."""
    return quality_rules.within_quality_rules(docs, min_words=0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_copies.first_of_each_group(docs, shingle_words=3, max_bits=2)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.without_personal_data(docs, pseudonyms.session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near-copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables)
        result.write.parquet(f"{folder}/{place}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{place}")
    return docs
