"""Prepares ``documents`` for training, stage by stage, and returns their tokens.

Each stage takes (spark, docs, data_dir) and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm import (
    benchmark_overlap,
    near_duplicates,
    quality_rules,
    repeated_lines,
    sentencepiece_tokens,
)
from keyflow.llm.tables import read_table, store


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, on their own and by their host."""
    return quality_rules.passing_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the later copies of repeated lines."""
    return repeated_lines.documents_without_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.distinct_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return benchmark_overlap.uncontaminated_documents(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return sentencepiece_tokens.encode(docs, sentencepiece_tokens.default_model())


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
