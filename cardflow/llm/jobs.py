"""Runnable corpus jobs: each takes a Spark session and a source folder and returns a DataFrame.

A source folder holds ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.llm import (decontamination, extraction, mixing, personal_data, similarity_join, toxicity,
                          vector_groups)
from cardflow.sources.tables import read_parquet


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained on the labelled ones."""
    return toxicity.document_toxicity(read_parquet(spark, source_dir, "documents"), read_parquet(spark, source_dir, "labels"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locate personal data, and the words that give it away, in every document."""
    return personal_data.document_personal_data(read_parquet(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw documents so that small sources, languages and topics gain weight."""
    return mixing.mixed(read_parquet(spark, source_dir, "documents")).drop("text")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share at least 75 % of their five-word shingles."""
    return similarity_join.similar_groups(read_parquet(spark, source_dir, "documents")).drop("set_key")


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the benchmark items that documents contain."""
    return decontamination.leaked_items(read_parquet(spark, source_dir, "documents"),
                                        read_parquet(spark, source_dir, "benchmark")).drop("text_key")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extraction.extracted_pages(read_parquet(spark, source_dir, "pages"))


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group embeddings whose cosine is 0.9 or more."""
    return vector_groups.near_vectors(read_parquet(spark, source_dir, "embeddings"))
