"""Prepare a training corpus: drop toxic texts, near copies and benchmark leaks, hide personal data, mix sources.

Each stage takes (spark, docs, source_dir) and returns a DataFrame that is stored as Parquet and read back
as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import decontamination, mixing, personal_data, similarity_join, toxicity
from cardflow.session import join_path, shared_dir
from cardflow.sources.tables import read_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that score below one half. The classifier learns from all labelled source documents."""
    model = toxicity.train(read_parquet(spark, source_dir, "documents"), read_parquet(spark, source_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest doc_id."""
    return similarity_join.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_parquet(spark, source_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, by general labels."""
    clean = personal_data.sanitised(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw documents by calibrated rates; ``copies`` says how often each is to be used."""
    return mixing.mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; every stage's result stays in the shared folder."""
    folder = join_path(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_parquet(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{number}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
