"""Lineage cuts for multi-step jobs, kept in the folder every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardflow.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from the copy in the shared checkpoint folder.

    The copy survives lost executors, so later steps never recompute what led to it.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
