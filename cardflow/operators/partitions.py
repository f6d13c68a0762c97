"""Shuffles that give every task a bounded number of rows, however large the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def dealt_by(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` into enough partitions for ``n_rows`` rows, its number of rows or more.

    Adaptive execution merges partitions by their compressed size. Short rows compress to a few bytes each but take
    hundreds in a grouping or sort, so merged partitions of them need far more memory than their size suggests.
    Partitions of a given number are not merged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-n_rows // ROWS_PER_TASK)), *keys)
