"""Sorting, top-k and leaders.

A global top-k is Spark's ``TakeOrderedAndProject``: each task keeps its k best
rows and only k rows per task reach the final merge. Top-k per group splits every
group into salted buckets first, so a group holding a third of all rows is ranked
by many tasks before the small final ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k; ``order`` must be a total order."""
    if k < 0:
        raise ValueError("k must be non-negative")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank", salt_on: Column | None = None,
                    buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order within the group).

    First each (group, salt bucket) keeps its own k best rows; any row in a group's
    top k is in its bucket's top k, so ranking those candidates is exact.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    salt = F.pmod(F.xxhash64(salt_on if salt_on is not None else F.struct(*df.columns)), F.lit(buckets))
    salted = df.withColumn("__salt", salt)
    local = Window.partitionBy(*group, "__salt").orderBy(*order)
    candidates = salted.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank, F.row_number().over(final).cast("int"))
            .where(F.col(rank) <= k).drop("__salt", "__r"))


def flag_leader(df: DataFrame, order: list[Column], key: str, flag: str = "is_top") -> DataFrame:
    """Add ``flag``: true for exactly the first row by ``order`` (``key`` identifies rows)."""
    leader = df.orderBy(*order).limit(1).select(F.col(key).alias("__leader"), F.lit(True).alias("__hit"))
    joined = df.join(F.broadcast(leader), F.col(key).eqNullSafe(F.col("__leader")), "left")
    return joined.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__leader", "__hit")


def sort_descending(df: DataFrame, measure: str, *tie_breaks: str) -> DataFrame:
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breaks])
