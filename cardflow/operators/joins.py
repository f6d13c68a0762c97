"""Joins: size-checked broadcasts, lookups and key-existence tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is ever shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The proof is a bounded count (it stops reading after ``max_rows + 1`` rows).
    A larger side is returned unmarked and Spark shuffles it instead, with adaptive
    execution free to re-plan from the real sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_lookup(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                how: str = "left", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach lookup columns by key; unmatched rows keep nulls (never an error)."""
    right = sized_broadcast(lookup, max_rows)
    if left_key == right_key:
        return df.join(right, on=left_key, how=how)
    joined = df.join(right, df[left_key] == right[right_key], how)
    return joined.drop(right[right_key])


def replace_from_lookup(df: DataFrame, column: str, lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Replace ``column`` by the lookup value for its key; unmapped values stay as they are."""
    renamed = lookup.select(F.col(key).alias("__lk"), F.col(value).alias("__lv"))
    joined = join_lookup(df, renamed, column, "__lk")
    return joined.withColumn(column, F.coalesce(F.col("__lv"), F.col(column))).drop("__lv")


def keys_exist(keys: DataFrame, df: DataFrame, on: str | list[str], flag: str = "found") -> DataFrame:
    """Every row of ``keys`` with a boolean telling whether its key occurs in ``df``."""
    cols = [on] if isinstance(on, str) else list(on)
    present = df.select(*cols).dropna(subset=cols).distinct().withColumn(flag, F.lit(True))
    return keys.join(present, on=cols, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def semi_join(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    return df.join(keys, on=on, how="left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    return df.join(keys, on=on, how="left_anti")
