"""Grouped aggregates shared by reports and quality checks.

Per-key choices ("latest record per key") are written as aggregates over a
struct, not as windows: an aggregate combines partial results before the
shuffle, so a key holding a third of all rows still costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardflow.functions.money import exact_sum

_LONG_MAX = 9_223_372_036_854_775_807


def count_by(df: DataFrame, key: str | list[str], name: str = "n") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, key: str | list[str], value: str, name: str = "total") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(exact_sum(value).alias(name))


def count_and_sum_by(df: DataFrame, key: str | list[str], value: str) -> DataFrame:
    """Row count and exact total per key in one aggregation."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), exact_sum(value).alias("total"))


def count_where(df: DataFrame, predicates: dict[str, Column], total: str | None = "n") -> DataFrame:
    """One row: the row count and the count of rows matching each predicate, in one scan."""
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()]
    return df.agg(*aggs)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def string_widths(df: DataFrame, minimum: int = 1) -> DataFrame:
    """Longest value, in characters, of every string column, at least ``minimum``.

    One aggregation computes all columns; the result has one row per column.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, width int")
    widths = df.agg(*[F.greatest(F.coalesce(F.max(F.length(F.col(n))), F.lit(0)), F.lit(minimum))
                      .cast("int").alias(n) for n in names])
    return widths.unpivot([], names, "column_name", "width")


def duplicate_keys(df: DataFrame, key: str | list[str], name: str = "n") -> DataFrame:
    """Keys that occur in more than one row, with how many rows carry them."""
    return count_by(df, key, name).where(F.col(name) > 1)


def value_range(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))


def conditional_share(df: DataFrame, base: Column, labels: dict[str, Column]) -> DataFrame:
    """Per label: 100 x rows matching base and the label predicate / rows matching base.

    One scan; ``pct`` is null when no row matches the base.
    """
    counts = df.agg(F.count_if(F.coalesce(base, F.lit(False))).alias("__base"),
                    *[F.count_if(F.coalesce(base & p, F.lit(False))).alias(f"__c{i}")
                      for i, p in enumerate(labels.values())])
    rows = [F.struct(F.lit(label).alias("label"),
                     F.try_divide(F.col(f"__c{i}") * F.lit(100.0), F.col("__base")).alias("pct"))
            for i, label in enumerate(labels)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.label", "r.pct")


def invert_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """Map each value to the largest key listing it (e.g. one area code per state)."""
    return df.where(F.col(value).isNotNull()).groupBy(value).agg(F.max(key).alias(key))


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (nulls lowest, compared left to right).

    Remaining ties go to the row greatest in the other columns, so the result is
    deterministic and exact duplicates count once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = columns or [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c not in order]
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    out = [F.col(k) for k in keys]
    for c in columns:
        out.append(F.col(f"__best.__o{order.index(c)}").alias(c) if c in order else F.col(f"__best.{c}"))
    return best.select(*out)


def descending_key(ts: Column) -> Column:
    """A bigint that sorts ascending as ``ts`` sorts descending, with a null ``ts`` last."""
    return F.coalesce(-F.unix_micros(ts), F.lit(_LONG_MAX))


def value_of_latest(df: DataFrame, key: str, ts: str, value: str, name: str | None = None) -> DataFrame:
    """Per key, ``value`` from the row with the greatest ``ts`` (nulls lowest); ties take the
    smallest ``value``, a null value counting as smallest."""
    best = df.groupBy(key).agg(F.min(F.struct(descending_key(F.col(ts)).alias("k"),
                                              F.col(value).alias("v"))).alias("__m"))
    return best.select(key, F.col("__m.v").alias(name or value))
