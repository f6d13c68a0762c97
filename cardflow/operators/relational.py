"""Row filters and listing limits used by requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Rows matching every ``column == value`` (case-sensitive; a null never matches)."""
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.where(cond)


def filter_contains(df: DataFrame, column: str, text: str, exact: bool = False) -> DataFrame:
    """Rows whose value contains ``text`` (or equals it with ``exact``)."""
    c = F.col(column)
    return df.where(c == F.lit(text) if exact else c.contains(F.lit(text)))


def filter_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= value <= high``; a reversed range keeps nothing."""
    return df.where(F.col(column).between(F.lit(low), F.lit(high)))


def limit_rows(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    """Sort by ``order`` and keep the first ``n`` rows (all rows when ``n`` is None).

    A limited listing is only reproducible under a total order, so callers pass
    the full sort key; Spark plans the sort plus limit as a top-k.
    """
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def month_key(year, month) -> Column:
    """'yyyyMM' text from a year and a month number."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(F.lpad(y.cast("string"), 4, "0"), F.lpad(m.cast("string"), 2, "0"))
