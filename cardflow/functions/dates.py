"""Calendar dates, month keys and ISO-8601 instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with optional fraction and an optional zone
# ('Z', +hh or +hh:mm); anything else is treated as unparseable.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """The instant written by ISO-8601 text and its offset; null if unparseable.

    Text without an offset is read as UTC.
    """
    c = _col(c)
    whole = F.regexp_replace(c, r"^(.{10}[T ][0-9]{2}:[0-9]{2})(?=Z|[+-]|\z)", "$1:00")
    whole = F.regexp_replace(whole, r"(:[0-9.]+[+-][0-9]{2})\z", "$1:00")
    has_zone = whole.rlike(r"(Z|:[0-9.]+[+-][0-9]{2}:?[0-9]{2})\z")
    text = F.when(has_zone, whole).otherwise(F.concat(whole, F.lit("Z")))
    return F.when(c.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def date_from_parts(year, month, day) -> Column:
    """The calendar date year-month-day; null when a part is null or the date does not exist."""
    y = _col(year).try_cast("int")
    m = _col(month).try_cast("int")
    d = _col(day).try_cast("int")
    valid_month = y.between(1, 9999) & m.between(1, 12)
    first = F.when(valid_month, F.make_date(y, m, F.lit(1)))
    return F.when(d.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, d - 1))


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def month_range(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next one; raises on a bad month."""
    if not isinstance(year, int) or not isinstance(month, int) or not 1 <= month <= 12 or not 1 <= year <= 9999:
        raise ValueError(f"invalid year/month: {year!r}/{month!r}")
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt


def in_month(c, year: int, month: int) -> Column:
    """True for dates in the given calendar month (a range test Parquet can prune on)."""
    first, nxt = month_range(year, month)
    c = _col(c)
    return (c >= F.lit(first)) & (c < F.lit(nxt))


def month_name(month) -> Column:
    """Full English month name for a month number 1-12."""
    m = _col(month)
    return F.when(m.between(1, 12), F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMMM"))


def day_key(c) -> Column:
    """A date as 'yyyyMMdd' text."""
    return F.date_format(_col(c), "yyyyMMdd")


def parse_day_key(c) -> Column:
    """'yyyyMMdd' text as a date; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(date_col, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of midnight UTC starting ``date_col + plus_days``."""
    return (F.unix_date(_col(date_col)).cast("long") + F.lit(plus_days)) * F.lit(MICROS_PER_DAY)


def to_date_param(value) -> dt.date:
    """Accept a date, or 'yyyy-mm-dd' / 'yyyymmdd' text, as a request parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        text = value.strip()
        for fmt in ("%Y-%m-%d", "%Y%m%d"):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                pass
    raise ValueError(f"not a date: {value!r}")
