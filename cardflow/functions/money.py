"""Money: exact cents, rounding and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.schemas import AMOUNT_TYPE, TOTAL_TYPE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c) -> Column:
    """A raw value as decimal(18,2), rounded half away from zero; unreadable gives null."""
    return _col(c).try_cast(AMOUNT_TYPE)


def round_total(c) -> Column:
    """A total rounded half up to two places, typed decimal(28,2)."""
    return F.round(_col(c), 2).cast(TOTAL_TYPE)


def exact_sum(c) -> Column:
    """Sum of cents as decimal(28,2); nulls ignored, null when all are null."""
    return F.sum(_col(c)).cast(TOTAL_TYPE)


def format_amount(c) -> Column:
    """'1,234.50' style text; null stays null."""
    return F.format_number(_col(c), 2)


def format_percent(c) -> Column:
    """'12.34%' style text; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.2f%%", c.cast("double")))


def share_text(part, whole) -> Column:
    """``part`` as a share of ``whole``, like '12.50%': the exact quotient, rounded half away from zero.

    Both are decimals with two places. Null where either is null or ``whole`` is zero.
    """
    part, whole = _col(part), _col(whole)
    # Long integers hold every step for all but enormous amounts, and are much faster than wide decimals.
    small = (F.abs(part.cast("double")) < 1e12) & (F.abs(whole.cast("double")) < 1e12)
    cents = lambda c: F.rint(F.abs(c.cast("double")) * 100).cast("bigint")
    quick = F.call_function("div", cents(part) * 20000 + cents(whole), cents(whole) * 2)
    wide = lambda c: (F.abs(c) * 100).cast("decimal(30,0)")
    raised, double = wide(part) * 20000 + wide(whole), wide(whole) * 2
    exact = ((raised - raised % double) / double).cast("decimal(30,0)")

    def text(hundredths: Column) -> Column:
        sign = F.when((hundredths > 0) & ((part < 0) != (whole < 0)), "-").otherwise("")
        digits = F.lpad(hundredths.cast("string"), F.greatest(F.length(hundredths.cast("string")), F.lit(3)), F.lit("0"))
        return F.concat(sign, F.substring(digits, F.lit(1), F.length(digits) - 2), F.lit("."), F.right(digits, F.lit(2)), F.lit("%"))

    return F.when(whole != 0, F.when(small, text(quick)).otherwise(text(exact)))
