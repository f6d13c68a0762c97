"""Phone, e-mail, ZIP and card-number formats and checks.

All checks use ASCII digits only and anchor with ``\\z`` so a trailing newline
never slips through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A phone stored in its final form: (ddd)ddd-dddd.
PHONE_PATTERN = r"^\([0-9]{3}\)[0-9]{3}-[0-9]{4}\z"
# Something shaped like an e-mail address anywhere in the value.
EMAIL_PATTERN = r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]{2}"
CARD_PATTERN = r"^[0-9]{16}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_between(c, low: int, high: int | None = None) -> Column:
    """True when the whole value is ``low``..``high`` ASCII digits (null gives null)."""
    upper = "" if high is None else str(high)
    return _col(c).rlike(rf"^[0-9]{{{low},{upper}}}\z")


def digits_to_int(c) -> Column:
    """The value as an integer when it is only ASCII digits, else null ('07501' gives 7501)."""
    c = _col(c)
    return F.when(digits_between(c, 1), c.try_cast("int"))


def format_phone_ten(c) -> Column:
    """'(XXX)XXX-XXXX' from exactly ten ASCII digits, else null."""
    c = _col(c)
    return F.when(digits_between(c, 10, 10),
                  F.concat(F.lit("("), F.substring(c, 1, 3), F.lit(")"), F.substring(c, 4, 3),
                           F.lit("-"), F.substring(c, 7, 4)))


def format_phone_with_area(area_code, local) -> Column:
    """'(AAA)DDD-DDDD' from an area code and exactly seven local digits, else null."""
    local = _col(local)
    area = _col(area_code)
    return F.when(digits_between(local, 7, 7) & area.isNotNull(),
                  F.concat(F.lit("("), area.cast("string"), F.lit(")"), F.substring(local, 1, 3),
                           F.lit("-"), F.substring(local, 4, 4)))


def is_formatted_phone(c) -> Column:
    return F.coalesce(_col(c).rlike(PHONE_PATTERN), F.lit(False))


def is_email_shaped(c) -> Column:
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def is_card_number(c) -> Column:
    return F.coalesce(_col(c).rlike(CARD_PATTERN), F.lit(False))
