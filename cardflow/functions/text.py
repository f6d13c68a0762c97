"""Name, address and whitespace expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with the Unicode White_Space property.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Upper-case the first character of every space-separated word, lower-case the rest.

    Nothing is trimmed: ' nikolai ' becomes ' Nikolai '; 'o'NEIL' becomes "O'neil".
    """
    return F.initcap(_col(c))


def lower_case(c) -> Column:
    return F.lower(_col(c))


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def capitalize_first(c) -> Column:
    """Strip, then upper-case the first character and lower-case the rest of the value."""
    s = strip_space(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def full_name(first, middle, last, sep: str = "\n") -> Column:
    """First, middle and last name joined by ``sep``; null when any part is null."""
    return F.concat(_col(first), F.lit(sep), _col(middle), F.lit(sep), _col(last))


def street_address(apt, street) -> Column:
    """'apartment,street' with no space; a null part is skipped, both null give ''."""
    return F.concat_ws(",", _col(apt), _col(street))
