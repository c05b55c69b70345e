"""Lenient parsers for ids, amounts and dates: invalid input returns null instead of raising.

Input is validated with regexes because Spark's casts are too permissive (``1d``, ``2024-1``) and
are slow on invalid input. Results do not depend on the session time zone or ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _anchor_pattern(pattern: str) -> str:
    return rf"^\s*+{pattern}\s*+\z"


# Fast path: common formats are checked first, so most values need only one simple regex match.
_PLAIN_ID = r"^\d+\z"
_PLAIN_MEASURE = r"^[\d.]+\z"
_MANTISSA = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
# Limit the exponent length, because a cast would expand large exponents digit by digit.
_NUMBER = _anchor_pattern(_MANTISSA + r"(?:[eE][+-]?0*\d{1,5})?")
_NEGATIVE_EXPONENT = _anchor_pattern(_MANTISSA + r"[eE]-\d++")
_ZERO = _anchor_pattern(r"[+-]?(?:0++\.?+0*+|\.0++)(?:[eE][+-]?\d++)?")

_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_YEAR_FIRST_DATE = _anchor_pattern(rf"{_YEAR}-\d\d-\d\d(?: {_TIME})?")
_MONTH_FIRST_DATE = _anchor_pattern(rf"(\d\d?)/(\d\d?)/({_YEAR})")
_ALWAYS_VALID_ISO_DATE = rf"^{_YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])\z"


def to_id(text: Column) -> Column:
    """Parse a 64-bit integer: ``012``, ``+12``, ``12.0`` and ``1.2e1`` all return 12."""
    rounded = text.try_cast("decimal(19,0)")
    # A number is an integer if and only if rounding preserves all of its significant digits.
    significant_digits = F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
    is_integer = significant_digits == F.btrim(rounded.cast("string"), F.lit("-0"))
    return (
        F.when(text.rlike(_PLAIN_ID), text.try_cast("long"))
        .when(text.rlike(_ZERO), 0)
        .when(text.rlike(_NUMBER) & is_integer, rounded.try_cast("long"))
    )


def to_measure(text: Column) -> Column:
    """Parse a price, score or amount as decimal(18,2), rounding half away from zero."""
    numeric_text = (
        F.when(text.rlike(_PLAIN_MEASURE), text)
        .when(text.rlike(_ZERO), "0")
        .when(text.rlike(_NUMBER), text)
        .when(text.rlike(_NEGATIVE_EXPONENT), "0")
    )
    return numeric_text.try_cast("decimal(18,2)")


def to_date(text: Column, formats: Sequence[str] | None = None) -> Column:
    """Parse a date in ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` format.

    ``formats`` overrides these defaults with Spark datetime patterns, which are tried in order.
    """
    if formats:
        return F.coalesce(
            *(F.try_to_date(F.trim(text), pattern) for pattern in formats)
        )
    year_first = F.when(text.rlike(_YEAR_FIRST_DATE), text).when(
        text.rlike(_MONTH_FIRST_DATE),
        F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2"),
    )
    return year_first.try_cast("date")


def to_iso_date(text: Column, formats: Sequence[str] | None = None) -> Column:
    """Return :func:`to_date` as a ``yyyy-MM-dd`` string. Trivially valid ISO dates skip parsing."""
    formatted = to_date(text, formats).cast("string")
    if formats:
        return formatted
    return F.when(text.rlike(_ALWAYS_VALID_ISO_DATE), text.cast("string")).otherwise(
        formatted
    )
