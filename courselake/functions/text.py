"""String normalization: missing values, Unicode whitespace and letter case."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheets and export tools write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def missing_to_null(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null. The entire untrimmed string must match."""
    return F.when(~text.isin(*tokens), text)


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def fold(text: Column) -> Column:
    """Normalize a string for matching by trimming and lowercasing it."""
    return F.lower(strip(text))


def title_case(text: Column) -> Column:
    """Title-case a string, starting a word after any uncased character: o'dral becomes O'Dral.

    ``initcap`` splits only on spaces, so a temporary space is inserted after each uncased character.
    """
    spaced = F.regexp_replace(text, f"([^{_CASED}])", "$1 ")
    title_cased = F.regexp_replace(F.initcap(spaced), f"([^{_CASED}]) ", "$1")
    return F.when(text.rlike(r"^[A-Za-z ]*+\z"), F.initcap(text)).otherwise(title_cased)


def has_cased_letter(text: Column) -> Column:
    return text.rlike(f"[{_CASED}]")
