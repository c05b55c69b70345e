"""Two word tokenization rules, each as a Spark expression and a ``bytes.translate`` table.

A *plain* word is an unmodified run of characters other than ASCII whitespace. A *normalized* word
is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_WORD = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BYTES = [bytes([value]) for value in range(256)]
PLAIN_BYTES = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
NORMALIZED_BYTES = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


def extract_normalized_words(text: Column) -> Column:
    """Extract the normalized words from a text, returning an empty array for null."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(NORMALIZED_WORD), 0)


def count_plain_words(text: Column) -> Column:
    """Count the plain words in a text, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(PLAIN_WORD)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
