"""Regex-based splitting of a CSV string column into records and fields.

Dialect: lines end in LF or CRLF; a field that starts with a double quote may span lines and escapes
inner quotes by doubling them; any other quote is literal. ``from_csv`` is unsuitable because it
parses only one record per value and accepts unterminated quotes. All quantifiers are possessive,
which keeps matching linear in the input length and avoids stack overflows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"(?:\A\ufeff)?+"


def has_balanced_quotes(text: Column) -> Column:
    """False if the text ends inside a quoted field, as a cut-off transfer does."""
    pattern = rf"\A{_BYTE_ORDER_MARK}{_RECORD}(?:\r?\n{_RECORD})*+\z"
    return ~text.contains('"') | text.rlike(pattern)


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first, dropping empty lines and any byte-order mark.

    Parsing stops before the first record with an unterminated quote.
    """
    pattern = rf"\G{_BYTE_ORDER_MARK}(?:\r?\n)*+(?!\z)({_RECORD})(?:\r?\n|\z)"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    unquoted_fields = F.transform(_split_outside_quotes(record), unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, which still need :func:`unquote`.

    Unlike :func:`fields`, this avoids higher-order functions, which disable whole-stage codegen.
    """
    return F.when(record.contains('"'), _split_outside_quotes(record)).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Remove a raw field's enclosing quotes and unescape its doubled quotes."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(field, pattern, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _split_outside_quotes(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )
