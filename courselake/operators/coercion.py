"""Cast raw string columns to typed columns without dropping rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

from courselake.functions.parsing import to_date, to_id, to_iso_date, to_measure
from courselake.functions.text import missing_to_null
from courselake.session import once_per_jvm

_PARSERS = {
    LongType(): to_id,
    DecimalType(18, 2): to_measure,
    DateType(): to_date,
    StringType(): missing_to_null,
}


@once_per_jvm
def read_as(name: str, data_type: DataType) -> Column:
    """Parse a string column as the given type. Missing or unparseable values become null."""
    return _PARSERS[data_type](F.col(name))


def get_unparseable_text(name: str, data_type: DataType) -> Column:
    """Return the raw text if it is present but cannot be parsed as the type, otherwise null."""
    return F.when(F.isnull(read_as(name, data_type)), read_as(name, StringType()))


def coerce_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Parse the listed columns as their target types, leaving other columns unchanged."""
    return df.withColumns(
        {name: read_as(name, data_type) for name, data_type in types.items()}
    )


def nullify_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace missing-value tokens with null in the listed string columns."""
    return coerce_types(df, dict.fromkeys(columns, StringType()))


def find_date_columns(columns: Iterable[str]) -> list[str]:
    """Return the date columns, identified by the convention of having ``date`` in their name."""
    return [name for name in columns if "date" in name.lower()]


def normalize_dates(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    formats: Sequence[str] | None = None,
) -> DataFrame:
    """Format date columns as ``yyyy-MM-dd`` strings. Unparseable values become null.

    Pass ``columns`` when the naming convention matches the wrong columns, such as ``candidate``.
    """
    date_columns = find_date_columns(df.columns) if columns is None else columns
    return df.withColumns(
        {name: to_iso_date(F.col(name), formats) for name in date_columns}
    )
