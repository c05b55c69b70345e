"""Exact sums, means and percentages, so that results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(col_name: str) -> Column:
    """Return the exact sum of a cleaned amount, price or score column.

    The cleaning rules keep these values far below a million, and at precision 8 Spark sums
    decimals as 64-bit integers instead of as objects.
    """
    return F.sum(F.col(col_name).cast("decimal(8,2)"))


def mean(col_name: str) -> Column:
    """Return the unrounded mean of a cleaned measure; decimal ``avg`` keeps only six places."""
    return F.try_divide(total(col_name).cast("double"), F.count(col_name))


def percentage(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole, rounded half up to two places, or null if ``whole`` is zero.

    Integer arithmetic rounds ties such as 23/160 = 14.375% correctly, which doubles do not.
    """
    numerator = part.cast("decimal(20,0)") * 20_000 + whole
    return F.when(whole != 0, F.call_function("div", numerator, whole * 2) / 100.0)


def truncate_to_month(col_name: str) -> Column:
    """Truncate a date to the first of its month. The result is a date, so it is time zone independent."""
    return F.trunc(col_name, "month")
