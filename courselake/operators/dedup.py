"""Deduplication and top-N selection per group.

Spark applies the limit in each map task before the shuffle (``WindowGroupLimit``), so even a hot
key covering a third of the table shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn(rank_column, F.row_number().over(window))
    return ranked.filter(f"{rank_column} <= {limit}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key, treating null keys as equal. ``order_by`` must break all ties."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")
