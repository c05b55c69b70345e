"""Compare two snapshots of a table by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per added, removed or changed key, using null-safe comparison.

    Rows contain the new values, or the old values for removed keys. Keys must be unique.
    """
    value_columns = [name for name in new_df.columns if name != key]
    joined = old_df.select(key, F.struct(*value_columns).alias("old")).join(
        new_df.select(key, F.struct(*value_columns).alias("new")), key, "full"
    )
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_df = joined.filter("NOT old <=> new")
    diff_df = changed_df.select(
        key, change.alias("change"), F.coalesce("new", "old").alias("row")
    )
    return diff_df.select(key, "change", "row.*")
