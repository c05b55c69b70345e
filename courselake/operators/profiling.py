"""Column profiling: missing values, whitespace padding, cardinality and frequent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.text import missing_to_null, strip
from courselake.operators.frames import create_small_df, union_by_name


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its missing, padded and distinct counts and maximum length.

    Values are pre-aggregated, so each distinct value is inspected once regardless of frequency.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    zero_counts = create_small_df(
        df.sparkSession,
        [{"column_name": name, "count": 0} for name in columns],
        "column_name string, count long",
    )
    text, count = F.col("text"), F.col("count")
    return (
        union_by_name(
            [value_counts.withColumn("text", missing_to_null(text)), zero_counts]
        )
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(text.isNull(), count).otherwise(0)).alias("missing_count"),
            F.sum(F.when(text != strip(text), count).otherwise(0)).alias(
                "padded_count"
            ),
            F.count(text).alias("distinct_count"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values that occur in at least ``min_share`` of a column's non-null rows.

    Returns column_name, value and rows. All columns must have the same type. A fixed-size sketch
    yields at most 2 / min_share candidates per column, with no false negatives. A second pass
    counts the candidates exactly, so the long tail of rare values is never shuffled.
    """
    frequent_items = df.freqItems(list(columns), min_share / 2).toDF(*columns)
    candidates = frequent_items.unpivot(
        [], list(columns), "of_column", "nominees"
    ).select("of_column", F.explode("nominees").alias("nominee"))
    counts = (
        df.unpivot([], list(columns), "column_name", "cell")
        .join(
            F.broadcast(candidates),
            F.expr("column_name = of_column AND cell = nominee"),
            "left",
        )
        .groupBy("column_name", F.col("nominee").alias("value"))
        .agg(F.count("cell").alias("rows"))
    )
    share = F.try_divide("rows", F.sum("rows").over(Window.partitionBy("column_name")))
    frequent_values = counts.withColumn("share", share).filter(
        F.col("share") >= min_share
    )
    return frequent_values.dropna(subset="value").drop("share")
