"""Profile the raw tables as delivered, before any cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import CleaningRun
from courselake.entities import (
    ASSESSMENT,
    FACTS,
    STUDENT_COURSE_KEYS,
    TEXT_TYPE,
    Entity,
)
from courselake.functions.measures import truncate_to_month
from courselake.operators.coercion import get_unparseable_text
from courselake.operators.frames import union_by_name
from courselake.operators.profiling import find_frequent_values, profile_text_columns
from courselake.operators.running import max_before, add_running_aggregates


def column_profile(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the missing, padded and distinct value counts and max length of each raw column."""
    return union_by_name(
        profile_text_columns(df, entity.columns).selectExpr(
            f"'{entity.name}' AS table_name", "*"
        )
        for entity, df in raw_tables.items()
    )


def unreadable_values(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Group unparseable ids, amounts and dates by pattern, with a count and an example of each.

    The audit trail records these values only as null. In a pattern (``shape``), ``9`` replaces
    consecutive digits and ``a`` replaces consecutive letters, so ``PAY-12`` becomes ``a-9``.
    """
    unparseable_dfs = []
    for entity, df in raw_tables.items():
        column_types = {
            name: dtype for name, dtype in entity.types.items() if dtype != TEXT_TYPE
        }
        text_df = df.select(
            *(
                get_unparseable_text(name, dtype).alias(name)
                for name, dtype in column_types.items()
            )
        )
        unpivoted_df = text_df.unpivot(
            [], list(column_types), "column_name", "text"
        ).dropna()
        unparseable_dfs.append(
            unpivoted_df.withColumn("table_name", F.lit(entity.name))
        )
    pattern = F.regexp_replace(F.regexp_replace("text", r"\p{L}+", "a"), r"\d+", "9")
    return (
        union_by_name(unparseable_dfs)
        .groupBy("table_name", "column_name", pattern.alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min("text").alias("example"))
    )


def dominant_keys(cleaning_run: CleaningRun, min_share: float = 0.005) -> DataFrame:
    """Find hot student and course keys with at least ``min_share`` of a fact table's parsed ids."""
    return union_by_name(
        find_frequent_values(
            cleaning_run.typed(fact), STUDENT_COURSE_KEYS, min_share
        ).selectExpr(
            f"'{fact.name}' AS table_name",
            "column_name",
            "value AS key_value",
            "rows AS estimated_rows",
        )
        for fact in FACTS
    )


def late_arrivals(cleaning_run: CleaningRun, grace_days: int = 7) -> DataFrame:
    """Summarize by month how far attempts lag behind the latest date delivered before them.

    The maximum delay is the lookback window that an incremental load needs.
    """
    attempts_df = cleaning_run.typed(ASSESSMENT).select("row_no", "attempt_date")
    running_max_df = add_running_aggregates(
        attempts_df, [], ["row_no"], newest=max_before(F.col("attempt_date"))
    )
    delay_days = F.datediff(F.greatest("newest", "attempt_date"), "attempt_date")
    return (
        running_max_df.dropna(subset="attempt_date")
        .groupBy(truncate_to_month("attempt_date").alias("attempt_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_days > grace_days).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
