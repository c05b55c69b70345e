"""Streaming jobs for the enrollment change feed, whose events may be out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courselake.cleaning.rulebook import STATUSES
from courselake.cleaning.tables import Silver, cast_enrollment_updates
from courselake.entities import ENROLLMENT
from courselake.functions.measures import percentage
from courselake.operators.frames import run_concurrently
from courselake.operators.rules import kept
from courselake.plans.upsert import (
    VERSION_SCHEMA,
    latest_versions,
    quarantine_invalid_updates,
)
from courselake.sources.exports import UPDATES_SCHEMA
from courselake.storage.scratch import temporary
from courselake.storage.warehouse import Transaction, Warehouse
from courselake.streaming.arrivals import (
    get_data_rows,
    get_first_occurrences,
    with_key_counts,
)
from courselake.streaming.runner import start_streaming_query
from courselake.streaming.state import KeyedState, add_to_totals

ENROLLMENTS_STATE = KeyedState("silver.current_enrollment", "enrollment_id")
DROPOUT_TABLE = "gold.dropout_rate"
REJECTION_TABLE = "gold.rejection_rate"
WINDOW_DAYS = 7


def stream_dropout_rate(
    updates_df: DataFrame,
    silver: Silver,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain status counts and dropout rate per course, seeded from the ``silver`` enrollments.

    When an update becomes the latest version, its enrollment is subtracted from the counts for
    the previous course and status and added to the new ones.
    """
    with warehouse.transaction() as transaction:
        if ENROLLMENTS_STATE.table not in transaction:
            null_version_cols = {
                field.name: F.lit(None).cast(field.dataType) for field in VERSION_SCHEMA
            }
            _apply_enrollment_versions(
                transaction, silver.enrollment.withColumns(null_version_cols)
            )

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        rules = silver.rules(ENROLLMENT, probe=get_data_rows(batch_df))
        with temporary(rules.judge(_deduplicate_updates(batch_df))) as validated_df:
            run_concurrently(
                warehouse.spark,
                lambda: _apply_enrollment_versions(transaction, kept(validated_df)),
                lambda: quarantine_invalid_updates(transaction, rules, validated_df),
            )

    return start_streaming_query(
        _with_update_id_counts(updates_df), warehouse, apply_batch, trigger_interval
    )


def stream_rejection_rate(
    updates_df: DataFrame,
    parent_tables: Silver,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the fraction of invalid updates over 7-day sliding windows of the change date."""

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        daily_df = (
            parent_tables.rules(ENROLLMENT, probe=get_data_rows(batch_df))
            .judge(_deduplicate_updates(batch_df))
            .groupBy(F.col("changed_at").cast("date").alias("day"))
            .agg(F.count("*").alias("updates"), F.count("reason").alias("rejected"))
        )
        exploded_df = daily_df.selectExpr(
            "*", f"explode(sequence(0, {WINDOW_DAYS - 1})) AS age"
        )
        windows_df = exploded_df.selectExpr(
            "date_sub(day, age) AS window_start", "updates", "rejected"
        )
        add_to_totals(
            transaction,
            REJECTION_TABLE,
            windows_df,
            ["window_start"],
            _with_rejection_rate,
        )

    return start_streaming_query(
        _with_update_id_counts(updates_df.dropna(subset="changed_at")),
        warehouse,
        apply_batch,
        trigger_interval,
    )


def _with_update_id_counts(updates_df: DataFrame) -> DataFrame:
    return with_key_counts(cast_enrollment_updates(updates_df), "update_id")


def _deduplicate_updates(batch_df: DataFrame) -> DataFrame:
    return get_first_occurrences(
        batch_df, "update_id", ["update_id"], [*UPDATES_SCHEMA.names, "row_no"]
    )


def _apply_enrollment_versions(
    transaction: Transaction, versions_df: DataFrame
) -> None:
    incoming_df = versions_df.select(*ENROLLMENT.columns, *VERSION_SCHEMA.names)
    changelog_df = ENROLLMENTS_STATE.fold(transaction, incoming_df, latest_versions)
    count_exprs = (
        F.expr(f"sum(if(status = '{status}', weight, 0)) AS {status}")
        for status in STATUSES
    )
    deltas_df = changelog_df.groupBy("course_id").agg(*count_exprs)
    add_to_totals(
        transaction, DROPOUT_TABLE, deltas_df, ["course_id"], _with_dropout_rate
    )


def _with_dropout_rate(counts_df: DataFrame) -> DataFrame:
    total_enrollments = F.expr(" + ".join(STATUSES))
    rate = percentage(F.col("dropped"), total_enrollments)
    return counts_df.filter(total_enrollments > 0).withColumn(
        "dropout_rate_percentage", rate
    )


def _with_rejection_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr("*", "rejected / updates AS rejection_rate")
