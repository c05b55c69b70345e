"""Merge the enrollment change feed into silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from courselake.cleaning.tables import Silver, cast_enrollment_updates
from courselake.entities import ENROLLMENT
from courselake.operators.dedup import keep_first
from courselake.operators.frames import run_concurrently
from courselake.operators.rules import RuleSet, kept
from courselake.storage.scratch import (
    cached,
    materialize_with_metrics,
    release,
    temporary,
)
from courselake.storage.warehouse import Transaction, Warehouse

QUARANTINE_TABLE = "audit.rejected_updates"
# The highest version of an enrollment takes precedence. Nulls sort lowest, so any update
# supersedes a row from a full build, where both version columns are null.
VERSION_SCHEMA = (
    StructType().add("changed_at", TimestampNTZType()).add("update_id", LongType())
)


def merge_enrollment_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert the latest valid update for each enrollment.

    Rows are versioned, so the merge is idempotent and independent of batching and arrival order.
    Invalid updates are skipped and quarantined with their rejection reason. Matching scans only
    the target's ID and version columns, and only files containing a replaced row are rewritten.
    """
    with warehouse.transaction() as transaction:
        transaction.add_columns(ENROLLMENT.silver_table, VERSION_SCHEMA)
        typed_df = cast_enrollment_updates(updates)
        rules = Silver.stored(transaction).rules(ENROLLMENT, probe=typed_df)
        with cached(rules.judge(typed_df)) as validation_results:
            run_concurrently(
                warehouse.spark,
                lambda: _upsert_enrollments(transaction, kept(validation_results)),
                lambda: quarantine_invalid_updates(
                    transaction,
                    rules,
                    _exclude_quarantined(transaction, validation_results),
                ),
            )


def latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest version of each enrollment."""
    return keep_first(
        rows, ["enrollment_id"], [F.desc(name) for name in VERSION_SCHEMA.names]
    )


def quarantine_invalid_updates(
    transaction: Transaction, rules: RuleSet, validation_results: DataFrame
) -> None:
    """Quarantine each distinct invalid update with its rejection reason and its row as JSON."""
    rejected_df = rules.audit(
        validation_results, ["update_id", "changed_at"]
    ).distinct()
    transaction.ensure({QUARANTINE_TABLE: rejected_df.schema})
    transaction.append(QUARANTINE_TABLE, rejected_df)


def _exclude_quarantined(
    transaction: Transaction, validation_results: DataFrame
) -> DataFrame:
    if QUARANTINE_TABLE not in transaction:
        return validation_results
    quarantined_ids = transaction.read(QUARANTINE_TABLE).select("update_id")
    return validation_results.join(quarantined_ids, "update_id", "left_anti")


def _upsert_enrollments(transaction: Transaction, updates: DataFrame) -> None:
    table = ENROLLMENT.silver_table
    key = ENROLLMENT.key
    latest_updates, id_bounds = materialize_with_metrics(
        latest_versions(updates.select(transaction.schema(table).names)),
        low=F.min(key),
        high=F.max(key),
    )
    # A literal range filter is pushed down to the Parquet scan, skipping files outside the range.
    target_df = transaction.read_located(table).filter(
        F.col(key).between(id_bounds["low"], id_bounds["high"])
    )
    version = F.struct(*VERSION_SCHEMA.names)
    target_versions = target_df.select(key, version.alias("rival"), "file_name")
    matched_versions = target_versions.join(latest_updates, key, "left_semi")
    newer_updates = latest_updates.join(matched_versions, key, "left").filter(
        F.isnull("rival") | (version > F.col("rival"))
    )
    with temporary(newer_updates.drop("rival")) as upserts:
        affected_file_rows = upserts.select("file_name").distinct().collect()
        files = transaction.files_named(
            table, (row.file_name for row in affected_file_rows)
        )
        unchanged_df = transaction.read(table, files).join(upserts, key, "left_anti")
        transaction.replace_files(
            table, files, unchanged_df.unionByName(upserts.drop("file_name"))
        )
    release(latest_updates)
