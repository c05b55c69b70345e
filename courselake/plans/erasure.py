"""Erase student records from the silver and audit tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import typed
from courselake.entities import FACTS, STUDENTS
from courselake.operators.frames import map_concurrently
from courselake.operators.skew import skew_aware_join
from courselake.plans.upsert import QUARANTINE_TABLE
from courselake.storage.audit import AUDIT_TABLE
from courselake.storage.scratch import temporary
from courselake.storage.warehouse import Transaction, Warehouse

# Maps each table that references students to its row ID column.
_ROW_ID_COLUMNS = {
    **{entity.silver_table: entity.key for entity in (STUDENTS, *FACTS)},
    AUDIT_TABLE: "id",
    QUARANTINE_TABLE: "update_id",
}


@dataclass(frozen=True)
class DeletionResult:
    """Number of rows deleted from one table."""

    table: str
    deleted_rows: int


def find_removed_students(
    earlier_export: DataFrame, later_export: DataFrame
) -> DataFrame:
    """Return student IDs present in the earlier raw export but absent from the later one.

    An ID counts as present even if its row is invalid.
    """
    earlier_ids, later_ids = (
        typed(export, STUDENTS).select("student_id")
        for export in (earlier_export, later_export)
    )
    return (
        earlier_ids.distinct()
        .join(later_ids.distinct(), "student_id", "left_anti")
        .dropna()
    )


def erase_students(warehouse: Warehouse, students: DataFrame) -> list[DeletionResult]:
    """Delete the given students, their facts and their audit rows in a single transaction.

    They are removed from reports at the next gold build. The replaced data files are no longer
    referenced, but stay on disk until a retention job deletes ``warehouse.retired_paths()``.
    """
    distinct_ids = students.select("student_id").distinct()
    with warehouse.transaction() as transaction, temporary(distinct_ids) as ids:
        tables = [name for name in _ROW_ID_COLUMNS if name in transaction]
        return map_concurrently(
            warehouse.spark,
            lambda name: _delete_student_rows(transaction, name, ids),
            tables,
        )


def _delete_student_rows(
    transaction: Transaction, table: str, ids: DataFrame
) -> DeletionResult:
    """Scan only student IDs to find the affected files, then rewrite them without the students."""
    # Pre-aggregate to one row per student and file so that a shared account does not cause skew.
    grouped = _with_student_id(transaction.read_located(table)).groupBy(
        "file_name", "student_id"
    )
    matched_counts = grouped.count().join(ids, "student_id", "left_semi")
    counts_by_file = dict(matched_counts.groupBy("file_name").sum("count").collect())
    if counts_by_file:
        files = transaction.files_named(table, counts_by_file)
        df = _with_student_id(transaction.read(table, files))
        retained_df = skew_aware_join(
            df, ids, ["student_id"], "left_anti", spread_by=[_ROW_ID_COLUMNS[table]]
        )
        transaction.replace_files(table, files, retained_df)
    return DeletionResult(table, sum(counts_by_file.values()))


def _with_student_id(df: DataFrame) -> DataFrame:
    if "student_id" in df.columns:
        return df
    return df.withColumn(
        "student_id", F.from_json("rejected_data", "student_id long").student_id
    )
