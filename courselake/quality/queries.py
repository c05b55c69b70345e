"""Data quality queries that run on a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession

from courselake.cleaning.tables import CleaningRun, clean_exports
from courselake.entities import PAYMENTS, STUDENTS
from courselake.operators.diff import snapshot_diff
from courselake.quality import accounts, consistency, deliveries, losses
from courselake.sources.exports import read_exports, read_next_students


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, padding, distinct values and length of every raw column."""
    return deliveries.column_profile(read_exports(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patterns of the raw ids, amounts and dates that cleaning cannot parse."""
    return deliveries.unreadable_values(read_exports(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent student and course keys in each raw fact table."""
    return deliveries.dominant_keys(CleaningRun.of_exports(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving attempts by month."""
    return deliveries.late_arrivals(CleaningRun.of_exports(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicate payments and flag where keeping the first lost a valid row."""
    return losses.duplicate_key_conflicts(
        CleaningRun.of_exports(spark, data_dir), PAYMENTS
    )


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each drop rule and those that removing it would recover."""
    return losses.rule_impact(CleaningRun.of_exports(spark, data_dir))


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace fact rows that failed a foreign key check to the rule that dropped their parent."""
    return losses.orphan_causes(CleaningRun.of_exports(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw payment amounts with reported revenue by month."""
    return losses.revenue_reconciliation(CleaningRun.of_exports(spark, data_dir))


def audit_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty violations per rule for manual review."""
    return losses.review_sample(CleaningRun.of_exports(spark, data_dir).audit())


def attempts_without_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned attempts that have no matching enrollment."""
    return consistency.attempts_without_enrollment(
        clean_exports(spark, data_dir, reread=True)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat payments with the same student, course and amount within two days."""
    return consistency.double_charges(clean_exports(spark, data_dir, reread=True))


def near_duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts in the same city whose names are equal or one edit apart."""
    return accounts.near_duplicate_students(clean_exports(spark, data_dir).students)


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that belong to the same person."""
    return accounts.duplicate_account_groups(clean_exports(spark, data_dir).students)


def student_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students added, removed or changed between two cleaned exports."""
    next_silver = CleaningRun.of({STUDENTS: read_next_students(spark, data_dir)}).silver
    return snapshot_diff(
        clean_exports(spark, data_dir).students, next_silver.students, "student_id"
    )
