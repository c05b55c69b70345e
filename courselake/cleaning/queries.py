"""Entry points for the audit trail and individual cleaning steps on a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.cleaning.rulebook import value_rules
from courselake.cleaning.tables import CleaningRun, compute_rule_hits
from courselake.entities import ASSESSMENT, DIMENSIONS, ENTITIES, ID_TYPE, PAYMENTS
from courselake.operators.coercion import (
    coerce_types,
    find_date_columns,
    normalize_dates,
)
from courselake.operators.dedup import keep_first
from courselake.operators.frames import union_by_name
from courselake.operators.rules import summarize_hits
from courselake.sources.exports import read_export, read_exports


def audit_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every violation of the 23 rules, with its reason and the offending row as JSON."""
    return compute_rule_hits(read_exports(spark, data_dir))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per table and reason, including repairs."""
    return summarize_hits(audit_rejections(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw payment's ids and amount to numeric types; unparseable values become null."""
    payments = CleaningRun.of_exports(spark, data_dir).typed(PAYMENTS)
    return payments.select("row_no", "payment_id", "student_id", "course_id", "amount")


def normalize_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of all date columns as ISO strings; unparseable values become null."""
    return union_by_name(
        normalize_dates(read_export(spark, data_dir, entity), [column]).select(
            F.lit(entity.name).alias("table_name"),
            "row_no",
            F.lit(column).alias("column_name"),
            F.col(column).alias("date_text"),
        )
        for entity in ENTITIES
        for column in find_date_columns(entity.columns)
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate attempts by numeric id, keeping the first row; other columns stay raw strings."""
    attempts = coerce_types(
        read_export(spark, data_dir, ASSESSMENT), {"assessment_id": ID_TYPE}
    )
    return keep_first(attempts, ["assessment_id"], ["row_no"])


def repair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every email, name and category after repair, and whether its rule flagged it."""
    cleaning_run = CleaningRun.of_exports(spark, data_dir)
    return union_by_name(
        cleaning_run.typed(entity).select(
            F.lit(column).alias("column_name"),
            "row_no",
            repaired.alias("repaired"),
            rule.broken.alias("flagged"),
        )
        for entity in DIMENSIONS
        for rule in value_rules(entity)
        for column, repaired in rule.repair.items()
    )
