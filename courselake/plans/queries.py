"""Dry-run the write jobs against a directory of raw exports.

Each job runs in a new scratch warehouse and reads back its result. Live tables are not modified.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from courselake.cleaning.tables import CleaningRun, Silver, compute_rule_hits
from courselake.entities import (
    ASSESSMENT,
    COURSES,
    DIMENSIONS,
    ENROLLMENT,
    ENTITIES,
    FACTS,
    PAYMENTS,
    STUDENT_COURSE_KEYS,
    STUDENTS,
    Entity,
)
from courselake.operators.frames import map_concurrently, create_small_df, union_by_name
from courselake.plans import erasure, etl, gold, payment_files, revenue_refresh
from courselake.plans.bronze import load_bronze_strictly
from courselake.plans.replay import recover_orphans
from courselake.plans.upsert import merge_enrollment_updates
from courselake.quality.turnover import fault_turnover
from courselake.reports import REPORTS
from courselake.reports.custom import (
    REVENUE_PER_CITY,
    make_sql_report,
    find_referenced_tables,
)
from courselake.sources.exports import (
    read_enrollment_updates,
    read_export,
    read_exports,
    read_next_students,
    read_payment_files,
)
from courselake.storage.audit import AUDIT_TABLE, append_audit
from courselake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_REVENUE_COLUMNS = ("total_revenue", "total_monthly_revenue", "total_spent")


def build_gold(
    spark: SparkSession, data_dir: str, remote: gold.Target | None = None
) -> DataFrame:
    """Publish all reports to both targets and return row counts and revenue per report and target.

    ``remote`` defaults to a second scratch warehouse.
    """
    warehouse = build_scratch_silver(spark, data_dir)
    remote = remote or gold.GoldLayer(Warehouse.scratch(spark))
    gold.build_gold(warehouse, remote)

    def build_revenue_expr(df: DataFrame) -> str:
        column = next((name for name in _REVENUE_COLUMNS if name in df.columns), "NULL")
        return f"CAST({column} AS decimal(28,2))"

    return _summarize_published_reports(
        warehouse, remote, build_revenue_expr
    ).withColumnRenamed("total", "revenue")


def custom_sql_report(
    spark: SparkSession,
    data_dir: str,
    name: str = "revenue_per_city",
    statement: str = REVENUE_PER_CITY,
) -> DataFrame:
    """Write a custom SQL report to gold like a built-in report, and read it back."""
    warehouse = build_scratch_silver(
        spark, data_dir, *find_referenced_tables(statement)
    )
    gold.build_gold(warehouse, reports={name: make_sql_report(statement)})
    return gold.GoldLayer(warehouse).read_table(name)


def audit_append(
    spark: SparkSession,
    data_dir: str,
    first_run_ts: datetime = datetime(2026, 1, 1),
    next_run_ts: datetime = datetime(2026, 4, 1),
) -> DataFrame:
    """Clean two consecutive student exports in separate runs and return the audit history."""
    warehouse = Warehouse.scratch(spark)
    runs = [
        (first_run_ts, read_export(spark, data_dir, STUDENTS)),
        (next_run_ts, read_next_students(spark, data_dir)),
    ]
    for run_ts, students in runs:
        with warehouse.transaction() as transaction:
            append_audit(
                transaction,
                CleaningRun.of({STUDENTS: students}).audit(STUDENTS),
                run_ts,
            )
    return warehouse.read(AUDIT_TABLE)


def audit_fault_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, persistent and resolved rule violations after loading the next student export."""
    warehouse = Warehouse.scratch(spark)
    raw_tables = read_exports(spark, data_dir)
    runs = {
        datetime(2026, 1, 1): raw_tables,
        datetime(2026, 4, 1): {
            **raw_tables,
            STUDENTS: read_next_students(spark, data_dir),
        },
    }
    for run_ts, tables in runs.items():
        with warehouse.transaction() as transaction:
            append_audit(transaction, compute_rule_hits(tables), run_ts)
    return fault_turnover(warehouse.read(AUDIT_TABLE), *runs)


def audit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned payments recovered from the audit table using the next student export."""
    warehouse = Warehouse.scratch(spark)
    raw_tables = read_exports(spark, data_dir)
    with warehouse.transaction() as transaction:
        append_audit(transaction, CleaningRun.of(raw_tables).audit(PAYMENTS))
    next_run = CleaningRun.of(
        {**raw_tables, STUDENTS: read_next_students(spark, data_dir)}
    )
    return recover_orphans(warehouse.read(AUDIT_TABLE), PAYMENTS, next_run.silver)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payment files into bronze and return one row per record of each accepted file."""
    warehouse = Warehouse.scratch(spark)
    payment_files.ingest_files(warehouse, read_payment_files(spark, data_dir))
    return warehouse.read(payment_files.RECORDS_TABLE)


def enrollment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed and return each enrollment with its last applied update ID."""
    warehouse = build_scratch_silver(spark, data_dir, ENROLLMENT)
    merge_enrollment_updates(warehouse, read_enrollment_updates(spark, data_dir))
    return warehouse.read(ENROLLMENT.silver_table).drop("changed_at")


def incremental_payment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payment files into silver and return the added payments with their source file IDs."""
    warehouse = _prepare_incremental_warehouse(spark, data_dir)
    payment_files.load_backlog(
        warehouse, read_payment_files(spark, data_dir), increments=2
    )
    return warehouse.read(PAYMENTS.silver_table).filter("file_id IS NOT NULL")


def incremental_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payment files and return the incrementally refreshed revenue report."""
    warehouse = _prepare_incremental_warehouse(spark, data_dir)
    revenue_refresh.store_revenue_report(warehouse)
    payment_files.load_increment(warehouse, read_payment_files(spark, data_dir))
    revenue_refresh.refresh_revenue_report(warehouse)
    return revenue_refresh.read_revenue_report(warehouse)


def build_scratch_silver(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> Warehouse:
    """Build a scratch warehouse with cleaned dimensions and the given facts (all by default)."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        cleaning_run = CleaningRun(
            partial(read_export, spark, data_dir), Silver.stored(transaction)
        )

        def write_table(entity: Entity) -> None:
            transaction.replace(entity.silver_table, cleaning_run.silver.table(entity))

        map_concurrently(spark, write_table, DIMENSIONS)
        map_concurrently(
            spark,
            write_table,
            [fact for fact in FACTS if fact in entities or not entities],
        )
    return warehouse


def _prepare_incremental_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = build_scratch_silver(spark, data_dir, PAYMENTS)
    payment_files.start_increments(warehouse, read_export(spark, data_dir, PAYMENTS))
    return warehouse


def _summarize_published_reports(
    warehouse: Warehouse,
    remote: gold.Target,
    build_metric_expr: Callable[[DataFrame], str],
) -> DataFrame:
    """Return the ``row_count`` and the ``total`` of a SQL expression per report and target."""
    targets = {"local": gold.GoldLayer(warehouse), "remote": remote}
    tables = [
        {"report": name, "target": label} for label in targets for name in REPORTS
    ]
    metric_dfs = [
        create_small_df(warehouse.spark, tables, "report string, target string")
    ]
    for table in tables:
        df = targets[table["target"]].read_table(table["report"])
        labels = (f"'{value}' AS {name}" for name, value in table.items())
        metric_dfs.append(
            df.selectExpr(
                *labels, "true AS stored", f"{build_metric_expr(df)} AS figure"
            )
        )
    return (
        union_by_name(metric_dfs)
        .groupBy("report", "target")
        .agg(
            F.count("stored").alias("row_count"),
            F.sum("figure").cast("double").alias("total"),
        )
    )
