"""Refresh the revenue report incrementally, overwriting only the affected month partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.entities import COURSES, PAYMENTS
from courselake.plans.gold import (
    build_gold,
    is_report_current,
    record_source_versions,
    get_source_versions,
)
from courselake.reports import REPORTS
from courselake.reports.revenue import (
    COURSE_MONTH_KEYS,
    exact_course_revenue,
    format_course_revenue,
)
from courselake.storage.scratch import cached
from courselake.storage.warehouse import Snapshot, Warehouse

_REPORT_NAME = "revenue_per_course"
REPORT_TABLE = f"gold.{_REPORT_NAME}"


def store_revenue_report(warehouse: Warehouse) -> None:
    """Fully recompute the revenue report and write it to gold."""
    build_gold(warehouse, reports={_REPORT_NAME: REPORTS[_REPORT_NAME]})


def refresh_revenue_report(warehouse: Warehouse) -> None:
    """Add payments appended since the last refresh to the report's monthly totals.

    Older payments are not read unless they or the courses have changed, which forces a full
    recompute.
    """
    snapshot = warehouse.snapshot()
    if is_report_current(snapshot, _REPORT_NAME):
        return
    new_payments = _read_new_payments(snapshot)
    if new_payments is None:
        store_revenue_report(warehouse)
        return

    revenue = exact_course_revenue(new_payments, snapshot.read(COURSES.silver_table))
    with warehouse.transaction() as transaction, cached(revenue) as new_revenue:
        affected_months = new_revenue.select(
            F.col("payment_month").alias("touched")
        ).distinct()
        # Doubles preserve cent precision up to ten trillion, so the cast recovers the exact sums.
        decimal_revenue = F.col("total_revenue").cast("decimal(28,2)")
        existing_df = transaction.read(REPORT_TABLE).withColumn(
            "total_revenue", decimal_revenue
        )
        affected_df = existing_df.join(
            affected_months, F.expr("payment_month <=> touched"), "left_semi"
        )
        revenue_sum = F.sum("total_revenue").alias("total_revenue")
        totals = (
            affected_df.unionByName(new_revenue)
            .groupBy(COURSE_MONTH_KEYS)
            .agg(revenue_sum)
        )
        updated_df = format_course_revenue(totals)
        transaction.replace_partitions(REPORT_TABLE, updated_df, F.col("payment_month"))
        record_source_versions(
            transaction, _REPORT_NAME, get_source_versions(snapshot, _REPORT_NAME)
        )


def read_revenue_report(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(REPORT_TABLE)


def _read_new_payments(snapshot: Snapshot) -> DataFrame | None:
    versions = get_source_versions(snapshot, _REPORT_NAME)
    if versions.get(COURSES.silver_table) != snapshot.version(COURSES.silver_table):
        return None
    return snapshot.appended_since(
        PAYMENTS.silver_table, versions[PAYMENTS.silver_table]
    )
