"""Run the ETL pipeline as a full refresh from CSV files or incrementally from new deliveries."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.frames import create_small_df, union_by_name
from courselake.plans.bronze import BRONZE_SCHEMAS, Load, load_bronze
from courselake.plans.gold import PublishResult, Target, build_gold, refresh_gold
from courselake.plans.payment_files import load_increment, start_increments
from courselake.plans.revenue_refresh import refresh_revenue_report
from courselake.plans.silver import SILVER_SCHEMAS, Tally, build_silver
from courselake.plans.upsert import merge_enrollment_updates
from courselake.reports import REPORTS
from courselake.storage.warehouse import Snapshot, Warehouse

# Business data tables written by a full refresh.
REFRESHED_TABLES = [
    *BRONZE_SCHEMAS,
    *SILVER_SCHEMAS,
    *(f"gold.{name}" for name in REPORTS),
]


@dataclass(frozen=True)
class EtlResult:
    """Per-layer results of one ETL run."""

    bronze: list[Load]
    silver: list[Tally]
    gold: list[PublishResult]


def run_etl(input_dir: str, warehouse: Warehouse, remote: Target | None) -> EtlResult:
    """Fully refresh bronze, silver and gold, building each layer from the stored upstream data.

    Missing or malformed files are reported and skipped. Each layer commits independently, so an
    interrupted refresh can be completed by rerunning it.
    """
    if remote is None:
        raise ValueError("The remote target is not configured")
    ensure_tables(warehouse)
    bronze_results = load_bronze(warehouse, input_dir)
    silver_results = build_silver(warehouse)
    remote.check_reachable()
    return EtlResult(bronze_results, silver_results, build_gold(warehouse, remote))


def run_incremental_etl(
    files: DataFrame, updates: DataFrame, warehouse: Warehouse, remote: Target | None
) -> list[PublishResult]:
    """Load new payment files and enrollment updates into silver, then publish the reports.

    Failed files are reported and skipped. Only reports that depend on a changed table are
    refreshed. Each step commits independently and tracks its progress, so rerunning resumes an
    interrupted run and is a no-op after a successful one.
    """
    if remote is None:
        raise ValueError("The remote target is not configured")
    start_increments(warehouse)
    load_increment(warehouse, files)
    merge_enrollment_updates(warehouse, updates)
    remote.check_reachable()
    return refresh_reports(warehouse, remote)


def refresh_reports(warehouse: Warehouse, remote: Target | None) -> list[PublishResult]:
    """Refresh stale reports from silver, updating the revenue report incrementally by month."""
    refresh_revenue_report(warehouse)
    return refresh_gold(warehouse, remote)


def ensure_tables(warehouse: Warehouse) -> None:
    """Create empty bronze, silver and audit tables if they do not exist."""
    with warehouse.transaction() as transaction:
        transaction.ensure({**BRONZE_SCHEMAS, **SILVER_SCHEMAS})


def count_table_rows(
    snapshot: Snapshot, names: Iterable[str] | None = None
) -> DataFrame:
    """Return the layer, table_name and row_count of the given tables (all by default)."""
    names = list(names or snapshot.names())
    dfs = [
        snapshot.read(name).selectExpr(f"'{name}' AS name", "1L AS rows")
        for name in names
    ]
    zero_counts = create_small_df(
        snapshot.spark,
        [{"name": name, "rows": 0} for name in names],
        "name string, rows long",
    )
    row_counts = (
        union_by_name([*dfs, zero_counts])
        .groupBy("name")
        .agg(F.sum("rows").alias("row_count"))
    )
    return row_counts.selectExpr(
        "split_part(name, '.', 1) AS layer",
        "split_part(name, '.', 2) AS table_name",
        "row_count",
    )
