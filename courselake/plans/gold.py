"""Compute reports from stored silver tables and publish them locally and to a remote target."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.cleaning.tables import Silver
from courselake.entities import Entity
from courselake.operators.frames import map_concurrently
from courselake.reports import REPORTS, Report
from courselake.reports.students import spend_only
from courselake.storage.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

# Partition by month so that an incremental refresh can overwrite individual months.
_PARTITION_COLUMNS = {"revenue_per_course": "payment_month"}
# Reports derived from the stored output of a base report when both are built together.
_DERIVED_REPORTS = {
    REPORTS["total_spending_per_student"]: (
        REPORTS["top_students_by_spending"],
        spend_only,
    )
}


class Target(Protocol):
    """A store that reports are published to, such as a ``Database`` or a ``GoldLayer``."""

    def check_reachable(self) -> None: ...

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, int]: ...

    def has_table(self, name: str) -> bool: ...

    def read_table(self, name: str, split_on: str | None = None) -> DataFrame: ...


@dataclass(frozen=True)
class GoldLayer:
    """Publish target backed by a warehouse's gold layer. Tables are replaced in one transaction."""

    warehouse: Warehouse

    def check_reachable(self) -> None:
        with self.warehouse.files.temporary_folder(self.warehouse.root):
            log.info("%s accepts writes", self.warehouse.root)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        with self.warehouse.transaction() as transaction:
            counts = map_concurrently(
                self.warehouse.spark,
                lambda name: transaction.replace(f"gold.{name}", tables[name]),
                tables,
            )
        return dict(zip(tables, counts))

    def has_table(self, name: str) -> bool:
        return f"gold.{name}" in self.warehouse.snapshot()

    def read_table(self, name: str, split_on: str | None = None) -> DataFrame:
        """Read a report. ``split_on`` is ignored because Parquet reads are already parallel."""
        return self.warehouse.read(f"gold.{name}")


@dataclass(frozen=True)
class PublishResult:
    """Number of rows written for one report to the ``local`` or ``remote`` target."""

    report: str
    target: str
    row_count: int


def build_gold(
    warehouse: Warehouse,
    remote: Target | None = None,
    reports: Mapping[str, Report] = REPORTS,
) -> list[PublishResult]:
    """Overwrite each report's data and schema, first locally and then in ``remote``.

    Each report is computed once, and the stored local table is copied to the remote. Errors
    propagate to the caller; rerunning completes the build.
    """
    with warehouse.transaction() as transaction:
        counts = _store_reports(transaction, reports)
    return _log_publish_results(counts, "local") + _publish_to_remote(
        warehouse, remote, reports
    )


def refresh_gold(
    warehouse: Warehouse,
    remote: Target | None = None,
    reports: Mapping[str, Report] = REPORTS,
) -> list[PublishResult]:
    """Rebuild reports whose silver sources changed, and publish pending reports to ``remote``.

    Source versions and publish status are tracked in each report's metadata, so rerunning
    completes an interrupted refresh.
    """
    snapshot = warehouse.snapshot()
    stale = {
        name: report
        for name, report in reports.items()
        if not is_report_current(snapshot, name)
    }
    local_results = build_gold(warehouse, reports=stale)
    snapshot = warehouse.snapshot()
    unpublished = [
        name for name in reports if not snapshot.notes(f"gold.{name}").get("is_sent")
    ]
    return local_results + _publish_to_remote(warehouse, remote, unpublished)


def get_source_versions(snapshot: Snapshot, name: str) -> dict[str, str]:
    """Return the version of each silver table that a stored report was computed from."""
    return (
        snapshot.notes(f"gold.{name}").get("sources", {})
        if f"gold.{name}" in snapshot
        else {}
    )


def is_report_current(snapshot: Snapshot, name: str) -> bool:
    versions = get_source_versions(snapshot, name)
    return bool(versions) and all(
        snapshot.version(table) == versions[table] for table in versions
    )


def record_source_versions(
    transaction: Transaction, name: str, tables: Iterable[str]
) -> None:
    """Record the current versions of a report's source tables and mark it as unpublished."""
    versions = {table: transaction.version(table) for table in tables}
    transaction.notes(f"gold.{name}").update(sources=versions, is_sent=False)


def _store_reports(
    transaction: Transaction, reports: Mapping[str, Report]
) -> dict[str, int]:
    silver = Silver.stored(transaction)
    report_names = {report: name for name, report in reports.items()}

    def build_report(name: str) -> int:
        source_tables = set()

        def read_and_track(entity: Entity) -> DataFrame:
            source_tables.add(entity.silver_table)
            return silver.table(entity)

        return _store_report(
            transaction, name, reports[name](Silver(read_and_track)), source_tables
        )

    derived_reports = {
        report_names[report]: (report_names[base_report], transform)
        for report, (base_report, transform) in _DERIVED_REPORTS.items()
        if report in report_names and base_report in report_names
    }
    base_names = [name for name in reports if name not in derived_reports]
    counts = dict(
        zip(base_names, map_concurrently(transaction.spark, build_report, base_names))
    )
    for name, (base_name, transform) in derived_reports.items():
        df = transform(transaction.read(f"gold.{base_name}"))
        counts[name] = _store_report(
            transaction, name, df, get_source_versions(transaction, base_name)
        )
    return {name: counts[name] for name in reports}


def _store_report(
    transaction: Transaction, name: str, df: DataFrame, source_tables: Iterable[str]
) -> int:
    table = f"gold.{name}"
    if _PARTITION_COLUMNS.get(name) in df.columns:
        transaction.clear(table, df.schema)
        count = transaction.replace_partitions(
            table, df, F.col(_PARTITION_COLUMNS[name])
        )
    else:
        count = transaction.replace(table, df)
    record_source_versions(transaction, name, source_tables)
    return count


def _publish_to_remote(
    warehouse: Warehouse, remote: Target | None, names: Iterable[str]
) -> list[PublishResult]:
    if remote is None:
        return []
    with warehouse.transaction() as transaction:
        counts = remote.replace_tables(
            {name: transaction.read(f"gold.{name}") for name in names}
        )
        for name in counts:
            transaction.notes(f"gold.{name}")["is_sent"] = True
    return _log_publish_results(counts, "remote")


def _log_publish_results(counts: Mapping[str, int], target: str) -> list[PublishResult]:
    for name, count in counts.items():
        log.info("Wrote %d rows of %s to the %s target", count, name, target)
    return [PublishResult(name, target, count) for name, count in counts.items()]
