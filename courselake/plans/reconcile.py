"""Compare local and remote reports row by row, and repair mismatched remote tables."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StructField

from courselake.operators.frames import map_concurrently
from courselake.plans.gold import GoldLayer, Target
from courselake.reports import REPORTS
from courselake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class ComparisonResult:
    """Result of comparing the local and remote copies of a report.

    A changed row counts as both missing and stale in the remote.
    """

    report: str
    has_same_columns: bool
    local_rows: int
    remote_rows: int
    missing_rows: int
    stale_rows: int

    @property
    def differs(self) -> bool:
        return not self.has_same_columns or self.missing_rows + self.stale_rows > 0


def compare_targets(
    warehouse: Warehouse, remote: Target, names: Iterable[str] = REPORTS
) -> list[ComparisonResult]:
    """Compare local and remote tables on all columns, ignoring row order but counting duplicates.

    The comparison is null-safe and rounds numbers to six decimal places. A missing remote table
    is treated as empty. If the schemas differ, no rows are considered to match.
    """
    local = GoldLayer(warehouse)
    return map_concurrently(
        warehouse.spark, lambda name: _compare_report(name, local, remote), names
    )


def reconcile_targets(
    warehouse: Warehouse, remote: Target, names: Iterable[str] = REPORTS
) -> list[ComparisonResult]:
    """Overwrite mismatched remote reports with local copies and return pre-repair comparisons."""
    comparisons = compare_targets(warehouse, remote, names)
    local = GoldLayer(warehouse)
    mismatched_reports = [result.report for result in comparisons if result.differs]
    if mismatched_reports:
        log.warning("Repairing the remote copies of %s", ", ".join(mismatched_reports))
        remote.replace_tables(
            {name: local.read_table(name) for name in mismatched_reports}
        )
    return comparisons


def _compare_report(name: str, local: Target, remote: Target) -> ComparisonResult:
    local_df = local.read_table(name)
    remote_df = remote.read_table(name) if remote.has_table(name) else None
    if remote_df is None or _get_column_types(remote_df) != _get_column_types(local_df):
        counts = local_df.count(), 0 if remote_df is None else remote_df.count()
        return ComparisonResult(name, False, *counts, *counts)

    if "student_id" in local_df.columns:
        # Only student-level reports are large enough to need parallel connections.
        remote_df = remote.read_table(name, split_on="student_id")
    combined_df = _normalize_for_comparison(local_df, True).unionByName(
        _normalize_for_comparison(remote_df, False)
    )
    row_counts = combined_df.groupBy(local_df.columns).agg(
        F.expr("count_if(_is_local) AS _ours"),
        F.expr("count_if(NOT _is_local) AS _theirs"),
    )
    metric_exprs = (
        "_ours",
        "_theirs",
        "greatest(_ours - _theirs, 0)",
        "greatest(_theirs - _ours, 0)",
    )
    totals = row_counts.selectExpr(
        *(f"zeroifnull(sum({expr}))" for expr in metric_exprs)
    )
    return ComparisonResult(name, True, *totals.first())


def _get_column_types(df: DataFrame) -> dict[str, str]:
    """Map column names to types, treating numeric types as one since a database may change them."""
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return {
        name: "number" if name in numeric_columns else dtype
        for name, dtype in df.dtypes
    }


def _normalize_for_comparison(df: DataFrame, is_local: bool) -> DataFrame:
    def normalize_column(field: StructField) -> Column:
        if isinstance(field.dataType, FractionalType):
            return F.round(field.name, _DECIMAL_PLACES).alias(field.name)
        return F.col(field.name)

    return df.select(
        *map(normalize_column, df.schema), F.lit(is_local).alias("_is_local")
    )
