"""Test the routine refresh and reconciliation of remote reports. All data is synthetic."""

from datetime import date

import pytest
from courselake.plans.gold import GoldLayer, build_gold
from courselake.plans.payment_files import start_increments
from courselake.plans.reconcile import (
    ComparisonResult,
    compare_targets,
    reconcile_targets,
)
from courselake.storage.warehouse import Warehouse
from tests.support import make_df


@pytest.fixture
def remote(spark, tmp_path):
    return GoldLayer(Warehouse(spark, str(tmp_path / "remote")))


def test_reconcile_rewrites_only_mismatched_remote_reports(spark, warehouse, remote):
    def make_report_df(*rows, schema="name string, figure double"):
        return make_df(spark, schema, rows)

    local_df = make_report_df(("a", 0.3), ("a", 0.3), (None, None))
    names = ["equal", "changed", "absent", "reshaped"]
    GoldLayer(warehouse).replace_tables(dict.fromkeys(names, local_df))
    remote.replace_tables(
        {
            "equal": make_report_df((None, None), ("a", 0.1 + 0.2), ("a", 0.3)),
            "changed": make_report_df(
                ("a", 0.3), ("A", 0.3), ("a", 0.30001), (None, None)
            ),
            "reshaped": make_report_df(("a",), schema="name string"),
        }
    )
    local_snapshot_json = warehouse.snapshot().to_json()
    equal_paths = remote.warehouse.snapshot().paths("gold.equal")

    assert reconcile_targets(warehouse, remote, names) == [
        ComparisonResult("equal", True, 3, 3, missing_rows=0, stale_rows=0),
        ComparisonResult("changed", True, 3, 4, missing_rows=1, stale_rows=2),
        ComparisonResult("absent", False, 3, 0, missing_rows=3, stale_rows=0),
        ComparisonResult("reshaped", False, 3, 1, missing_rows=3, stale_rows=1),
    ]
    assert not any(
        comparison.differs for comparison in compare_targets(warehouse, remote, names)
    )
    assert warehouse.snapshot().to_json() == local_snapshot_json
    assert remote.warehouse.snapshot().paths("gold.equal") == equal_paths
