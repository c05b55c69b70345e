"""Test jobs that update silver tables in place. All feeds and files are synthetic."""

from datetime import date, datetime

import pytest

from courselake.cleaning.tables import CleaningRun
from courselake.entities import ENROLLMENT, ENTITIES, PAYMENTS, STUDENTS
from courselake.plans import payment_files, revenue_refresh
from courselake.plans.erasure import erase_students
from courselake.plans.payment_files import load_increment, start_increments
from courselake.plans.replay import recover_orphans
from courselake.plans.upsert import QUARANTINE_TABLE, merge_enrollment_updates
from courselake.quality.turnover import fault_turnover
from courselake.sources.exports import FILES_SCHEMA, UPDATES_SCHEMA
from courselake.storage.audit import AUDIT_TABLE, append_audit
from tests.samples import CLEAN_ROWS, PAYMENTS_HEADER, UPDATES
from tests.support import (
    make_df,
    make_raw_table,
    make_raw_tables,
    collect_sorted,
    make_silver,
)


@pytest.fixture
def stored(spark, warehouse):
    silver = make_silver(spark, CLEAN_ROWS)
    with warehouse.transaction() as transaction:
        for entity in ENTITIES:
            transaction.replace(entity.silver_table, silver.table(entity).coalesce(1))
    return warehouse


def files(spark, *contents):
    """Build a DataFrame of payment files whose IDs decrease in arrival order."""
    rows = [
        (
            100 - day,
            "payments.csv",
            datetime(2026, 1, day),
            f"{PAYMENTS_HEADER}\n{content}",
        )
        for day, content in enumerate(contents, start=1)
    ]
    return make_df(spark, FILES_SCHEMA.toDDL(), rows)


@pytest.mark.parametrize(
    "batches",
    [[UPDATES], [UPDATES[3:], UPDATES[:3], UPDATES]],
    ids=["at once", "shuffled, twice"],
)
def test_upsert_applies_latest_valid_update(spark, stored, batches):
    for batch in batches:
        merge_enrollment_updates(stored, make_df(spark, UPDATES_SCHEMA.toDDL(), batch))
    merged_df = stored.read(ENROLLMENT.silver_table)
    assert collect_sorted(
        merged_df, "enrollment_id", "course_id", "status", "update_id"
    ) == [
        (100, 10, "completed", 1),
        (101, 10, "active", None),
        (102, 12, "dropped", None),
        (103, 12, "active", 5),
        (104, 12, "dropped", 6),
        (105, 13, "active", 8),
    ]
    quarantined = collect_sorted(stored.read(QUARANTINE_TABLE), "update_id", "reason")
    assert quarantined == [(7, "Invalid status enum")]


def test_single_row_change_rewrites_only_affected_file(spark, stored):
    table = ENROLLMENT.silver_table
    with stored.transaction() as transaction:
        transaction.replace(
            table, transaction.read(table).repartitionByRange(5, "enrollment_id")
        )
    original_files = set(stored.snapshot().data_files(table))

    merge_enrollment_updates(
        stored, make_df(spark, UPDATES_SCHEMA.toDDL(), UPDATES[:1])
    )
    after_merge = stored.snapshot()
    erase_students(stored, make_df(spark, "student_id long", [(3,)]))
    after_erasure = stored.snapshot()

    assert [
        len(original_files & set(snapshot.data_files(table)))
        for snapshot in (after_merge, after_erasure)
    ] == [4, 3]
    assert original_files - set(
        after_erasure.data_files(table)
    ) == original_files & set(stored.retired_paths())
    assert after_erasure.paths(PAYMENTS.silver_table) == after_merge.paths(
        PAYMENTS.silver_table
    )
    assert collect_sorted(after_erasure.read(table), "enrollment_id", "status") == [
        (100, "completed"),
        (101, "active"),
        (102, "dropped"),
        (103, "dropped"),
    ]


def test_violations_are_matched_by_record_id_between_any_two_runs(spark, warehouse):
    exports = {
        datetime(2026, 1, 1): ["1", "2", "x"],
        datetime(2026, 2, 1): ["9"],
        datetime(2026, 3, 1): ["y", "4", "3", "2.0"],
    }
    for run_ts, ids in exports.items():
        raw_df = make_raw_table(
            spark,
            STUDENTS,
            [(student_id, "Al", "al@example.com", "", None) for student_id in ids],
        )
        with warehouse.transaction() as transaction:
            append_audit(
                transaction, CleaningRun.of({STUDENTS: raw_df}).audit(STUDENTS), run_ts
            )
    first_run_ts, _, last_run_ts = exports
    assert collect_sorted(
        fault_turnover(warehouse.read(AUDIT_TABLE), first_run_ts, last_run_ts)
    ) == [
        ("students", "Missing city", 2, 1, 1),
        ("students", "Non-numeric student_id", 0, 1, 0),
    ]


def test_incremental_load_appends_only_valid_first_occurrences(
    spark, stored, monkeypatch
):
    with pytest.raises(RuntimeError, match="start_increments"):
        load_increment(stored, files(spark))
    previously_rejected = [
        (310, 1, 10, "ten", None, "Cash"),
        ("?", 1, 10, 60, None, "Cash"),
    ]
    start_increments(
        stored,
        make_raw_table(spark, PAYMENTS, CLEAN_ROWS[PAYMENTS] + previously_rejected),
    )
    duplicates_csv = "300,1,10,70,,Cash\n310,1,10,70,,Cash\n??,1,10,70,,Cash"
    first_csv = f"{duplicates_csv}\n320,1,10,1,,Cash\n321,1,10,71,,upi"
    later_csvs = [
        "320,1,10,72,,Cash\n322,1,10,73,,Cash",
        "322.0,1,10,74,,Cash",
        '323,1,10,75,,"Cash',
    ]
    assert load_increment(stored, files(spark, first_csv)) == 1

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(payment_files, "log_files", lambda *_: 1 / 0)
        load_increment(stored, files(spark, first_csv, *later_csvs))
    assert load_increment(stored, files(spark, first_csv, *later_csvs)) == 1
    start_increments(stored)
    assert load_increment(stored, files(spark, first_csv, *later_csvs)) == 0

    payments = collect_sorted(
        stored.read(PAYMENTS.silver_table), "payment_id", "amount", "file_id"
    )
    assert payments[0] == (300, 100, None)
    assert payments[4:] == [(321, 71, 99), (322, 73, 98)]
    assert collect_sorted(stored.read(AUDIT_TABLE), "reason") == [
        ("Amount out of range [50,500]",)
    ]
    failed_files_df = stored.read(payment_files.SILVER_FILE_LOG).filter(
        "status = 'failed'"
    )
    assert collect_sorted(failed_files_df, "file_id") == [(96,)]


def test_revenue_refresh_rewrites_only_affected_month_partitions(spark, stored):
    start_increments(stored, make_raw_table(spark, PAYMENTS, CLEAN_ROWS[PAYMENTS]))
    revenue_refresh.store_revenue_report(stored)
    original_paths = set(stored.snapshot().paths(revenue_refresh.REPORT_TABLE))
    load_increment(
        stored, files(spark, "320,1,12,50.10,,Cash\n321,1,10,70,2024-05-09,Cash")
    )

    revenue_refresh.refresh_revenue_report(stored)
    after_refresh = stored.snapshot()
    revenue_refresh.refresh_revenue_report(stored)

    assert stored.snapshot().to_json() == after_refresh.to_json()
    assert collect_sorted(revenue_refresh.read_revenue_report(stored)) == [
        ("Art", "design", 110.10, None),
        ("SQL", "data", 70, date(2024, 5, 1)),
        ("SQL", "data", 650, date(2024, 1, 1)),
    ]
    (unchanged_path,) = original_paths & set(
        after_refresh.paths(revenue_refresh.REPORT_TABLE)
    )
    assert unchanged_path.endswith("2024-01-01")


def test_replay_recovers_each_orphan_once_without_precision_loss(spark, warehouse):
    max_long = 2**63 - 1
    payments = [
        (max_long, 9, 10, "99.99", None, " upi"),
        (2, 9, 99, 60, None, "Cash"),
        (3, 9, 10, 1, None, "Cash"),
    ]
    violations_df = CleaningRun.of(
        make_raw_tables(spark, {**CLEAN_ROWS, PAYMENTS: payments})
    ).audit(PAYMENTS)
    for _ in range(2):
        with warehouse.transaction() as transaction:
            append_audit(transaction, violations_df)
    updated_silver = make_silver(
        spark, {**CLEAN_ROWS, STUDENTS: [(9, "New", None, "Oslo", None)]}
    )
    (recovered,) = collect_sorted(
        recover_orphans(warehouse.read(AUDIT_TABLE), PAYMENTS, updated_silver)
    )
    assert tuple(map(str, recovered)) == (
        str(max_long),
        "9",
        "10",
        "99.99",
        "None",
        "Upi",
    )
