"""Streaming tests that stop the query after each batch. All input data is synthetic."""

from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import DataFrameReader

from courselake.entities import ASSESSMENT, ENROLLMENT, FACTS, PAYMENTS
from courselake.plans.payment_files import BRONZE_FILE_LOG, RECORDS_TABLE
from courselake.plans.upsert import QUARANTINE_TABLE
from courselake.sources.exports import FILES_SCHEMA, UPDATES_SCHEMA
from courselake.sources.streams import (
    enrollment_update_stream,
    payment_file_stream,
    raw_stream,
)
from courselake.storage.audit import AUDIT_TABLE
from courselake.storage.files import FileSystem
from courselake.streaming import followers, runner, state, updates
from courselake.streaming.facts import stream_facts
from courselake.streaming.files import stream_file_ingest
from tests.samples import CLEAN_ROWS, PAYMENTS_HEADER, UPDATES
from tests.support import make_df, make_raw_table, collect_sorted, make_silver


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that appends a DataFrame to a named input directory and returns its path."""

    def append_batch(name, df):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return append_batch


@pytest.fixture
def run_facts(spark, warehouse, deliver):
    """Provide a helper that writes a raw fact batch and runs the cleaning stream to completion."""
    parent_tables = make_silver(spark, CLEAN_ROWS)
    start_row_numbers = iter(range(1, 10_000, 100))

    def run_batch(batch, *follower_fns):
        streams = {}
        for entity, rows in batch.items():
            input_dir = deliver(
                entity.name,
                make_raw_table(spark, entity, rows, next(start_row_numbers)),
            )
            streams[entity] = raw_stream(spark, input_dir, entity)
        stream_facts(
            streams, parent_tables, warehouse, *follower_fns
        ).awaitTermination()

    return run_batch


@pytest.mark.parametrize(
    "commits_first", [False, True], ids=["before commit", "after commit"]
)
def test_rows_are_processed_exactly_once_after_crash(
    warehouse, run_facts, monkeypatch, commits_first
):
    def run_batch(*payments):
        run_facts({PAYMENTS: payments}, followers.follow_monthly_revenue)

    def simulate_crash(fs, path, text, commit=FileSystem.create_text):
        if commits_first:
            commit(fs, path, text)
        raise OSError("power cut")

    run_batch(
        (1, 1, 10, 60, "2024-01-05", "Cash"),
        (1, 1, 10, 61, "2024-01-05", "Cash"),
        (2, 1, 10, "ten", None, "Cash"),
        ("?", 1, 10, 60, None, "Cash"),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(FileSystem, "create_text", simulate_crash)
        run_batch(
            (2, 1, 10, 62, None, "Cash"),
            ("??", 1, 10, 63, None, "Cash"),
            (3, 1, 10, 64, None, "upi"),
        )
    run_batch(("3.0", 1, 10, 65, None, "Cash"), (4, 2, 11, 66, "2024-01-01", "Cash"))

    assert collect_sorted(
        warehouse.read("silver.payments"), "payment_id", "amount"
    ) == [
        (1, 60),
        (3, 64),
        (4, 66),
    ]
    assert collect_sorted(warehouse.read(AUDIT_TABLE), "row_no", "reason") == [
        (3, "Non-numeric amount"),
        (4, "Non-numeric payment_id"),
    ]
    revenue = collect_sorted(followers.read_monthly_revenue(warehouse))
    assert revenue == [(date(2024, 1, 1), 2, 126), (None, 1, 64)]


def test_late_attempts_merge_study_spells_without_changing_pass_rates(
    warehouse, run_facts, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    follower_fns = followers.follow_pass_rate, followers.follow_study_spells
    initial_attempts = [
        (1, 1, 10, 40, "2024-01-01"),
        (2, 1, 10, 90, "2024-01-15"),
        (3, 2, 12, 90, "2024-01-01"),
    ]
    run_facts({ASSESSMENT: initial_attempts}, *follower_fns)
    assert followers.read_study_spells(warehouse).count() == 3

    late_attempts = [
        (4, 1, 10, 10, "2024-01-08"),
        (5, 2, 12, 10, None),
        (6, 2, 12, 95, "2024-01-09"),
    ]
    run_facts({ASSESSMENT: late_attempts}, *follower_fns)
    pass_rates = collect_sorted(warehouse.read(followers.PASS_RATE_TABLE))
    assert pass_rates == [("Art", 1, 0, 0.0), ("SQL", 0, 1, 100.0)]
    assert collect_sorted(followers.read_study_spells(warehouse)) == [
        (1, date(2024, 1, 1), date(2024, 1, 15), 3),
        (2, date(2024, 1, 1), date(2024, 1, 1), 1),
        (2, date(2024, 1, 9), date(2024, 1, 9), 1),
    ]
    assert len(warehouse.snapshot().data_files("silver.assessment")) == 1
    assert warehouse.read("silver.assessment").count() == 6


def test_small_batch_reads_and_rewrites_only_affected_buckets(
    warehouse, run_facts, monkeypatch
):
    monkeypatch.setattr(state, "ROWS_PER_BUCKET", 1)
    monkeypatch.setattr(state, "IDS_PER_RUN", 1)
    state_tables = (
        followers.LATEST_ATTEMPTS_STATE,
        followers.STUDY_SPELLS_STATE,
        followers.UNPAID_ENROLLMENTS_STATE,
        followers.PAYMENT_DAYS_STATE,
    )

    def run_batch(student_course_pairs, score, event_date, payment_date):
        keys = [
            (score * 100 + index, *pair)
            for index, pair in enumerate(student_course_pairs)
        ]
        run_facts(
            {
                ASSESSMENT: [(*key, score, event_date) for key in keys],
                ENROLLMENT: [(*key, event_date, "active") for key in keys],
                PAYMENTS: [(*key, 60, payment_date, "Cash") for key in keys],
            },
            followers.follow_pass_rate,
            followers.follow_study_spells,
            followers.follow_unpaid_enrollments,
        )

    run_batch(
        product([1, 2, 3, 4], [10, 11, 12, 13]),
        40,
        "2024-01-01",
        payment_date="2023-01-01",
    )
    before = warehouse.snapshot()
    read_paths = set()
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths, **options):
        read_paths.update(paths)
        return original_parquet(reader, *paths, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", parquet_spy)
        run_batch([(1, 12)], 90, "2024-01-02", payment_date="2024-01-03")

    after = warehouse.snapshot()
    for table in (state_table.table for state_table in state_tables):
        bucket_paths = set(before.paths(table))
        assert len(bucket_paths) > 1 and len(bucket_paths & read_paths) == 1
        assert bucket_paths - read_paths <= set(after.paths(table))
    assert not read_paths & {
        path for fact in FACTS for path in before.paths(fact.silver_table)
    }
    assert collect_sorted(after.read(followers.PASS_RATE_TABLE))[0] == (
        "Art",
        3,
        1,
        25.0,
    )
    assert followers.read_unpaid_enrollments(warehouse).count() == 15


def test_stream_rejects_existing_table_with_untracked_keys(spark, warehouse, run_facts):
    with warehouse.transaction() as transaction:
        transaction.replace(
            PAYMENTS.silver_table, make_silver(spark, CLEAN_ROWS).payments
        )
    with pytest.raises(RuntimeError, match="its own warehouse"):
        run_facts({PAYMENTS: CLEAN_ROWS[PAYMENTS]})
    assert warehouse.read(PAYMENTS.silver_table).count() == 4


def test_payment_matches_enrollments_within_30_days_in_either_arrival_order(
    warehouse, run_facts
):
    payment_date = date(2024, 3, 1)

    def make_enrollments(student_id):
        return [
            (
                student_id * 100 + days_before,
                student_id,
                10,
                payment_date - timedelta(days=days_before),
                "active",
            )
            for days_before in range(-1, 32)
        ]

    def run_batch(enrollee_id, payer_id):
        payment = (payer_id, payer_id, 10, 60, payment_date, "Cash")
        batch = {ENROLLMENT: make_enrollments(enrollee_id), PAYMENTS: [payment]}
        run_facts(batch, followers.follow_unpaid_enrollments)
        return collect_sorted(
            followers.read_unpaid_enrollments(warehouse), "enrollment_id"
        )

    assert len(run_batch(enrollee_id=1, payer_id=2)) == 33
    assert run_batch(enrollee_id=2, payer_id=1) == [(99,), (131,), (199,), (231,)]


def test_updates_move_enrollments_between_courses_and_statuses(
    spark, warehouse, deliver
):
    for batch in (UPDATES[3:], UPDATES):
        input_dir = deliver("updates", make_df(spark, UPDATES_SCHEMA.toDDL(), batch))
        stream = enrollment_update_stream(spark, input_dir)
        updates.stream_dropout_rate(
            stream, make_silver(spark, CLEAN_ROWS), warehouse
        ).awaitTermination()
    assert collect_sorted(warehouse.read(updates.DROPOUT_TABLE)) == [
        (10, 1, 1, 0, 0.0),
        (12, 1, 0, 2, 66.67),
        (13, 1, 0, 0, 0.0),
    ]
    assert collect_sorted(warehouse.read(QUARANTINE_TABLE), "update_id") == [(7,)]


def test_each_dated_update_counts_once_in_seven_sliding_windows(
    spark, warehouse, deliver
):
    for batch in (UPDATES[3:], UPDATES):
        input_dir = deliver("updates", make_df(spark, UPDATES_SCHEMA.toDDL(), batch))
        stream = enrollment_update_stream(spark, input_dir)
        updates.stream_rejection_rate(
            stream, make_silver(spark, CLEAN_ROWS), warehouse
        ).awaitTermination()
    windows = collect_sorted(warehouse.read(updates.REJECTION_TABLE))
    assert (windows[0][0], windows[-1][0]) == (date(2025, 12, 27), date(2026, 1, 9))
    assert [window[1:] for window in windows] == [(1, 0, 0.0)] * 7 + [(5, 1, 0.2)] * 7


def test_files_with_duplicate_content_are_skipped(spark, warehouse, deliver):
    csv_1, csv_2 = (
        f"{PAYMENTS_HEADER}\n{payment_id},1,10,60,,Cash" for payment_id in (1, 2)
    )
    batches = [(9, 1, csv_1), (3, 2, csv_1), (4, 2, None)], [
        (1, 3, csv_1),
        (6, 4, csv_2),
        (5, 4, csv_2),
    ]
    for batch in batches:
        rows = [
            (file_id, "a.csv", datetime(2026, 1, day), content)
            for file_id, day, content in batch
        ]
        input_dir = deliver("files", make_df(spark, FILES_SCHEMA.toDDL(), rows))
        stream_file_ingest(
            payment_file_stream(spark, input_dir), warehouse
        ).awaitTermination()
    assert collect_sorted(warehouse.read(RECORDS_TABLE), "file_id", "payment_id") == [
        (5, "2"),
        (9, "1"),
    ]
    statuses = dict(
        collect_sorted(warehouse.read(BRONZE_FILE_LOG), "file_id", "status")
    )
    skipped = dict.fromkeys([1, 3, 6], "skipped")
    assert statuses == {9: "loaded", 5: "loaded", 4: "failed", **skipped}
