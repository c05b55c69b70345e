"""Test the bronze, silver and gold jobs, individually and as a full refresh."""

import csv
import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from courselake.__main__ import main
from courselake.entities import COURSES, STUDENTS
from courselake.plans.bronze import LOAD_LOG_TABLE, load_bronze
from courselake.plans.etl import ensure_tables, run_etl, count_table_rows
from courselake.plans.gold import build_gold
from courselake.sources.exports import FILES_SCHEMA, UPDATES_SCHEMA
from courselake.storage.audit import AUDIT_TABLE
from courselake.storage.warehouse import Transaction
from tests.samples import CLEAN_ROWS, DIRTY_ROWS, PAYMENTS_HEADER, UPDATES
from tests.support import make_df, collect_sorted


def write_exports(export_dir, tables):
    export_dir.mkdir()
    for entity, rows in tables.items():
        with open(export_dir / f"{entity.name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([entity.columns, *rows])
    return str(export_dir)


def sizes(warehouse):
    return {
        f"{layer}.{name}": n
        for layer, name, n in count_table_rows(warehouse.snapshot()).collect()
    }


def test_missing_and_malformed_files_leave_tables_unchanged(
    warehouse, tmp_path, caplog
):
    load_bronze(warehouse, write_exports(tmp_path / "first", DIRTY_ROWS))
    second_export_dir = write_exports(
        tmp_path / "second", {STUDENTS: [(" 7", "NA", "", "a,\nb", "1/2/2024")]}
    )
    # Deliberately corrupted: one field too many.
    (tmp_path / "second" / "payments.csv").write_text(
        f"{PAYMENTS_HEADER}\n1,2,3,4,5,6,7\n"
    )

    loads = load_bronze(warehouse, second_export_dir)
    ensure_tables(warehouse)

    assert [load.status for load in loads] == [
        "loaded",
        "missing",
        "missing",
        "missing",
        "failed",
    ]
    assert "courses.csv is missing" in caplog.text
    students = collect_sorted(warehouse.read("bronze.students"))
    assert students == [(1, " 7", None, None, "a,\nb", "2024-01-02")]
    row_counts = sizes(warehouse)
    assert (
        row_counts["bronze.courses"],
        row_counts["bronze.payments"],
        row_counts[AUDIT_TABLE],
    ) == (5, 8, 0)
    load_log_df = warehouse.read(LOAD_LOG_TABLE).filter(
        "table_name IN ('courses', 'payments')"
    )
    assert collect_sorted(
        load_log_df, "load_no", "table_name", "status", "file_rows", "table_rows"
    ) == [
        (1, "courses", "loaded", 5, 5),
        (1, "payments", "loaded", 8, 8),
        (2, "courses", "missing", None, 5),
        (2, "payments", "failed", None, 8),
    ]
    malformed_checksum = hashlib.md5(
        (tmp_path / "second" / "payments.csv").read_bytes()
    ).hexdigest()
    assert collect_sorted(load_log_df.filter("load_no = 2"), "checksum") == [
        (malformed_checksum,),
        (None,),
    ]


def test_cluster_failure_is_not_treated_as_malformed_file(
    warehouse, tmp_path, monkeypatch
):
    def failing_replace(transaction, name, df):
        df.select(F.raise_error("full disk")).collect()

    monkeypatch.setattr(Transaction, "replace", failing_replace)
    with pytest.raises(Exception, match="full disk"):
        load_bronze(
            warehouse, write_exports(tmp_path / "in", {COURSES: CLEAN_ROWS[COURSES]})
        )
    assert warehouse.snapshot().names() == []


def test_etl_fails_fast_without_remote(warehouse, tmp_path):
    with pytest.raises(ValueError, match="not configured"):
        run_etl(write_exports(tmp_path / "in", DIRTY_ROWS), warehouse, None)
    assert warehouse.snapshot().names() == []


def test_cli_runs_individual_jobs(spark, warehouse, tmp_path, capsys):
    def run_job(job, input_path=None):
        return main(
            [
                job,
                "--warehouse",
                warehouse.root,
                *(["--input", input_path] if input_path else []),
            ]
        )

    def write_parquet(name, schema, rows):
        make_df(spark, schema, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    payment_file = (
        1,
        "a.csv",
        datetime(2026, 1, 1),
        f"{PAYMENTS_HEADER}\n400,3,10,75,,Cash",
    )
    (tmp_path / "payers.sql").write_text(
        "SELECT DISTINCT student_id FROM silver.payments"
    )

    assert run_job("bronze", write_exports(tmp_path / "in", CLEAN_ROWS)) == 0
    run_job("silver")
    run_job("increment", write_parquet("files", FILES_SCHEMA.toDDL(), [payment_file]))
    run_job("merge", write_parquet("updates", UPDATES_SCHEMA.toDDL(), UPDATES))
    run_job("compact")
    files_before_erasure = warehouse.snapshot().data_files("silver.enrollment")
    run_job("erase", write_parquet("leavers", "student_id long", [(1,)]))
    run_job("report", str(tmp_path / "payers.sql"))
    run_job("retired")

    assert collect_sorted(warehouse.read("gold.payers")) == [(2,), (3,)]
    assert collect_sorted(warehouse.read("silver.enrollment"), "enrollment_id") == [
        (103,),
        (104,),
        (105,),
    ]
    assert warehouse.read("audit.rejected_updates").isEmpty()
    assert ("SQL", "data", 75, None) in collect_sorted(
        spark.table("gold.revenue_per_course")
    )
    retired_paths = tuple(capsys.readouterr().out.split())
    assert files_before_erasure and all(
        file.startswith(retired_paths) for file in files_before_erasure
    )
    (tmp_path / "in" / "courses.csv").write_text("wrong,header\n")
    assert run_job("bronze", str(tmp_path / "in")) == 1
