"""Command-line interface for jobs that modify or inspect a warehouse."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from courselake.plans.bronze import Load, load_bronze
from courselake.plans.erasure import erase_students
from courselake.plans.etl import (
    refresh_reports,
    run_etl,
    run_incremental_etl,
    count_table_rows,
)
from courselake.plans.gold import GoldLayer, Target, build_gold
from courselake.plans.payment_files import load_increment, start_increments
from courselake.plans.reconcile import reconcile_targets
from courselake.plans.silver import build_silver, build_silver_from_database
from courselake.plans.upsert import merge_enrollment_updates
from courselake.reports.custom import make_sql_report
from courselake.session import create_session
from courselake.sources.database import Database
from courselake.storage.compaction import compact_tables
from courselake.storage.warehouse import Warehouse

log = logging.getLogger("courselake")


def etl(warehouse: Warehouse, args: Namespace) -> int:
    """Load the CSV files, clean them and publish the reports."""
    result = run_etl(args.input, warehouse, _get_remote_target(warehouse, args))
    return _get_exit_code(result.bronze)


def bronze(warehouse: Warehouse, args: Namespace) -> int:
    """Load the CSV files into bronze."""
    return _get_exit_code(load_bronze(warehouse, args.input))


def silver(warehouse: Warehouse, args: Namespace) -> None:
    """Build silver and the audit trail from bronze tables in the warehouse or a database."""
    if not args.from_database:
        build_silver(warehouse)
        return
    database = Database.from_settings(warehouse.spark, "spark.courselake.bronze.jdbc.")
    if database is None:
        raise ValueError("Set spark.courselake.bronze.jdbc.url")
    build_silver_from_database(warehouse, database, order_column=args.from_database)


def gold(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the fifteen reports from the stored silver tables."""
    build_gold(warehouse, _get_remote_target(warehouse, args))


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the query in a SQL file as a report named after the file."""
    path = Path(args.input)
    reports = {path.stem: make_sql_report(path.read_text(encoding="utf-8"))}
    build_gold(warehouse, _get_remote_target(warehouse, args), reports)


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally load new payment files and enrollment updates, then refresh the reports."""
    input_dfs = map(warehouse.spark.read.parquet, (args.input, args.updates))
    run_incremental_etl(*input_dfs, warehouse, _get_remote_target(warehouse, args))


def increment(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally load new payment files into silver and refresh the reports."""
    start_increments(warehouse)
    added_count = load_increment(warehouse, warehouse.spark.read.parquet(args.input))
    log.info("Added %d payments", added_count)
    refresh_reports(warehouse, _get_remote_target(warehouse, args))


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert new and changed enrollments into silver."""
    merge_enrollment_updates(warehouse, warehouse.spark.read.parquet(args.input))


def erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase students from silver and the audit trail."""
    for deletion in erase_students(warehouse, warehouse.spark.read.parquet(args.input)):
        log.info("Deleted %d rows from %s", deletion.deleted_rows, deletion.table)


def reconcile(warehouse: Warehouse, args: Namespace) -> None:
    """Compare the remote reports with the local ones, and repair those that differ."""
    remote = _get_remote_target(warehouse, args)
    if remote is None:
        raise ValueError("The remote target is not configured")
    for result in reconcile_targets(warehouse, remote):
        print(
            f"{result.report}\t{result.missing_rows} missing\t{result.stale_rows} stale"
        )


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the small files in every table."""
    for result in compact_tables(warehouse, file_bytes=args.file_mib * 2**20):
        log.info(
            "%s went from %d to %d files",
            result.table,
            result.files_before,
            result.files_after,
        )


def tables(warehouse: Warehouse, args: Namespace) -> None:
    """Show the stored tables with their row counts."""
    for row in sorted(count_table_rows(warehouse.snapshot()).collect()):
        print(f"{row.layer}.{row.table_name}\t{row.row_count}")


def retired(warehouse: Warehouse, args: Namespace) -> None:
    """List the directories and files no longer referenced by any table."""
    for path in warehouse.retired_paths():
        print(path)


_PUBLISHING_JOBS = (etl, refresh, increment, gold, report, reconcile)
_JOBS = (*_PUBLISHING_JOBS, bronze, silver, merge, erase, compact, tables, retired)
_INPUT_HELP = {
    etl: "folder with students.csv and the other four exports",
    bronze: "folder with students.csv and the other four exports",
    report: "local file with a Spark SQL query over silver.students and so on",
    refresh: "Parquet table of files: file_id, file_name, arrived_at and content",
    increment: "Parquet table of files: file_id, file_name, arrived_at and content",
    merge: "Parquet table of enrollment rows as text, with update_id and changed_at",
    erase: "Parquet table with a numeric column student_id",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = ArgumentParser(prog="courselake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for job in _JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the stored tables"
        )
        if job in _INPUT_HELP:
            subparser.add_argument("--input", required=True, help=_INPUT_HELP[job])
        if job in _PUBLISHING_JOBS:
            remote_help = (
                "publish here instead of to the database in spark.courselake.jdbc.url"
            )
            subparser.add_argument("--remote-folder", help=remote_help)
    subparsers.choices["refresh"].add_argument(
        "--updates", required=True, help=_INPUT_HELP[merge]
    )
    subparsers.choices["compact"].add_argument(
        "--file-mib", type=int, default=128, help="file size"
    )
    subparsers.choices["silver"].add_argument(
        "--from-database",
        metavar="ORDER_COLUMN",
        help="read bronze from spark.courselake.bronze.jdbc.url, in the order of this column",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = create_session(f"courselake {args.command}")
    return args.job(Warehouse(spark, args.warehouse, in_catalog=True), args) or 0


def _get_remote_target(warehouse: Warehouse, args: Namespace) -> Target | None:
    if args.remote_folder:
        return GoldLayer(Warehouse(warehouse.spark, args.remote_folder))
    return Database.from_settings(warehouse.spark)


def _get_exit_code(load_results: Sequence[Load]) -> int:
    """Return 1 if any load failed, to alert the scheduler to failures that do not abort the run."""
    return int(any(result.status == "failed" for result in load_results))


if __name__ == "__main__":
    raise SystemExit(main())
