"""Load the five CSV exports into the bronze layer."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.entities import ENTITIES, TEXT_TYPE, Entity
from courselake.operators.coercion import normalize_dates, nullify_missing
from courselake.operators.constraints import Constraints, count_violations, enforce
from courselake.operators.frames import map_concurrently, create_small_df, union_by_name
from courselake.sources.csv_files import (
    CsvError,
    format_errors,
    inspect_export,
    read_csv,
)
from courselake.storage.files import FileSystem
from courselake.storage.scratch import materialize
from courselake.storage.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

LOAD_LOG_TABLE = "audit.bronze_loads"
BRONZE_SCHEMAS = {entity.bronze_table: entity.raw_schema for entity in ENTITIES}
# Maximum string lengths, in characters, enforced by a strict load.
MAX_LENGTHS = {"name": 100, "course_name": 100, "instructor": 100}
STRICT_CONSTRAINTS = {
    entity.name: Constraints(
        key=entity.key,
        references={parent.key: parent.name for parent in entity.parents},
        types={
            name: data_type
            for name, data_type in entity.types.items()
            if data_type != TEXT_TYPE
        },
        max_lengths={
            name: limit for name, limit in MAX_LENGTHS.items() if name in entity.types
        },
    )
    for entity in ENTITIES
}


@dataclass(frozen=True)
class Load:
    """The result of loading one export, with status ``loaded``, ``missing`` or ``failed``."""

    table_name: str
    file_name: str
    status: str
    table_rows: int
    file_rows: int | None = None
    checksum: str | None = None
    error: str | None = None


def load_bronze(warehouse: Warehouse, input_dir: str) -> list[Load]:
    """Overwrite each bronze table with ``<table>.csv`` from the input directory.

    All records are stored as strings, in order, with missing values as null and dates in ISO
    format. A missing or malformed export is reported and leaves its table unchanged. Load results
    are appended to ``LOAD_LOG_TABLE`` in the same commit. Any other failure, such as a full disk,
    is raised and leaves all tables unchanged.
    """
    with warehouse.transaction() as transaction:
        transaction.ensure(BRONZE_SCHEMAS)
        results = map_concurrently(
            warehouse.spark, partial(_load, transaction, input_dir), ENTITIES
        )
        _log_loads(transaction, results)
    return results


def load_bronze_strictly(
    warehouse: Warehouse, raw_tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Write the five raw tables only if they satisfy all key, type and length constraints.

    Returns the validation report, or raises ``ConstraintViolation`` with it and writes nothing.
    """
    tables = {entity.name: df for entity, df in raw_tables.items()}
    report = materialize(count_violations(tables, STRICT_CONSTRAINTS))
    enforce(report)
    with warehouse.transaction() as transaction:
        for entity, df in raw_tables.items():
            transaction.replace(entity.bronze_table, _normalize_for_bronze(df, entity))
    return report


def summarize_bronze_tables(snapshot: Snapshot) -> DataFrame:
    """Return row, null and character counts per bronze table for reconciliation with the source."""
    summaries = []
    for entity in ENTITIES:
        null_count_sql = " + ".join(
            f"count_if({name} IS NULL)" for name in entity.columns
        )
        char_count_sql = " + ".join(
            f"zeroifnull(sum(length({name})))" for name in entity.columns
        )
        summaries.append(
            snapshot.read(entity.bronze_table).selectExpr(
                f"'{entity.name}' AS table_name",
                "count(*) AS row_count",
                f"{null_count_sql} AS null_count",
                f"{char_count_sql} AS char_count",
            )
        )
    return union_by_name(summaries)


def _load(transaction: Transaction, input_dir: str, entity: Entity) -> Load:
    spark = transaction.spark
    path = f"{input_dir}/{entity.name}.csv"
    table = entity.bronze_table

    def build_failure_result(status: str, **details: str) -> Load:
        return Load(
            entity.name, path, status, transaction.read(table).count(), **details
        )

    if not FileSystem(spark, path).exists(path):
        log.warning("%s is missing; %s stays as it is", path, table)
        return build_failure_result("missing")
    export = inspect_export(spark, path)
    log.info("%s has the MD5 checksum %s", path, export.checksum)
    try:
        with format_errors(export):
            row_count = transaction.replace(
                table, _normalize_for_bronze(read_csv(export, entity.columns), entity)
            )
    except CsvError as error:
        log.error("%s failed; %s stays as it is: %s", path, table, error)
        return build_failure_result(
            "failed", checksum=export.checksum, error=str(error)
        )
    log.info("Loaded %d rows into %s", row_count, table)
    return Load(entity.name, path, "loaded", row_count, row_count, export.checksum)


def _log_loads(transaction: Transaction, results: list[Load]) -> None:
    load_no = transaction.marks["last_load_no"] = (
        transaction.marks.get("last_load_no", 0) + 1
    )
    results_df = create_small_df(
        transaction.spark,
        [asdict(result) for result in results],
        "table_name string, file_name string, status string, file_rows long, table_rows long, "
        "checksum string, error string",
    )
    now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    entries = results_df.select(
        F.lit(load_no).alias("load_no"), now.alias("loaded_at"), "*"
    )
    transaction.ensure({LOAD_LOG_TABLE: entries.schema})
    transaction.append(LOAD_LOG_TABLE, entries.coalesce(1))


def _normalize_for_bronze(df: DataFrame, entity: Entity) -> DataFrame:
    return normalize_dates(nullify_missing(df, entity.columns)).select(
        "row_no", *entity.columns
    )
