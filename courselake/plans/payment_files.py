"""Ingest delivered payment files into bronze and load them incrementally into silver."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from courselake.cleaning.tables import Silver, typed
from courselake.entities import PAYMENTS
from courselake.operators.dedup import keep_first
from courselake.operators.frames import run_concurrently
from courselake.operators.rules import is_kept
from courselake.sources.deliveries import extract_file_records, parse_files
from courselake.storage.audit import append_audit
from courselake.storage.scratch import (
    cached,
    materialize_with_metrics,
    release,
    temporary,
)
from courselake.storage.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

RECORDS_TABLE = "bronze.payment_records"
BRONZE_FILE_LOG = "audit.bronze_files"
SILVER_FILE_LOG = "audit.silver_files"
FILE_LOG_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("file_name", StringType())
    .add("checksum", StringType())
    .add("status", StringType())
    .add("row_count", LongType())
    .add("problem", StringType())
)
SEEN_IDS_TABLE = "silver.payment_ids_seen"
_NULL_ID_SEEN_KEY = "has_seen_an_unreadable_id"
_RECORD_ORDER = ["arrived_at", "file_id", "row_no"]


def ingest_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Append records from unprocessed files to bronze. Malformed files produce no records."""
    with warehouse.transaction() as transaction:
        append_records(
            transaction, _filter_unprocessed_files(transaction, files, BRONZE_FILE_LOG)
        )


def append_records(transaction: Transaction, files: DataFrame) -> None:
    """Parse the files, append their records to bronze and log each file's status."""
    with cached(parse_files(files, PAYMENTS.columns)) as parsed_files:
        records = extract_file_records(parsed_files, PAYMENTS.columns)
        transaction.ensure({RECORDS_TABLE: records.schema})
        run_concurrently(
            transaction.spark,
            lambda: transaction.append(RECORDS_TABLE, records),
            lambda: log_files(transaction, BRONZE_FILE_LOG, parsed_files),
        )


def log_files(
    transaction: Transaction, log_table: str, file_results: DataFrame
) -> None:
    transaction.ensure({log_table: FILE_LOG_SCHEMA})
    metrics = transaction.append(log_table, file_results, failed=F.count("problem"))
    if metrics["failed"]:
        log.warning(
            "%d of %d files failed; see %s",
            metrics["failed"],
            metrics["rows"],
            log_table,
        )


def start_increments(
    warehouse: Warehouse, raw_payments: DataFrame | None = None
) -> None:
    """Initialize incremental loading after a full silver build by recording processed payment IDs.

    Rejected IDs are included: as in a full build, deduplication keeps the first row even if it is
    invalid and a later one is valid. ``raw_payments`` is the input silver was built from and
    defaults to the bronze table. Further calls are no-ops until the next full build.
    """
    with warehouse.transaction() as transaction:
        if _supports_incremental_load(transaction):
            return
        if raw_payments is None:
            raw_payments = transaction.read(PAYMENTS.bronze_table)
        ids = typed(raw_payments, PAYMENTS).select("payment_id").distinct()
        transaction.clear(SEEN_IDS_TABLE, ids.schema)
        _record_seen_ids(transaction, ids)
        transaction.clear(SILVER_FILE_LOG, FILE_LOG_SCHEMA)
        transaction.add_columns(
            PAYMENTS.silver_table, StructType().add("file_id", LongType())
        )


def load_increment(warehouse: Warehouse, files: DataFrame) -> int:
    """Append valid new payments from unprocessed files to silver and return the number added.

    Payments, audit rows, seen IDs and the file log are committed atomically, so an interruption
    cannot lose or duplicate data. Existing payments are neither read nor rewritten.
    """
    with warehouse.transaction() as transaction:
        if not _supports_incremental_load(transaction):
            raise RuntimeError("Call start_increments after each full build of silver")
        new_files = _filter_unprocessed_files(transaction, files, SILVER_FILE_LOG)
        with temporary(parse_files(new_files, PAYMENTS.columns)) as parsed_files:
            records = extract_file_records(
                parsed_files, PAYMENTS.columns, ["file_id", "arrived_at"]
            )
            typed_df = typed(records.withColumnRenamed("record_no", "row_no"), PAYMENTS)
            rules = (
                Silver.stored(transaction)
                .rules(PAYMENTS, probe=typed_df)
                .showing("file_id")
            )
            deduped_df, id_bounds = materialize_with_metrics(
                keep_first(typed_df, ["payment_id"], _RECORD_ORDER),
                low=F.min("payment_id"),
                high=F.max("payment_id"),
            )
            validation_results, metrics = transaction.append_where(
                PAYMENTS.silver_table,
                rules.judge(_filter_unseen_ids(transaction, deduped_df, **id_bounds)),
                is_kept(),
                added=F.count_if(is_kept()),
            )
            release(deduped_df)
            run_concurrently(
                warehouse.spark,
                lambda: _record_seen_ids(
                    transaction, validation_results.select("payment_id")
                ),
                lambda: append_audit(transaction, rules.audit(validation_results)),
                lambda: log_files(transaction, SILVER_FILE_LOG, parsed_files),
            )
    return metrics["added"]


def load_backlog(warehouse: Warehouse, files: DataFrame, increments: int) -> int:
    """Load files in roughly equal batches, oldest first, to limit the work lost on failure."""
    probabilities = [step / increments for step in range(1, increments)]
    arrival = arrival_epoch_seconds()
    cutoffs = files.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    batches = [*(files.filter(arrival <= cutoff) for cutoff in cutoffs), files]
    return sum(load_increment(warehouse, batch) for batch in batches)


def arrival_epoch_seconds() -> Column:
    """Return ``arrived_at`` as epoch seconds, independent of the session time zone."""
    return F.expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', arrived_at)"
    )


def _supports_incremental_load(transaction: Transaction) -> bool:
    return "file_id" in transaction.schema(PAYMENTS.silver_table).names


def _filter_unprocessed_files(
    transaction: Transaction, files: DataFrame, log_table: str
) -> DataFrame:
    transaction.ensure({log_table: FILE_LOG_SCHEMA})
    new_files = files.join(
        transaction.read(log_table).select("file_id"), "file_id", "left_anti"
    )
    # A literal lower bound is pushed down to the Parquet scan, skipping older files' contents.
    (min_file_id,) = new_files.agg(F.min("file_id")).first()
    return new_files.filter(F.col("file_id") >= min_file_id)


def _record_seen_ids(transaction: Transaction, ids: DataFrame) -> None:
    """Append IDs in sorted order so that range scans can skip most files."""
    metrics = transaction.append(
        SEEN_IDS_TABLE, ids.orderBy("payment_id"), readable=F.count("payment_id")
    )
    if metrics["readable"] < metrics["rows"]:
        transaction.notes(SEEN_IDS_TABLE)[_NULL_ID_SEEN_KEY] = True


def _filter_unseen_ids(
    transaction: Transaction, deduped_df: DataFrame, low: int, high: int
) -> DataFrame:
    """Return the rows whose payment ID has not been processed yet.

    ``deduped_df`` must have one row per ID, with IDs ranging from ``low`` to ``high``.
    """
    if transaction.notes(SEEN_IDS_TABLE).get(_NULL_ID_SEEN_KEY):
        deduped_df = deduped_df.dropna(subset="payment_id")
    seen_ids = transaction.read(SEEN_IDS_TABLE).filter(
        F.col("payment_id").between(low, high)
    )
    # This join order lets Spark broadcast a small batch and avoid shuffling the stored IDs.
    duplicate_ids = seen_ids.join(
        deduped_df.select("payment_id"), "payment_id", "left_semi"
    )
    return deduped_df.join(duplicate_ids, "payment_id", "left_anti")
