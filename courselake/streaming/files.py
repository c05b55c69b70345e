"""Load payment files into bronze as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courselake.plans.payment_files import BRONZE_FILE_LOG, append_records, log_files
from courselake.storage.scratch import temporary
from courselake.storage.warehouse import Transaction, Warehouse
from courselake.streaming.arrivals import (
    get_data_rows,
    get_first_occurrences,
    with_key_counts,
)
from courselake.streaming.runner import start_streaming_query


def stream_file_ingest(
    files: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each file's records to bronze, skipping files with duplicate content.

    Files must arrive ordered by arrived_at, then file_id. Contents are compared by SHA-256, so
    only digests are shuffled or kept as state. Every file is logged as loaded, skipped or failed.
    """
    # Unreadable files have null content, so key them by file_id to log each one as failed.
    digest = F.coalesce(F.sha2("content", 256), F.col("file_id").cast("string"))
    files_with_counts = with_key_counts(files.withColumn("digest", digest), "digest")
    return start_streaming_query(
        files_with_counts, warehouse, _ingest_new_files, trigger_interval
    )


def _ingest_new_files(transaction: Transaction, batch: DataFrame) -> None:
    files = get_data_rows(batch)
    new_files = get_first_occurrences(
        batch, "digest", ["arrived_at", "file_id"], ["file_id"]
    )
    with temporary(new_files) as new_file_ids:
        append_records(transaction, files.join(new_file_ids, "file_id", "left_semi"))
        duplicates = files.join(new_file_ids, "file_id", "left_anti").selectExpr(
            "*",
            "md5(content) AS checksum",
            "'skipped' AS status",
            "NULL AS row_count",
            "NULL AS problem",
        )
        log_files(transaction, BRONZE_FILE_LOG, duplicates)
