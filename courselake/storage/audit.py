"""The audit trail, to which every run appends one row per rule violation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from courselake.storage.warehouse import Transaction

AUDIT_TABLE = "audit.rejected_rows"
AUDIT_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("run_ts", TimestampNTZType())
    .add("table_name", StringType())
    .add("row_no", LongType())
    .add("reason", StringType())
    .add("rejected_data", StringType())
)
_LAST_AUDIT_ID_KEY = "last_audit_id"


def append_audit(
    transaction: Transaction, hits: DataFrame, run_ts: datetime | None = None
) -> int:
    """Append one run's rule violations with the run timestamp (default: current UTC time).

    IDs increase across runs, may have gaps and are never reused, even after an erasure.
    Returns the lower bound of this run's IDs, which can be used to read its rows back.
    """
    run_ts = run_ts or datetime.now(UTC).replace(tzinfo=None)
    first_id = transaction.marks.get(_LAST_AUDIT_ID_KEY, 0) + 1
    audit_rows = hits.withColumns(
        {
            "id": F.monotonically_increasing_id() + first_id,
            "run_ts": F.lit(run_ts.isoformat()).cast("timestamp_ntz"),
        }
    )
    transaction.ensure({AUDIT_TABLE: AUDIT_SCHEMA})
    write_stats = transaction.append(AUDIT_TABLE, audit_rows, last_id=F.max("id"))
    if write_stats["rows"]:
        transaction.marks[_LAST_AUDIT_ID_KEY] = write_stats["last_id"]
    return first_id
