"""Apply each micro-batch to a warehouse exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courselake.session import default_settings
from courselake.storage.compaction import compact
from courselake.storage.scratch import temporary
from courselake.storage.warehouse import Transaction, Warehouse

BATCHES_PER_COMPACTION = 32
_LAST_BATCH_ID_KEY = "last_stream_batch"
# The state store holds every key ever seen, so keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_streaming_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch in its own transaction.

    The batch ID is committed with the table changes, so a batch replayed after a restart is a
    no-op. Offsets and state are checkpointed inside the warehouse. The query runs every
    ``trigger_interval`` (e.g. "1 minute"); if omitted, it processes all available data and stops.
    Small files are compacted every ``BATCHES_PER_COMPACTION`` batches.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be computed so that Spark restores its own state.
        with temporary(
            batch_df, warehouse.spark
        ) as df, warehouse.transaction() as transaction:
            if batch_id > transaction.marks.get(_LAST_BATCH_ID_KEY, -1):
                apply_batch(transaction, df)
                if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                    compact(transaction)
                transaction.marks[_LAST_BATCH_ID_KEY] = batch_id

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(warehouse.spark, _ROCKSDB_STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{warehouse.root}/_stream").start()
