"""Clean raw fact streams into silver and incrementally update downstream reports."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courselake.cleaning.tables import Silver, typed
from courselake.entities import Entity
from courselake.operators.frames import (
    map_concurrently,
    union_by_name,
    run_concurrently,
)
from courselake.operators.rules import is_kept, kept
from courselake.storage.audit import append_audit
from courselake.storage.warehouse import Transaction, Warehouse
from courselake.streaming.arrivals import (
    get_data_rows,
    get_first_occurrences,
    with_key_counts,
)
from courselake.streaming.runner import start_streaming_query


@dataclass(frozen=True)
class CleanBatch:
    """The cleaned facts added by one micro-batch, and their static parent tables."""

    arrived: Silver
    parents: Silver


BatchHandler = Callable[[Transaction, CleanBatch], None]


def stream_facts(
    streams: Mapping[Entity, DataFrame],
    parents: Silver,
    warehouse: Warehouse,
    *handlers: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid rows from raw fact streams to silver, and rule violations to the audit trail.

    Rows must arrive in ``row_no`` order. Each handler updates its own table in the same commit.
    ``parents`` are read in every batch, so they should be materialized. The deduplication state
    covers only keys seen by this stream, so it rejects tables populated by another job.
    """
    tagged = union_by_name(
        with_key_counts(typed(rows, entity), entity.key).withColumn(
            "_table", F.lit(entity.name)
        )
        for entity, rows in streams.items()
    )

    with warehouse.transaction() as transaction:
        transaction.ensure({entity.silver_table: entity.schema for entity in streams})
        for entity in streams:
            _claim_table_ownership(transaction, entity)

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        append = partial(_append_clean_rows, transaction, parents, batch)
        new_rows, violations = zip(*map_concurrently(warehouse.spark, append, streams))
        clean_batch = CleanBatch(Silver.of(dict(zip(streams, new_rows))), parents)
        run_concurrently(
            warehouse.spark,
            partial(append_audit, transaction, union_by_name(violations)),
            *(partial(handler, transaction, clean_batch) for handler in handlers),
        )

    return start_streaming_query(tagged, warehouse, process_batch, trigger_interval)


def _claim_table_ownership(transaction: Transaction, entity: Entity) -> None:
    """Mark an empty table as stream-owned; raise if a full or incremental load has modified it."""
    table = entity.silver_table
    ownership_marker = {"is_streamed": True}
    if not transaction.paths(table):
        transaction.notes(table).update(ownership_marker)
    if transaction.notes(table) != ownership_marker:
        raise RuntimeError(
            f"Another job has filled {table}; give the stream its own warehouse"
        )


def _append_clean_rows(
    transaction: Transaction, parents: Silver, batch: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Append one table's new valid rows to silver and return them with the rule violations."""
    _claim_table_ownership(transaction, entity)
    rows = batch.filter(F.col("_table") == entity.name)
    rules = parents.rules(entity, probe=get_data_rows(rows))
    deduped = get_first_occurrences(
        rows, entity.key, ["row_no"], ["row_no", *entity.columns]
    )
    validated, _ = transaction.append_where(
        entity.silver_table, rules.judge(deduped), is_kept()
    )
    return kept(validated).drop("row_no"), rules.audit(validated)
