"""State tables that hold the current value per key and are updated incrementally by each batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.operators.frames import union_by_name
from courselake.storage.warehouse import Transaction

ROWS_PER_BUCKET = 250_000
# IDs assigned together tend to be active together, so runs of consecutive IDs share a bucket.
IDS_PER_RUN = 4096


@dataclass(frozen=True)
class KeyedState:
    """A state table bucketed by an integer ``key`` column.

    The bucket count grows with the table to keep each bucket small. A batch reads and rewrites
    only the buckets containing its keys, regardless of how long the stream has been running.
    """

    table: str
    key: str

    def rows_near(self, transaction: Transaction, keys_df: DataFrame) -> DataFrame:
        """Read all rows in the buckets for the given keys, including rows with other keys."""
        return transaction.read_partitions(
            self.table, self._buckets_of(transaction, keys_df)
        )

    def fold(
        self,
        transaction: Transaction,
        incoming_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        touched: DataFrame | None = None,
    ) -> DataFrame:
        """Merge incoming rows into the affected buckets using ``combine``.

        ``touched`` lists all keys to reprocess and defaults to the incoming keys. Returns a
        changelog of those buckets: old rows with a ``weight`` of -1 and new rows with 1.
        """
        transaction.ensure({self.table: incoming_df.schema})
        buckets = self._buckets_of(
            transaction, incoming_df if touched is None else touched
        )
        old_df = transaction.read_partitions(self.table, buckets)
        merged_df = combine(old_df.unionByName(incoming_df))
        bucket_col = self._bucket(transaction)
        metadata = transaction.notes(self.table)
        rows_written = transaction.replace_partitions(
            self.table, merged_df, bucket_col, buckets
        )
        new_df = transaction.read_partitions(self.table, buckets)
        metadata["rows"] = metadata.get("rows", 0) + rows_written - old_df.count()
        if metadata["rows"] > 2 * ROWS_PER_BUCKET * metadata.get("buckets", 1):
            self._multiply(transaction, metadata["rows"])
        return old_df.selectExpr("*", "-1 AS weight").union(
            new_df.selectExpr("*", "1 AS weight")
        )

    def _bucket(self, transaction: Transaction) -> Column:
        num_buckets = transaction.notes(self.table).get("buckets", 1)
        return F.expr(f"pmod(xxhash64({self.key} div {IDS_PER_RUN}), {num_buckets})")

    def _buckets_of(self, transaction: Transaction, keys_df: DataFrame) -> list[int]:
        return [
            bucket
            for (bucket,) in keys_df.select(self._bucket(transaction))
            .distinct()
            .collect()
        ]

    def _multiply(self, transaction: Transaction, count: int) -> None:
        """Repartition all rows into more buckets. The table roughly doubles between rewrites."""
        df = transaction.read(self.table)
        transaction.clear(self.table, df.schema)
        transaction.notes(self.table).update(
            rows=count, buckets=count // ROWS_PER_BUCKET
        )
        transaction.replace_partitions(self.table, df, self._bucket(transaction))


def add_to_totals(
    transaction: Transaction,
    table: str,
    deltas_df: DataFrame,
    key_cols: Sequence[str],
    derive_metrics: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Add ``deltas_df`` to a table's running counts and sums, then apply ``derive_metrics``."""
    existing_dfs = (
        [transaction.read(table).select(*deltas_df.columns)]
        if table in transaction
        else []
    )
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in deltas_df.schema
        if field.name not in key_cols
    ]
    transaction.replace(
        table,
        derive_metrics(
            union_by_name([deltas_df, *existing_dfs]).groupBy(*key_cols).agg(*sum_exprs)
        ),
    )
