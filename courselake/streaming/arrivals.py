"""Deduplicate a stream across micro-batches, keeping the first row for each key.

``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all rows for a key to one
task. Instead, the stream only counts rows per key, which allows map-side aggregation and keeps the
state small. A key is new if its count in the batch equals its running count. Batches must arrive
in the order that defines "first".
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.operators.frames import union_by_name


def with_key_counts(stream: DataFrame, key: str) -> DataFrame:
    """Union the stream with one running-count row for each key in the micro-batch."""
    return union_by_name(
        [stream, stream.groupBy(key).agg(F.count("*").alias("_rows_so_far"))]
    )


def get_data_rows(batch: DataFrame) -> DataFrame:
    """Return the data rows of a :func:`with_key_counts` batch, dropping the running counts."""
    return batch.filter("_rows_so_far IS NULL").drop("_rows_so_far")


def get_first_occurrences(
    batch: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row of each new key, treating null keys as equal."""
    is_data_row = F.isnull("_rows_so_far")
    per_key = batch.groupBy(key).agg(
        F.min_by(F.struct(*columns), F.when(is_data_row, F.struct(*order_by))).alias(
            "first"
        ),
        (F.count_if(is_data_row) == F.max("_rows_so_far")).alias("is_new"),
    )
    return per_key.filter("is_new").select("first.*")
