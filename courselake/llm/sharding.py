"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each metadata dimension is quantised into cells of equal row counts. The Hilbert curve traverses the
resulting grid so that consecutive cells are neighbours in every dimension. Rows are sorted by their
Hilbert index and split into ranges of equal weight; each range is a shard that covers a small region
of the grid. Rows are shuffled once, by range, and only per-partition counts are collected.
"""

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.llm.scratch import eager_shuffle_cleanup
from courselake.operators.frames import create_small_df
from courselake.storage.scratch import materialize, release


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str | Column],
    num_shards: int,
    weight: Column | None = None,
    tie_breakers: Sequence[str | Column] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 in each shard).

    A shard's total ``weight`` differs from the mean by at most the maximum row weight; a weight
    that is null or below 1 counts as 1. Without a weight, row counts differ by at most one. Each
    dimension, of any orderable atomic type, gets ``2 ** bits`` cells, with nulls sorted first.

    Rows within a cell are ordered by ``tie_breakers``, so a skewed cell is split across tasks and
    shards. Duplicate rows get distinct slots. With few rows, or one very large weight, a shard may
    be empty. Input columns pass through, but any named like the three outputs are overwritten.
    """
    if not 0 < len(dimensions) * bits < 64:
        raise ValueError("The curve index needs between 1 and 63 bits")
    axis_cols = [f"axis_{i}" for i in range(len(dimensions))]
    tie_cols = [f"tie_{i}" for i in range(len(tie_breakers))]
    passthrough_cols = df.drop("curve_index", "shard", "slot").columns
    df = df.select(
        F.struct(*(df[f"`{name}`"] for name in passthrough_cols)),
        F.greatest(F.lit(1) if weight is None else weight, F.lit(1)).cast("long"),
        *dimensions,
        *tie_breakers,
    ).toDF("row", "weight", *axis_cols, *tie_cols)
    with eager_shuffle_cleanup(df.sparkSession):
        cells = _quantise_axes(df, axis_cols, 2**bits)

        @F.arrow_udf("long")
        def curve_index(*coordinates: pa.Array) -> pa.Array:
            return pa.array(
                hilbert_index([axis.to_numpy() for axis in coordinates], bits)
            )

        indexed_df = df.select(
            "row", "weight", curve_index(*cells).alias("curve_index"), *tie_cols
        )
        ranges_df = _split_by_weight(
            _materialize_sorted(indexed_df, ["curve_index", *tie_cols]), num_shards
        )
    return ranges_df.select("row.*", "curve_index", F.col("run").alias("shard"), "slot")


def write_shards(
    sharded_df: DataFrame, path: str, max_rows_per_file: int = 0
) -> DataFrame:
    """Write the output of :func:`assign_hilbert_shards` to a new directory and read it back.

    The write needs no shuffle. Each shard is a partition directory, and each file covers a
    contiguous range of the curve, so readers can skip files using Parquet statistics.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
        path, partitionBy="shard"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def build_file_manifest(stored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a manifest of shard files with each file's row count and per-column min and max."""
    bounds = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in columns
    ]
    by_file = stored_df.groupBy("shard", F.col("_metadata.file_path").alias("file"))
    return by_file.agg(F.count("*").alias("rows"), *bounds)


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of points with ``bits`` bits per axis (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    # From the coarsest level down, reflect or swap the lower bits into each subcube's orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits form the Gray code of the index.
    index = np.zeros_like(axes[0])
    parity = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


def _quantise_axes(
    df: DataFrame, axis_cols: Sequence[str], num_cells: int
) -> list[Column]:
    """Return a cell index per axis from exact quantiles over all rows; equal values share a cell."""
    exploded_df = df.select(
        *axis_cols, F.explode(F.lit(list(range(len(axis_cols))))).alias("axis")
    )
    values = [
        F.when(F.col("axis") == i, F.col(name)).alias(name)
        for i, name in enumerate(axis_cols)
    ]
    counts_df = exploded_df.groupBy("axis", *values).agg(F.count("*").alias("weight"))
    # All axes have the same total weight, so one sort and split gives each the same number of ranges.
    sorted_df = _materialize_sorted(counts_df, ["axis", *axis_cols])
    ranges_df = _split_by_weight(sorted_df, num_cells * len(axis_cols))
    range_mins = (
        ranges_df.groupBy("run")
        .agg(*(F.min(name).alias(name) for name in axis_cols))
        .collect()
    )
    release(sorted_df)

    quantised = []
    for name in axis_cols:
        cell_bounds = sorted(
            (row.run % num_cells, row[name])
            for row in range_mins
            if row[name] is not None
        )
        bounds = F.lit([value for _, value in cell_bounds])
        bounds = bounds.cast(f"array<{df.schema[name].dataType.simpleString()}>")
        position = _bisect_right(bounds, len(cell_bounds), F.col(name))
        quantised.append(
            F.get(F.lit([0, *(cell for cell, _ in cell_bounds)]), position)
        )
    return quantised


def _bisect_right(bounds: Column, size: int, value: Column) -> Column:
    """Binary search a sorted array of length ``size`` for the right insertion point (0 for null)."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    strides = [2**power for power in range(size.bit_length(), -1, -1)]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _materialize_sorted(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort globally and add a partition id (``part``) and an increasing row id (``place``).

    Both depend on how Spark partitioned the sort, so they are materialized before use.
    """
    id_cols = {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    return materialize(df.orderBy(*sort_cols).withColumns(id_cols))


def _split_by_weight(sorted_df: DataFrame, num_ranges: int) -> DataFrame:
    """Split rows into equal-weight ranges, adding a range id (``run``) and position (``slot``).

    Each row is assigned to the range that contains the midpoint of its cumulative weight interval.
    """
    stats_df = sorted_df.groupBy("part").agg(
        F.min("place"), F.count("*"), F.sum("weight")
    )
    partitions, rank, total_weight = [], 0, 0
    for part, first_row_id, count, weight in sorted(stats_df.collect()):
        partitions.append(
            {
                "part": part,
                "shift": rank - first_row_id,
                "before": total_weight,
                "ranks": rank,
            }
        )
        rank = rank + count
        total_weight = total_weight + weight

    def join_partition_metadata(df: DataFrame, extra_schema: str) -> DataFrame:
        metadata_df = create_small_df(
            sorted_df.sparkSession, partitions, f"part int, shift long, {extra_schema}"
        )
        return df.join(F.broadcast(metadata_df), "part").withColumn(
            "rank", F.expr("place + shift")
        )

    running_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = join_partition_metadata(
        sorted_df.select("part", "place", "weight"), "before long"
    ).withColumn(
        "end",
        (F.col("before") + F.sum("weight").over(running_window)).cast("decimal(20, 0)"),
    )
    range_id = F.expr(
        f"(2 * end - weight) * {num_ranges} div {2 * max(total_weight, 1)}"
    ).alias("run")
    range_starts_df = cumulative_df.groupBy(range_id).agg(F.min("rank").alias("first"))
    splits = sorted(
        (row.asDict() for row in range_starts_df.collect()),
        key=lambda split: split["run"],
    )

    starts = [split["first"] for split in splits]
    for part, end in zip(
        partitions, [*(part["ranks"] for part in partitions[1:]), rank]
    ):
        part["cuts"] = splits[
            bisect_right(starts, part["ranks"]) - 1 : bisect_right(starts, end - 1)
        ]
    split = F.element_at(F.filter("cuts", lambda x: x["first"] <= F.col("rank")), -1)
    return (
        join_partition_metadata(sorted_df, "cuts array<struct<run int, first long>>")
        .withColumn("cut", split)
        .selectExpr(*sorted_df.columns, "cut.run AS run", "rank - cut.first AS slot")
    )
