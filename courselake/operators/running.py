"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. To avoid skew, hot groups (or the whole
table if there is no key) are first range-partitioned by sort order. Each range is windowed
separately, then joined to a small table of carry-over totals from the preceding ranges. Other
groups use a regular window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courselake.operators.skew import find_hot_keys, key_hash, get_shuffle_partitions
from courselake.storage.scratch import materialize

_RANGES_PER_PARTITION = 16
_MIN_ROWS_PER_SORT_TASK = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per range and combined across ranges."""

    value: Column
    over_rows: Callable[[Column], Column]
    over_range: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        over_rows=lambda column: F.last(column, ignorenulls=True),
        over_range=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=lambda carry, current: F.coalesce(current, carry),
    )


def max_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum of the preceding values, or null if there are none."""
    return RunningAggregate(
        value,
        over_rows=F.max,
        over_range=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding values, or zero if there are none."""
    return RunningAggregate(
        value,
        over_rows=F.sum,
        over_range=lambda column, _: F.sum(column),
        combine=lambda carry, current: F.zeroifnull(carry) + F.zeroifnull(current),
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows in each group.

    ``order_by`` sorts ascending with nulls first and must break all ties within a group. The input
    is read several times, so materialize it first if it is expensive to compute. Pass a guaranteed
    upper bound as ``max_rows`` to skip the row count; a small bound also skips range partitioning.
    """
    if max_rows is not None and max_rows <= _MIN_ROWS_PER_SORT_TASK:
        hot_keys = {}
    else:
        hot_keys = (
            find_hot_keys(df, keys) if keys else {0: max_rows or max(df.count(), 1)}
        )
    if not hot_keys:
        windowed = _apply_window_aggregates(df, keys, order_by, aggregates)
        return _combine_with_carry(windowed, aggregates, lambda _: F.lit(None))

    group_keys = ["_group", *keys]
    hashed_df = df.withColumn("_group", key_hash(keys))
    is_hot = F.col("_group").isin(*hot_keys)
    hot_df = _assign_range_ids(
        hashed_df.filter(is_hot), keys, order_by, sum(hot_keys.values())
    )
    non_hot_df = hashed_df.filter(~is_hot).withColumn("_range", F.lit(0))
    windowed = _apply_window_aggregates(
        hot_df.unionByName(non_hot_df), [*group_keys, "_range"], order_by, aggregates
    )
    join_condition = [
        F.expr(f"`{name}` <=> _carried.`{name}`") for name in (*group_keys, "_range")
    ]
    joined = windowed.join(
        _aggregate_preceding_ranges(hot_df, group_keys, order_by, aggregates),
        join_condition,
        "left",
    )
    results = _combine_with_carry(joined, aggregates, F.col("_carried").getField)
    return results.select(*df.columns, *aggregates)


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_rows_window(keys, order_by)
    return df.withColumns(
        {
            name: agg.over_rows(agg.value).over(window)
            for name, agg in aggregates.items()
        }
    )


def _combine_with_carry(
    df: DataFrame,
    aggregates: dict[str, RunningAggregate],
    get_carry: Callable[[str], Column],
) -> DataFrame:
    return df.withColumns(
        {
            name: agg.combine(get_carry(name), F.col(name))
            for name, agg in aggregates.items()
        }
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_range_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], estimated_rows: float
) -> DataFrame:
    """Sort the rows globally and assign a ``_range`` id to each block of consecutive rows.

    The ids depend on how Spark partitions the sort, so they are materialized before use.
    """
    num_partitions = get_shuffle_partitions(df)
    num_tasks = min(num_partitions, math.ceil(estimated_rows / _MIN_ROWS_PER_SORT_TASK))
    sorted_df = df.repartitionByRange(num_tasks, *keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    rows_per_range = math.ceil(
        estimated_rows / (_RANGES_PER_PARTITION * num_partitions)
    )
    range_id = F.expr(f"monotonically_increasing_id() div {rows_per_range}")
    return materialize(sorted_df.withColumn("_range", range_id))


def _aggregate_preceding_ranges(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Return one ``_carried`` struct per range of a hot group, aggregating the preceding ranges."""
    range_totals = df.groupBy(*group_keys, "_range").agg(
        *(
            agg.over_range(agg.value, F.struct(*order_by)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    window = _preceding_rows_window(group_keys, ["_range"])
    carry_columns = [
        agg.over_rows(F.col(name)).over(window).alias(name)
        for name, agg in aggregates.items()
    ]
    return range_totals.select(
        F.struct(*group_keys, "_range", *carry_columns).alias("_carried")
    )
