"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.session import get_sql_conf

_SAMPLE_BYTES_PER_PARTITION = 2**16
_MIN_SAMPLE_ROWS_PER_PARTITION = 16
_SAMPLE_GROWTH_FACTOR = 32
_UNKNOWN_BYTES = 2**62
# Estimated ratio of in-memory size to compressed file size.
_EXPANSION_FACTOR = 10


def get_shuffle_partitions(df: DataFrame) -> int:
    return get_sql_conf(df.sparkSession).numShufflePartitions()


def estimate_input_bytes(df: DataFrame) -> float:
    """Return the total size of the inputs the DataFrame scans, or infinity if it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return size if size < _UNKNOWN_BYTES else math.inf


def is_broadcastable(df: DataFrame, expansion_factor: int = 1) -> bool:
    """Check whether the input size times ``expansion_factor`` is within the broadcast threshold."""
    threshold = get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    return estimate_input_bytes(df) * expansion_factor <= threshold


def key_hash(keys: Sequence[str]) -> Column:
    """Hash any number of key columns of any type, including nulls, to a single number."""
    return F.xxhash64(*keys) if keys else F.lit(0)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Estimate row counts, by ``key_hash``, for keys that would fill an average shuffle partition.

    Detection uses a sample, which affects only how work is distributed, never query results. The
    sample size scales with the partition count, which also bounds the number of hot keys. A larger
    sample is taken if the DataFrame has far fewer rows than its input size suggests.
    """
    num_partitions = get_shuffle_partitions(df)
    input_bytes = estimate_input_bytes(df)
    sample_bytes = _SAMPLE_BYTES_PER_PARTITION * num_partitions
    fraction = (
        sample_bytes / input_bytes if sample_bytes < input_bytes < math.inf else 1.0
    )
    hashes = df.select(key_hash(keys).alias("key"))
    while True:
        counts = hashes.sample(fraction, seed=0).rollup("key").count()
        ranked = counts.orderBy(F.desc("count"), F.asc_nulls_first("key"))
        top_counts = dict(ranked.take(num_partitions + 1))
        sample_size = top_counts.pop(None, 0)
        if (
            fraction == 1
            or sample_size >= _MIN_SAMPLE_ROWS_PER_PARTITION * num_partitions
        ):
            return {
                key: n / fraction
                for key, n in top_counts.items()
                if n * num_partitions >= sample_size
            }
        fraction = min(1.0, fraction * _SAMPLE_GROWTH_FACTOR)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with at most one row per key.

    Spark broadcasts a side that passes its own size check. Otherwise, hot keys are salted across
    all partitions by the hash of ``spread_by``, and only their lookup rows are replicated. Hot key
    detection scans ``df``; pass ``probe`` to scan a cheaper DataFrame with a similar key
    distribution instead. ``how`` must be inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    if is_broadcastable(df):
        if how != "inner" and not is_broadcastable(lookup_df):
            # These joins cannot broadcast their left side; prefilter to avoid a full-table shuffle.
            lookup_df = lookup_df.join(df.select(*keys), keys, "left_semi")
        return df.join(lookup_df, keys, how)

    # Spark drops a planned broadcast if the table is larger than estimated, so only skip hot key
    # detection for very small tables.
    hot_keys = (
        {}
        if is_broadcastable(lookup_df, _EXPANSION_FACTOR)
        else find_hot_keys(df if probe is None else probe, keys)
    )
    if not hot_keys:
        return df.join(lookup_df, keys, how)

    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        df, lookup_df = _align_key_types(df, lookup_df, keys)
        return skew_aware_join(df, lookup_df, keys, how, spread_by=spread_by)

    num_partitions = get_shuffle_partitions(df)
    num_salts = (
        F.when(key_hash(keys).isin(*hot_keys), num_partitions).otherwise(1).cast("long")
    )
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    *,
    spread_by: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a group to one task.

    Aggregates are computed over ``source``, which defaults to ``df``. Null keys get null totals.
    """
    source = df if source is None else source
    totals_df = source.groupBy(*keys).agg(
        *(value.alias(name) for name, value in totals.items())
    )
    return skew_aware_join(
        df, totals_df, keys, "left", spread_by=spread_by, probe=source
    )


def _align_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast join keys to a common type, since types such as int and bigint hash differently."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)
