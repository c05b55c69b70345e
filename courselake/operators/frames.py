"""Helpers for creating, combining and validating DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow so that Spark knows its size."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, struct_type)
    columns = {name: [row[name] for row in rows] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type)


def require_columns(df: DataFrame, columns: Sequence[str], table: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Rows for {table} lack the columns {', '.join(missing)}")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so stragglers overlap with other jobs.

    Results are returned in input order. Errors are raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
