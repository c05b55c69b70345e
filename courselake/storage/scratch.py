"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from courselake.storage.files import FileSystem

_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="courselake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet in the checkpoint directory and read them back.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    materialized = _materialize_to_parquet(rows, path, rows.sparkSession)
    _MATERIALIZED[materialized] = path
    return materialized


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files behind DataFrames returned by :func:`materialize`; ignore any others.

    No pending computation may depend on the released DataFrames.
    """
    for df in dfs:
        if path := _MATERIALIZED.pop(df, None):
            FileSystem(df.sparkSession, path).remove(path)


@contextmanager
def temporary(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize the rows until the context exits, reading them back with ``spark`` if given."""
    spark = spark or rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).temporary_folder(checkpoint_dir) as temp_dir:
        yield _materialize_to_parquet(rows, f"{temp_dir}/rows", spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(
    rows: DataFrame, path: str, spark: SparkSession
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
