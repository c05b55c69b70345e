"""Context managers that clean up intermediate files as soon as they are no longer needed."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from courselake.operators.frames import create_empty_df
from courselake.session import default_settings
from courselake.storage.files import FileSystem
from courselake.storage.scratch import new_scratch_path


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as it completes.

    By default they remain on disk until the application's garbage collection runs.
    """
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def set_apart(
    df: DataFrame, condition: Column
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split ``df`` into matched and unmatched rows, materializing both in a single pass.

    Rows matching ``condition`` are deleted on exit, even on error; unmatched rows stay readable.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    fs = FileSystem(spark, scratch_path)
    matched_path = f"{scratch_path}/is_apart=true"
    unmatched_path = f"{scratch_path}/is_apart=false"

    def read_partition(path: str) -> DataFrame:
        if not fs.exists(path):
            return create_empty_df(spark, df.schema.toNullable())
        return spark.read.schema(df.schema).parquet(path)

    flagged_df = df.withColumn("is_apart", condition.eqNullSafe(True))
    try:
        # Concurrent writers let a task keep both output files open, which avoids a sort.
        with default_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
            flagged_df.write.parquet(scratch_path, partitionBy="is_apart")
        yield read_partition(matched_path), read_partition(unmatched_path)
    finally:
        fs.remove(matched_path)
