"""Streaming Parquet file sources with explicit schemas.

Each micro-batch reads all newly arrived files, so a multi-file delivery should appear atomically,
for example by renaming a subdirectory so that it matches the ``input_path`` glob.
"""

from pyspark.sql import DataFrame, SparkSession

from courselake.entities import Entity
from courselake.sources.exports import FILES_SCHEMA, UPDATES_SCHEMA


def raw_stream(spark: SparkSession, input_path: str, entity: Entity) -> DataFrame:
    """Stream one table's raw rows; later deliveries must have higher ``row_no`` values."""
    return spark.readStream.schema(entity.raw_schema).parquet(input_path)


def enrollment_update_stream(spark: SparkSession, input_path: str) -> DataFrame:
    """Stream the enrollment change feed; messages may arrive out of order."""
    return spark.readStream.schema(UPDATES_SCHEMA).parquet(input_path)


def payment_file_stream(spark: SparkSession, input_path: str) -> DataFrame:
    """Stream the delivered payment CSV files, one per row, in arrival order."""
    return spark.readStream.schema(FILES_SCHEMA).parquet(input_path)
