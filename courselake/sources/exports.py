"""Read raw Parquet tables from a single directory using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from courselake.entities import ENROLLMENT, ENTITIES, STUDENTS, Entity

UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        *(StructField(name, StringType()) for name in ENROLLMENT.columns),
        StructField("changed_at", TimestampNTZType()),
    ]
)
FILES_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("file_name", StringType())
    .add("arrived_at", TimestampNTZType())
    .add("content", StringType())
)


def read_export(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read one raw table, with its fields as delivered and their source order in ``row_no``."""
    return _read_parquet(spark, data_dir, f"raw_{entity.name}", entity.raw_schema)


def read_exports(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    return {entity: read_export(spark, data_dir, entity) for entity in ENTITIES}


def read_next_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next full export of students."""
    return _read_parquet(spark, data_dir, "raw_students_next", STUDENTS.raw_schema)


def read_enrollment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of enrollment inserts and updates; redelivered messages share an update_id."""
    return _read_parquet(spark, data_dir, "enrollment_updates", UPDATES_SCHEMA)


def read_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered payment CSV files, one per row, with the full text in ``content``."""
    return _read_parquet(spark, data_dir, "payment_files", FILES_SCHEMA)


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
