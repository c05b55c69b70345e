"""Queries that run the source readers against a directory of raw exports."""

from pyspark.sql import DataFrame, SparkSession

from courselake.cleaning.tables import clean_exports
from courselake.entities import PAYMENTS, STUDENTS
from courselake.sources.deliveries import parse_files
from courselake.sources.exports import read_payment_files
from courselake.storage.scratch import materialize


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered payment file with its MD5 checksum, load status and record count."""
    parsed = parse_files(read_payment_files(spark, data_dir), PAYMENTS.columns)
    return parsed.select("file_id", "file_name", "checksum", "status", "row_count")
