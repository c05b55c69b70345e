"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.read.schema(schema).parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (item_id, text) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors (vec_id, embedding), stored in single or double precision."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
