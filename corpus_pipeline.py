"""Five-stage pipeline that converts raw documents into training shards.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results
are materialized as Parquet, so losing an executor recomputes at most one stage. Every stage ignores
columns outside the document schema and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.decontamination import drop_contaminated
from courselake.llm.language_id import identify_language, train_dictionaries
from courselake.llm.mixing import build_mixture
from courselake.llm.near_dedup import drop_near_duplicates
from courselake.llm.recipes import (
    TRAINING_MIX,
    map_source_to_domain,
    build_training_shards,
)
from courselake.llm.sharding import build_file_manifest, write_shards
from courselake.llm.tables import read_benchmark, read_documents
from courselake.llm.words import count_plain_words
from courselake.session import create_session
from courselake.storage.scratch import materialize, release

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents that cannot be classified.

    Drops ties and texts that are null, empty or contain no letters. A null ``lang`` is filled in,
    but if no document is labeled, there is no training data and all rows are dropped. Duplicate
    rows are kept or dropped together.
    """
    docs = docs.select(OUTPUT_COLUMNS)
    identified = identify_language(docs, train_dictionaries(docs)).filter(
        "NOT rejected"
    )
    return identified.withColumn("lang", F.col("lang_pred")).select(OUTPUT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per exact or near-duplicate group.

    Null and empty texts form a single group. Rows with a null id are not grouped and are kept.
    """
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. Nulls in other columns do not affect the result.
    """
    return drop_contaminated(docs.select(OUTPUT_COLUMNS), read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target domain, language and source weights, by plain word count.

    Documents from an upsampled source appear once per epoch, and documents without words are
    dropped. A null source is treated as a source in the web domain, and a null language as a
    separate language. Duplicate rows are sampled together.
    """
    with_domain = docs.select(
        *OUTPUT_COLUMNS, map_source_to_domain(F.col("source")).alias("domain")
    )
    return build_mixture(
        with_domain, TRAINING_MIX, count_plain_words(F.col("text"))
    ).select(OUTPUT_COLUMNS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` to every row, regardless of nulls or duplicates."""
    return build_training_shards(docs.select(OUTPUT_COLUMNS))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards and their manifest")
    args = parser.parse_args(argv)
    sharded = run(create_session("corpus pipeline"), args.data)
    written_shards = write_shards(sharded, f"{args.output}/shards")
    build_file_manifest(written_shards, ["lang", "source", "n_chars"]).write.parquet(
        f"{args.output}/manifest"
    )


if __name__ == "__main__":
    main()
