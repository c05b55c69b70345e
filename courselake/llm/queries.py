"""Queries that run each corpus operator on a directory's full tables with production settings."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.decontamination import find_contamination
from courselake.llm.language_id import identify_language, train_dictionaries
from courselake.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES
from courselake.llm.license_scan import scan_licenses
from courselake.llm.mixing import build_mixture
from courselake.llm.near_dedup import cluster_near_duplicates
from courselake.llm.pii import pseudonymize_pii
from courselake.llm.recipes import (
    TRAINING_MIX,
    map_source_to_domain,
    stored_size_bytes,
    build_training_shards,
)
from courselake.llm.sharding import write_shards
from courselake.llm.substring_dedup import remove_repeated_passages
from courselake.llm.tables import read_benchmark, read_documents, read_embeddings
from courselake.llm.token_counts import Vocabulary, count_tokens
from courselake.llm.top_k import is_finite, top_k_inner_products
from courselake.llm.words import count_plain_words, normalize_whitespace
from courselake.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

SURROGATE_KEY_SETTING = "spark.courselake.surrogates.secret"
CONTEXT_TOKENS = 2048


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, one row per document occurrence, using plain words as tokens."""
    word_counts_df = read_documents(spark, data_dir).select(
        "doc_id",
        map_source_to_domain(F.col("source")).alias("domain"),
        "lang",
        "source",
        count_plain_words(F.col("text")).alias("n_tokens"),
    )
    return build_mixture(materialize(word_counts_df), TRAINING_MIX, F.col("n_tokens"))


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        log.warning(
            "Without %s, anyone can check a guess at an original", SURROGATE_KEY_SETTING
        )
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize_pii(docs_df, key.encode()).select(
        "doc_id",
        "text",
        F.size("replacements").cast("long").alias("n_replaced"),
        _join_sorted_distinct(F.col("replacements.kind")).alias("kinds"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names one of the three base licenses, and all licenses found."""
    scanned_df = scan_licenses(
        read_documents(spark, data_dir), (*LICENSE_NAMES, *LICENSE_NOTICES)
    )
    base_spans = F.filter("spans", lambda span: span.template < len(LICENSE_NAMES))
    return scanned_df.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and the remaining text's hash."""
    normalized_text = normalize_whitespace(F.coalesce("text", F.lit("")))
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_words=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th vector, with components quantized to 1/64."""
    quantized = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors_df = read_embeddings(spark, data_dir).filter(is_finite(F.col("embedding")))
    vectors_df = vectors_df.select("vec_id", quantized.alias("embedding"))
    return top_k_inner_products(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids = F.col("hits.item_id")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(F.array_distinct(item_ids)).cast("long").alias("n_items"),
        F.sha2(_join_sorted_distinct(item_ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to eight shards balanced by byte size and list the written records."""
    sharded_df = build_training_shards(read_documents(spark, data_dir))
    return write_shards(sharded_df, new_scratch_path(spark, "shards")).select(
        "doc_id",
        stored_size_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but the smallest id in each cluster."""
    clusters_df = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and marking the rest ``held_out``."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs_df = read_documents(spark, data_dir).withColumn(
        "held_out", is_held_out.eqNullSafe(True)
    )
    dictionaries = train_dictionaries(docs_df.filter("NOT held_out"))
    return identify_language(docs_df, dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the model's context window."""
    tokenizer = tokenizer or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return count_tokens(
        read_documents(spark, data_dir), Vocabulary.load(tokenizer)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
