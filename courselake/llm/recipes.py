"""Mixture and sharding configuration for the training corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm.mixing import WILDCARD, MixtureConfig
from courselake.llm.sharding import assign_hilbert_shards

NUM_SHARDS = 8

# The curated sources by domain. Every other source counts as web.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "science": ("src10", "src11"),
}

TRAINING_MIX = MixtureConfig(
    levels=("domain", "lang", "source"),
    weights={
        ("web",): 0.45,
        ("books",): 0.20,
        ("news",): 0.15,
        ("science",): 0.20,
        (WILDCARD, "en"): 3.0,
    },
    share=0.8,
    max_epochs=2,
    seed=17,
)


def map_source_to_domain(source: Column) -> Column:
    curated_domains = [
        F.when(source.isin(*names), domain) for domain, names in CURATED_SOURCES.items()
    ]
    return F.coalesce(*curated_domains, F.lit("web"))


def stored_size_bytes(text: Column) -> Column:
    """Return a text's size in a training file: its UTF-8 bytes plus one separator byte."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + 1


def build_training_shards(docs_df: DataFrame) -> DataFrame:
    """Assign documents to byte-balanced shards that can be pruned by language, source and length."""
    size = stored_size_bytes(F.col("text"))
    return assign_hilbert_shards(
        docs_df,
        ["lang", "source", size],
        NUM_SHARDS,
        size,
        tie_breakers=[F.xxhash64("text"), "doc_id"],
    )
