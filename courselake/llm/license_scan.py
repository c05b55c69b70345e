"""Detect exact and reworded license notices by diagonal voting, using only DataFrame operations.

Each document's word n-grams are hashed and joined to the template n-grams. A match between document
word i and template word j votes for diagonal i - j, so an exact copy puts all its votes on one
diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals
are merged into a candidate span, which is verified by aligning its words with the template.

Votes include their word positions, so the corpus is scanned once and no text is shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.llm.license_notices import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from courselake.llm.words import NORMALIZED_BYTES, extract_normalized_words
from courselake.operators.skew import skew_aware_join

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]
_MAX_BROADCAST_GRAMS = 500_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*LICENSE_NAMES, *LICENSE_NOTICES),
    ngram_size: int = 3,
    max_shift: int = 6,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_words`` and verified ``spans`` in text order.

    Each span has normalized word offsets ``first_word`` to ``end_word`` (0-based, end-exclusive),
    the ``template`` index, its ``label``, and a ``score``: the aligned word count divided by the
    template or span length, whichever is greater. Every occurrence is reported, and spans of
    different templates may overlap. A template shorter than ``ngram_size`` is a single n-gram.
    Diagonals up to ``max_shift`` apart are merged, unless the template requires an exact match.

    Null or empty texts have no words and no spans. Rows with the same id (including null) and text
    are treated as one document. Other columns are ignored.
    """
    ngrams = _build_template_ngrams(templates, ngram_size, max_shift)
    votes = _match_ngrams(docs, ngrams).repartition(*_DOCUMENT_COLUMNS)
    spans = _verify_spans(_merge_diagonals(votes))
    doc_spans = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return doc_spans.drop("text_hash")


def _build_template_ngrams(
    templates: Sequence[LicenseTemplate], ngram_size: int, max_shift: int
) -> list[dict]:
    ngrams = []
    for template_idx, template in enumerate(templates):
        words = [
            word.decode()
            for word in template.text.encode().translate(NORMALIZED_BYTES).split()
        ]
        if not words:
            raise ValueError(f"A template for {template.label} has no words")
        size = min(ngram_size, len(words))
        metadata = {
            "label": template.label,
            "length": len(words),
            "min_score": float(template.min_score),
            # Keep the shift below the template length so back-to-back notices produce two spans.
            "shift": min(max_shift, len(words) // 3) if template.min_score < 1 else 0,
        }
        for position in range(len(words) - size + 1):
            ngram_text = " ".join(words[position : position + size])
            ngrams.append(
                {
                    "template": template_idx,
                    "about": metadata,
                    "size": size,
                    "place": position,
                    "text": ngram_text,
                }
            )
    if not ngrams:
        raise ValueError("A scan needs a template")
    return ngrams


def _build_ngram_index(spark: SparkSession, ngrams: Sequence[dict]) -> DataFrame:
    metadata_schema = "struct<label string, length int, min_score double, shift int>"
    schema = f"array<struct<template int, about {metadata_schema}, size int, place int, text string>>"
    ngrams_df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(ngrams)), schema))
    )
    return ngrams_df.withColumn("hash", F.xxhash64("text"))


def _match_ngrams(docs: DataFrame, ngrams: Sequence[dict]) -> DataFrame:
    """Return one row per template n-gram match, plus placeholder rows so no document is dropped."""
    sizes = sorted({ngram["size"] for ngram in ngrams})
    tokenized = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        extract_normalized_words(F.col("text")).alias("words"),
    ).withColumn("n_words", F.size("words").cast("long"))
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
        for i in range(sizes[-1])
    ]
    windows = tokenized.select(
        *_DOCUMENT_COLUMNS, F.posexplode_outer(F.arrays_zip(*shifted))
    )
    ngram_cols = [
        F.concat_ws(" ", *(f"col.w{i}" for i in range(size))) for size in sizes
    ]
    doc_ngrams = windows.select(
        *_DOCUMENT_COLUMNS,
        F.zeroifnull("pos").alias("word"),
        F.explode(F.array(*ngram_cols)).alias("gram"),
    ).withColumn("hash", F.xxhash64("gram"))

    index = _build_ngram_index(docs.sparkSession, ngrams)
    if len(ngrams) <= _MAX_BROADCAST_GRAMS:
        joined = doc_ngrams.join(F.broadcast(index), "hash", "left")
    else:
        joined = skew_aware_join(
            doc_ngrams,
            index,
            ["hash"],
            "left",
            spread_by=["text_hash", "doc_id", "word"],
        )
    vote = F.struct("word", "place", "size", F.expr("gram = text").alias("is_equal"))
    return joined.filter("template IS NOT NULL OR word = 0").select(
        *_DOCUMENT_COLUMNS,
        "template",
        "about",
        F.expr("word - place AS diagonal"),
        vote.alias("vote"),
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Group nearby diagonals into runs and collect each run's ``votes`` in text order."""
    group_keys = [*_DOCUMENT_COLUMNS, "template", "about"]
    diagonals = votes.groupBy(*group_keys, "diagonal").agg(
        F.collect_set("vote").alias("votes")
    )
    window_spec = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(window_spec)
    runs = diagonals.withColumn("is_apart", gap > F.col("about.shift")).withColumn(
        "run", F.count_if("is_apart").over(window_spec)
    )
    merged = F.sort_array(F.flatten(F.collect_list("votes")))
    return runs.groupBy(*group_keys, "run").agg(merged.alias("votes"))


def _verify_spans(runs: DataFrame) -> DataFrame:
    """Align each run with its template and return its ``span``, or null if below ``min_score``."""

    def extend_alignment(acc: Column, vote: Column) -> Column:
        # Count only the words that advance the alignment in both the document and the template.
        doc_end = vote.word + vote["size"]
        template_end = vote.place + vote["size"]
        new_words = F.least(vote["size"], doc_end - acc.end, template_end - acc.place)
        extended = F.struct(
            F.least(acc["first"], vote.word).alias("first"),
            doc_end.alias("end"),
            template_end.alias("place"),
            (acc.words + new_words).alias("words"),
        )
        return F.when(vote.is_equal & (new_words > 0), extended).otherwise(acc)

    initial = F.expr(
        "named_struct('first', int(NULL), 'end', 0, 'place', 0, 'words', 0)"
    )
    scored = runs.withColumn(
        "aligned", F.aggregate("votes", initial, extend_alignment)
    ).withColumn(
        "score",
        F.expr("aligned.words / greatest(about.length, aligned.end - aligned.first)"),
    )
    span = F.struct(
        F.col("aligned.first").cast("long").alias("first_word"),
        F.col("aligned.end").cast("long").alias("end_word"),
        "template",
        "about.label",
        "score",
    )
    return scored.select(
        *_DOCUMENT_COLUMNS,
        F.when(F.expr("score >= about.min_score"), span).alias("span"),
    )
