import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from courselake.crosscheck import get_crosscheck_sql
from courselake.llm import queries, substring_dedup
from courselake.llm.substring_dedup import factorize, remove_repeated_passages
from tests.llm.corpora import generate_words, texts, ngrams, with_conflicting_columns
from tests.support import assert_matches_sql, sort_rows, physical_plan, collect_sorted


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_substring_dedup(rows, ngram_size):
    first_doc_ids = {}
    for doc_id, text in sort_rows(rows):
        for ngram in ngrams(split_on_whitespace(text), ngram_size):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams(words, ngram_size))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
            for offset in range(ngram_size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def collect_dedup_results(df):
    return sort_rows(
        (r.doc_id, r.n_words, r.n_removed, split_on_whitespace(r.text))
        for r in df.collect()
    )


@given(*[st.lists(st.sampled_from([b"a", b"b"]), max_size=30)] * 2, st.integers(1, 5))
def test_factors_occur_in_reference_and_cover_all_shared_ngrams(
    words, reference, ngram_size
):
    factors = list(factorize(words, reference, ngram_size, [range(len(words))]))
    ref_ngrams = set(ngrams(reference, ngram_size))
    match_starts = [
        i for i, ngram in enumerate(ngrams(words, ngram_size)) if ngram in ref_ngrams
    ]
    covered = {i for factor in factors for i in range(*factor)}
    assert covered == {
        start + offset for start in match_starts for offset in range(ngram_size)
    }
    assert all(
        tuple(words[start:end]) in ngrams(reference, end - start)
        for start, end in factors
    )


def test_finds_match_across_factor_boundary():
    factors = factorize(b"a b c d e".split(), b"a b c d x c d e".split(), 3, [range(5)])
    assert list(factors) == [(0, 4), (2, 5)]


@pytest.mark.parametrize(
    "block_words, passes, merge_after", [(3, 2, 5), (256, 1, 2**21)]
)
def test_matches_brute_force_across_settings(
    spark, monkeypatch, block_words, passes, merge_after
):
    monkeypatch.setattr(substring_dedup, "_ENTRIES_PER_MERGE", merge_after)
    rng = random.Random(4)
    vocabulary = ["a", "A", "é b", "x" * 9, "x" * 40, "x" * 39 + "y"]

    def generate_text():
        words = rng.choices(vocabulary, k=rng.randrange(40))
        return "".join(word + rng.choice([" ", "\n", "\t\x0b "]) for word in words)

    repeated_text = " ".join(generate_words(1, 30))
    rows = [
        (i - 20, repeated_text if i % 3 == 0 else generate_text()) for i in range(150)
    ]
    rows += [
        rows[0],
        rows[1],
        (7, generate_text()),
        (None, repeated_text),
        (None, repeated_text),
        (200, None),
        (201, " "),
    ]
    rng.shuffle(rows)
    docs = with_conflicting_columns(
        texts(spark, rows), "blocks", "spans", "n_words", "source_id"
    )
    result = remove_repeated_passages(docs, 5, block_words, passes)
    assert collect_dedup_results(result) == sort_rows(
        brute_force_substring_dedup(rows, 5)
    )


def test_remaining_text_preserves_whitespace(spark):
    docs = texts(spark, [(1, "b c d"), (2, " a\nb  c\td e\n\nf"), (3, None), (4, "")])
    assert collect_sorted(remove_repeated_passages(docs, min_words=3)) == [
        (1, 3, 0, [], "b c d"),
        (2, 6, 3, [(1, 4)], " a\ne\n\nf"),
        (3, 0, 0, [], None),
        (4, 0, 0, [], ""),
    ]


def test_very_long_texts_are_fully_parsed(spark):
    words = generate_words(2, 300_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join([*generate_words(3, 100_000), *words[-13:]])),
    ]
    rows += [(3, "ha " * 50_000), (4, "ha " * 60_000)]
    result = remove_repeated_passages(texts(spark, rows))
    assert collect_sorted(result, "doc_id", "n_removed") == [
        (1, 0),
        (2, 13),
        (3, 0),
        (4, 60_000),
    ]


@pytest.fixture
def searches(monkeypatch):
    """Capture the input buckets and output routes of each index search."""
    calls = []
    original_apply = GroupedData.applyInArrow

    def apply_spy(buckets, *args):
        calls.append((buckets, original_apply(buckets, *args)))
        return calls[-1][1]

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_spy)
    return calls


def test_repeated_passage_is_not_reported_by_every_bucket(spark, monkeypatch, searches):
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_BUCKET", 64)
    # Two copies of a synthetic 5000-word passage, read by different tasks.
    passage = F.lit(" ".join(f"w{i}" for i in range(5000)))
    docs = spark.range(2, numPartitions=2).toDF("doc_id").withColumn("text", passage)
    assert collect_sorted(remove_repeated_passages(docs), "doc_id", "n_removed") == [
        (0, 0),
        (1, 5000),
    ]
    ((_, routes),) = searches
    assert routes.count() < 5000 / 5


def test_common_phrase_in_different_contexts_does_not_skew_buckets(spark, searches):
    # Synthetic text: ten words common to all documents, surrounded by words unique to each pair.
    def make_text(pair_id):
        pair_words = [f"w{pair_id}x{i}" for i in range(6)]
        return " ".join([*pair_words[:3], *"abcdefghij", *pair_words[3:]])

    rows = [(doc_id, make_text(doc_id % 1000)) for doc_id in range(2000)]
    result = remove_repeated_passages(texts(spark, rows))
    assert collect_dedup_results(result) == sort_rows(
        brute_force_substring_dedup(rows, 13)
    )
    ((buckets, _),) = searches
    sizes = [
        size for _, size in buckets.agg(F.sum(F.octet_length("entries"))).collect()
    ]
    assert max(sizes) < sum(sizes) / 16


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(remove_repeated_passages(texts(spark, []))) == []


def test_block_splitting_and_parsing_reuse_text_shuffle(spark, data_dir):
    result = queries.substring_dedup(spark, data_dir)
    result.collect()
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", physical_plan(result))


def test_query_matches_crosscheck_sql(spark, data_dir):
    result = queries.substring_dedup(spark, data_dir)
    assert_matches_sql(result, data_dir, get_crosscheck_sql("substring_dedup"))
