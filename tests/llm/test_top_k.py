import random

import pytest

from courselake.crosscheck import get_crosscheck_sql
from courselake.llm import queries
from courselake.llm.top_k import top_k_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, make_df, physical_plan, collect_sorted


def make_vectors_df(spark, rows, element_type="long"):
    return make_df(
        spark, f"vec_id long, embedding array<{element_type}>", rows
    ).coalesce(2)


def brute_force_top_k(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in corpus_rows
        ]
        top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(
    "block_bytes, fan_in", [(2**24, 16), (600, 2)], ids=["few", "many tiles"]
)
def test_matches_brute_force_across_tilings_including_ties(spark, block_bytes, fan_in):
    rng = random.Random(5)
    rows = [
        (
            vec_id,
            (
                [1, 1, 1]
                if vec_id % 3 == 0
                else rng.choices(range(-2, 3), k=rng.randrange(5))
            ),
        )
        for vec_id in range(-20, 130)
    ]
    edge_cases = [
        rows[1],
        (rows[2][0], [9, 9, 9, 9]),
        (None, [9]),
        (200, None),
        (201, [9, None]),
    ]
    corpus_df = with_conflicting_columns(
        make_vectors_df(spark, rows + edge_cases), "shard", "block", "score", "rank"
    )
    query_df = make_vectors_df(spark, rows[:30] + edge_cases)
    result = top_k_inner_products(
        query_df, corpus_df, 7, block_bytes=block_bytes, fan_in=fan_in
    )
    assert collect_sorted(result) == sorted(brute_force_top_k(rows[:30], rows, 7))
    assert "Join" not in physical_plan(result) and "Cartesian" not in physical_plan(
        result
    )


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    corpus_df = make_vectors_df(
        spark, [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0]), (4, [-(2**62)])]
    )
    result = top_k_inner_products(
        make_vectors_df(spark, [(0, [2**30, 1])]), corpus_df, 20
    )
    assert [row[2:] for row in collect_sorted(result)] == [
        (3, 2**63 - 1),
        (2, 2**60 + 1),
        (1, 2**60),
        (4, -(2**63)),
    ]


def test_float_search_can_include_self_matches_and_skips_non_finite_vectors(spark):
    rows = [
        (1, [0.5, 2.0]),
        (2, [1.0, 0.25]),
        (3, [float("nan"), 1.0]),
        (4, [float("inf"), 1.0]),
    ]
    corpus_df = make_vectors_df(spark, rows, "float")
    result = top_k_inner_products(corpus_df, corpus_df, 1, exclude_same_id=False)
    assert collect_sorted(result) == [(1, 1, 1, 4.25), (2, 1, 2, 1.0625)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    one_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for query_df, corpus_df in [
        (one_row_df, empty_df),
        (empty_df, one_row_df),
        (one_row_df, one_row_df),
    ]:
        assert collect_sorted(top_k_inner_products(query_df, corpus_df, 3)) == []


def test_query_matches_crosscheck_sql(spark, data_dir):
    result = queries.exact_top_k(spark, data_dir)
    assert_matches_sql(result, data_dir, get_crosscheck_sql("exact_top_k"))
