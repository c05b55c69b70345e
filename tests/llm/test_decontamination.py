import random

import pytest

from courselake.crosscheck import get_crosscheck_sql
from courselake.llm import queries
from courselake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    tokenize_normalized,
    generate_words,
    texts,
    ngrams,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    sort_rows,
    physical_plan,
    collect_sorted,
)


def items(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def brute_force_contamination(text, benchmark, window_size):
    words = tokenize_normalized(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        ngram_size = min(window_size, len(tokenize_normalized(item_text)))
        patterns = (
            set(ngrams(tokenize_normalized(item_text), ngram_size))
            if ngram_size
            else ()
        )
        for start, ngram in enumerate(ngrams(words, ngram_size)):
            if ngram in patterns:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "max_pattern_bytes", [2**23, 250], ids=["one automaton", "in parts"]
)
def test_hits_match_brute_force(spark, max_pattern_bytes):
    rng = random.Random(6)

    def random_text(max_words):
        words = rng.choices(
            ["a", "A", "ab", "é", "É", "7"], k=rng.randint(2, max_words)
        )
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words)

    benchmark = [(item_id, random_text(9)) for item_id in range(10)]
    benchmark += [
        benchmark[0],
        (10, benchmark[1][1]),
        (11, None),
        (12, "?"),
        (None, "7 7 7"),
    ]
    rows = [(doc_id, random_text(40)) for doc_id in range(100)]
    rows += [rows[0], (None, random_text(40)), (100, None), (101, "")]
    docs = with_conflicting_columns(
        texts(spark, rows), "hits", "n_words", "n_hit", "item_id"
    )

    result = find_contamination(
        docs, items(spark, benchmark), window=4, max_pattern_bytes=max_pattern_bytes
    )

    assert sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            sorted({str(hit.item_id) for hit in row.hits}),
        )
        for row in result.filter("item_id = 'mine'").collect()
    ) == sort_rows(
        (doc_id, *brute_force_contamination(text, benchmark, 4))
        for doc_id, text in rows
    )


def test_question_and_answer_offsets_refer_to_original_text(spark):
    text = "😀 Quiz: WHAT is -- the café's name?\nIt is “x”, Chez   Zoé!"
    benchmark = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q1", "What is the café's name", "chez Zoé"), ("q2", "is the name", None)],
    )
    result = find_contamination(
        texts(spark, [(1, text)]), benchmark, ["question", "answer"]
    )
    assert [
        (text[hit.start : hit.end], hit.item_id) for hit in result.first().hits
    ] == [
        ("WHAT is -- the café's name", "q1"),
        ("Chez   Zoé", "q1"),
    ]


def test_drops_long_document_with_contaminated_suffix_in_one_scan(spark):
    item_words = generate_words(1, 12)
    filler_words = generate_words(2, 400_000)
    rows = [
        (1, " ".join([*filler_words, *item_words[2:]])),
        (2, " ".join([*filler_words, *item_words[3:]])),
        (3, None),
    ]
    docs = with_conflicting_columns(texts(spark, rows), "hits", "document")
    result = drop_contaminated(docs, items(spark, [(1, " ".join(item_words))]))
    assert collect_sorted(result.drop("text")) == [
        (2, "mine", "mine"),
        (3, "mine", "mine"),
    ]
    plan = physical_plan(result)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        collect_sorted(find_contamination(texts(spark, []), items(spark, [(1, "a")])))
        == []
    )
    result = find_contamination(texts(spark, [(1, "a")]), items(spark, []))
    assert collect_sorted(result, "n_words", "n_hit") == [(1, 0)]


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(result, data_dir, get_crosscheck_sql("benchmark_contamination"))
