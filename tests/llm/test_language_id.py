import pytest
from pyspark.sql import functions as F

from courselake.llm import language_id, queries
from courselake.llm.language_id import identify_language, train_dictionaries
from courselake.llm.tables import read_documents
from tests.llm.corpora import generate_text, texts, with_conflicting_columns
from tests.support import make_df, physical_plan, collect_sorted

TRAINING_ROWS = [
    (lang, generate_text(lang, seed))
    for lang in ("aa", "bb", "cc")
    for seed in range(30)
]


def make_labelled_df(spark, rows):
    return make_df(spark, "lang string, text string", rows).coalesce(2)


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(make_labelled_df(spark, TRAINING_ROWS), sample_size=20)


def test_training_ignores_row_order_duplicates_and_invalid_rows(spark, dictionaries):
    invalid_rows = [(None, generate_text("aa", 99)), ("aa", None), ("dd", "12 ?")]
    rows = [*reversed(TRAINING_ROWS), *TRAINING_ROWS[:15] * 40, *invalid_rows]
    docs = with_conflicting_columns(
        make_labelled_df(spark, rows), "draw", "cutoff", "place"
    )
    assert train_dictionaries(docs, sample_size=20) == dictionaries


def test_identifies_unseen_documents_using_full_text(spark, dictionaries):
    long_mixed_text = (
        f"{generate_text('aa', 100, 20_000)} {generate_text('cc', 100, 200_000)}"
    )
    rows = [
        (1, generate_text("aa", 100)),
        (1, generate_text("aa", 100)),
        (2, generate_text("bb", 100, 8).upper()),
        (3, long_mixed_text),
        (4, None),
        (5, ""),
        (None, "12 ² ?"),
    ]
    docs = with_conflicting_columns(
        texts(spark, rows), "lang", "score", "lang_pred", "rejected"
    )
    result = identify_language(docs, dictionaries)
    assert collect_sorted(result, "doc_id", "lang_pred", "rejected", "lang") == [
        *(
            (n, lang, False, "mine")
            for n, lang in [(1, "aa"), (1, "aa"), (2, "bb"), (3, "cc")]
        ),
        *((n, "und", True, "mine") for n in (4, 5, None)),
    ]
    plan = physical_plan(result.filter("NOT rejected"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_low_margin_predictions(spark, dictionaries):
    mixed_rows = [
        (n, f"{generate_text('aa', 7, n)} {generate_text('bb', 7, 200 - n)}")
        for n in range(0, 201, 5)
    ]
    result = collect_sorted(
        identify_language(texts(spark, mixed_rows), dictionaries).drop("text")
    )
    assert all(rejected == (score < 0.02) for _, _, score, rejected in result)
    rejected_aa_counts = [aa_count for aa_count, _, _, rejected in result if rejected]
    assert (
        rejected_aa_counts
        and 50 < min(rejected_aa_counts)
        and max(rejected_aa_counts) < 170
    )


def test_handles_ties_and_fewer_than_two_languages(spark, dictionaries):
    def predict(candidates):
        return collect_sorted(
            identify_language(texts(spark, [(1, "kalo")]), candidates).drop(
                "doc_id", "text"
            )
        )

    assert predict({"y": dictionaries["aa"], "x": dictionaries["aa"]}) == [
        ("x", 0.0, True)
    ]
    assert predict({"x": b" a "}) == [("x", 1.0, False)]
    assert predict({}) == [("und", 0.0, True)]


def test_handles_empty_input_and_rejects_too_many_labels(
    spark, dictionaries, monkeypatch
):
    assert train_dictionaries(make_labelled_df(spark, [])) == {}
    assert collect_sorted(identify_language(texts(spark, []), dictionaries)) == []
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="different labels"):
        train_dictionaries(make_labelled_df(spark, TRAINING_ROWS))


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    result = queries.language_id(spark, data_dir).join(
        read_documents(spark, data_dir), "doc_id"
    )
    held_out_df = result.filter("held_out AND lang IS NOT NULL AND text IS NOT NULL")
    accuracy, rejection_rate, scores_in_range = held_out_df.agg(
        F.expr("avg(int(lang = lang_pred))"),
        F.expr("avg(int(rejected))"),
        F.expr("every(score BETWEEN 0 AND 1)"),
    ).first()
    assert accuracy > 0.97 and rejection_rate < 0.02 and scores_in_range
