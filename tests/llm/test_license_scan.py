import random

import pytest

from courselake.crosscheck import get_crosscheck_sql
from courselake.llm import license_scan, queries
from courselake.llm.license_notices import LICENSE_NAMES, LicenseTemplate
from courselake.llm.license_scan import scan_licenses
from tests.llm.corpora import (
    tokenize_normalized,
    generate_words,
    texts,
    ngrams,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, sort_rows, physical_plan, collect_sorted


def brute_force_license_matches(text):
    return sorted(
        (start, start + len(ngram), template_id, template.label, 1.0)
        for template_id, template in enumerate(LICENSE_NAMES)
        for start, ngram in enumerate(
            ngrams(tokenize_normalized(text), len(tokenize_normalized(template.text)))
        )
        if list(ngram) == tokenize_normalized(template.text)
    )


@pytest.mark.parametrize("broadcast_limit", [1000, 0], ids=["broadcast", "shuffled"])
def test_finds_all_license_name_occurrences(
    spark, monkeypatch, nothing_is_small, broadcast_limit
):
    monkeypatch.setattr(license_scan, "_MAX_BROADCAST_GRAMS", broadcast_limit)
    rng = random.Random(3)
    vocab = [
        "MIT",
        "MİT",
        "apache",
        "General-Public",
        "license",
        "LICENSE.\n",
        "licenseé",
        "x",
    ]
    rows = [(n, " ".join(rng.choices(vocab, k=rng.randrange(30)))) for n in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, "mit license"),
        (0, "MIT license, MIT license"),
    ]
    docs = with_conflicting_columns(
        texts(spark, rows + rows[:9]), "words", "spans", "hash", "template"
    )

    result = scan_licenses(docs, LICENSE_NAMES)

    expected = (
        (doc_id, len(tokenize_normalized(text)), brute_force_license_matches(text))
        for doc_id, text in rows
    )
    assert collect_sorted(result) == sort_rows(expected)


def test_matches_edited_notice_as_one_span_and_ignores_partial_or_reordered_notices(
    spark,
):
    notice = generate_words(1, 30)
    prefix = generate_words(2, 5)
    word_lists = [
        [*prefix, *notice[:10], "new", "words", *notice[10:20], *notice[21:]],
        [*notice, *notice],
        notice[:20],
        [
            word
            for i in range(0, 30, 6)
            for word in notice[i + 3 : i + 6] + notice[i : i + 3]
        ],
        [*generate_words(3, 300_000), *notice],
    ]
    docs = texts(spark, enumerate(map(" ".join, word_lists)))
    result = scan_licenses(docs, [LicenseTemplate("own", " ".join(notice))])
    assert [spans for _, _, spans in collect_sorted(result)] == [
        [(5, 36, 0, "own", 29 / 31)],
        [(0, 30, 0, "own", 1.0), (30, 60, 0, "own", 1.0)],
        [],
        [],
        [(300_000, 300_030, 0, "own", 1.0)],
    ]


def test_labels_standard_notices(spark):
    text = (
        "# Redistribution and use in source and binary forms, with or without any modification,\n"
        "# are permitted provided that the following conditions are met. Photos: CC BY-NC 4.0."
    )
    ((_, _, spans),) = collect_sorted(scan_licenses(texts(spark, [(1, text)])))
    assert [span.label for span in spans] == ["bsd", "cc-by-nc"]
    assert collect_sorted(scan_licenses(texts(spark, []))) == []


def test_query_matches_reference_sql_with_one_scan_and_one_shuffle(spark, data_dir):
    result = queries.license_scan(spark, data_dir)
    plan = physical_plan(result)
    assert (
        plan.count("FileScan") == plan.count("Exchange hash") == 1
        and "Python" not in plan
    )
    base_df = result.drop("labels", "score")
    assert_matches_sql(base_df, data_dir, get_crosscheck_sql("license_name_places"))
    for row in result.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0
