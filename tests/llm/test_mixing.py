import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from courselake.llm import mixing, queries
from courselake.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    compute_leaf_budgets,
    build_mixture,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, physical_plan, collect_sorted

SCHEMA = "doc_id long, domain string, source string, n long"


def test_redistributes_unmet_budget_to_siblings_before_ancestors(spark):
    leaf_tokens = {
        ("web", "en", "small"): 50,
        ("web", "en", "large"): 5000,
        ("web", "de", "large"): 5000,
        ("web", "de", "banned"): 5000,
        ("books", "en", "small"): 30,
        ("books", None, "small"): 70,
        ("news", "en", "large"): 5000,
    }
    rows = [
        (doc_id, *path, tokens)
        for doc_id, (path, tokens) in enumerate(leaf_tokens.items())
    ]
    docs = make_df(
        spark, "doc_id long, domain string, lang string, source string, n long", rows
    )
    weights = {("web",): 2, (WILDCARD, "en"): 3, (WILDCARD, WILDCARD, "banned"): 0}
    config = MixtureConfig(
        ["domain", "lang", "source"], weights, tokens=2000, max_epochs=2
    )

    budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(docs, config, "n").collect()
    }

    # Books can supply only 200 of their 500 tokens, so web and news split the remaining 1800 2:1.
    assert budgets == {
        ("web", "en", "small"): 100,
        ("web", "en", "large"): 800,
        ("web", "de", "large"): 300,
        ("books", "en", "small"): 60,
        ("books", None, "small"): 140,
        ("news", "en", "large"): 600,
    }


@pytest.mark.parametrize(
    "histogram_bits", [8, 3], ids=["one histogram", "three histograms"]
)
def test_samples_each_leaf_in_epoch_and_hash_order_until_budget_is_met(
    spark, nothing_is_small, monkeypatch, histogram_bits
):
    monkeypatch.setattr(mixing, "_HISTOGRAM_BITS", histogram_bits)
    rng = random.Random(1)
    sources = ["hot"] * 10 + ["a", "a", "b", None]
    rows = [
        (n, rng.choice("xy"), rng.choice(sources), rng.randint(1, 99))
        for n in range(1500)
    ]
    rows += [
        rows[0],
        (None, "x", "a", 5),
        (1500, "x", "a", 0),
        (1501, None, None, None),
    ]
    rows += [(1502, "y", "long", 200_000)]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "epoch", "path", "row", "tokens"
    )
    config = MixtureConfig(
        ["domain", "source"], {("x",): 1.5}, tokens=60_000, max_epochs=3, seed=5
    )

    mixture = build_mixture(docs, config, "n")

    epochs_df = docs.filter("n > 0").withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(5), "epoch", "doc_id", "n"), 1)
    remaining_budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(docs, config, "n").collect()
    }
    assert sum(remaining_budgets.values()) == pytest.approx(60_000, abs=5)
    expected = Counter()
    for row in epochs_df.orderBy("epoch", sort_key).collect():
        if (
            remaining_budgets[row.domain, row.source] > 0
            or (row.doc_id, row.epoch) in expected
        ):
            remaining_budgets[row.domain, row.source] -= row.n
            expected[row.doc_id, row.epoch] += 1
    result = mixture.collect()
    assert Counter((row.doc_id, row.epoch) for row in result) == expected
    assert {row[4:] for row in result} == {
        ("mine", "mine", "mine", epoch) for epoch in range(3)
    }
    assert "Python" not in physical_plan(mixture)


def test_handles_oversized_budget_zero_budget_and_empty_input(spark):
    docs = make_df(spark, SCHEMA, [(1, "x", "a", 5), (2, "x", "b", 7)])
    config = MixtureConfig(["source"], share=9.0, max_epochs=2)
    assert collect_sorted(build_mixture(docs, config, "n"), "doc_id", "epoch") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert collect_sorted(build_mixture(docs, replace(config, tokens=0), "n")) == []
    assert collect_sorted(build_mixture(make_df(spark, SCHEMA, []), config, "n")) == []


@pytest.mark.parametrize("weights", [{("a",): -1}, {("a", "b"): 1}])
def test_config_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(["source"], weights)


def test_query_upsamples_rare_domains_towards_target_weights(spark, data_dir):
    mixture = queries.source_mixture(spark, data_dir)
    tokens = dict(mixture.groupBy("domain").sum("n_tokens").collect())
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    expected = {"web": 0.45, "books": 0.2, "news": 0.15, "science": 0.2}
    assert shares == pytest.approx(expected, abs=0.04)
