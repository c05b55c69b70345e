import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from courselake.llm import near_dedup, queries
from courselake.llm.bag_minhash import build_shingle_bags, compute_signatures
from courselake.llm.near_dedup import (
    SimilarityConfig,
    _build_remaining_tiles,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from courselake.llm.overlap_bounds import find_candidate_clusters
from courselake.llm.tables import read_documents
from tests.llm.corpora import (
    tokenize_normalized,
    generate_words,
    texts,
    ngrams,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def count_shingles(text):
    words = tokenize_normalized(text)
    return Counter(ngrams(words, min(5, len(words))) if words else [])


def are_similar(bag_a, bag_b):
    if bag_a.keys().isdisjoint(bag_b.keys()):
        return False
    return 5 * (bag_a & bag_b).total() >= 4 * (bag_a | bag_b).total()


def brute_force_clusters(rows):
    rows = [
        (doc_id, text or "", count_shingles(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    clusters = {doc_id: {doc_id} for doc_id, _, _ in rows}
    for (id_a, text_a, bag_a), (id_b, text_b, bag_b) in combinations(rows, 2):
        if text_a == text_b or are_similar(bag_a, bag_b):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted((doc_id, min(members)) for doc_id, members in clusters.items())


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"e{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize(
    "first, second",
    [
        ({"a": 1}, {"a": 3}),
        ({"a": 5, "b": 700}, {"a": 6, "b": 1000, "c": 2}),
        (
            {f"w{n}": 1 + n % 4 for n in range(900)},
            {f"w{n}": 1 + n % 3 for n in range(100, 999)},
        ),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    first, second = Counter(first), Counter(second)
    encoded_texts = [
        " ".join(f"{word}x{trial}" for word in bag.elements()).encode()
        for trial in range(100)
        for bag in (first, second)
    ]
    signatures = compute_signatures(build_shingle_bags(encoded_texts, 1), 128)
    exact_jaccard = (first & second).total() / (first | second).total()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        exact_jaccard, abs=0.015
    )


def test_signatures_are_independent_of_batching():
    encoded_texts = [
        " ".join(generate_words(n, size)).encode()
        for n, size in enumerate([1, 0, 7, 5000, 60])
    ]
    unbatched = [
        compute_signatures(build_shingle_bags([text], 5), 125)[0]
        for text in encoded_texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(encoded_texts, 5), 125), unbatched
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(cell_shingles=1500),
        SimilarityConfig(cell_texts=4),
    ],
    ids=["one cell", "split by shingles", "split by texts"],
)
def test_clusters_match_brute_force(spark, similarity):
    rng = random.Random(8)
    edit_chain = [generate_words(1, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    variants = [
        apply_random_edits(generate_words(2, 150), rng.randint(1, 4), rng)
        for _ in range(50)
    ]
    threshold_cases = [
        generate_words(3, 104),
        generate_words(3, 84),
        generate_words(4, 104),
        generate_words(4, 83),
    ]
    same_shingle_set = [
        generate_words(5, 20) * 2,
        generate_words(5, 20) * 6,
        generate_words(5, 20) * 7,
    ]
    unrelated = [generate_words(seed, 30) for seed in range(10, 30)]
    word_lists = [
        *edit_chain,
        *variants,
        *threshold_cases,
        *same_shingle_set,
        *unrelated,
        *[generate_words(6, 9)] * 50,
    ]
    corpus = [
        *map(" ".join, word_lists),
        "Hi, you!",
        "hi you",
        "hi",
        "?!",
        "?!",
        "...",
        "",
        None,
    ]
    rng.shuffle(corpus)
    rows = [
        *enumerate(corpus, start=-5),
        (0, corpus[5]),
        (1, corpus[9]),
        (None, corpus[0]),
    ]

    docs = with_conflicting_columns(
        texts(spark, rows), "class_id", "node", "load", "cell"
    )
    assert collect_sorted(
        cluster_near_duplicates(docs, similarity)
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize("tasks", [1, 7], ids=["within a batch", "across batches"])
def test_clusters_sharing_only_boilerplate_are_not_candidates(spark, tasks):
    rows = [
        (node, [*generate_words(0, 70), *generate_words(node, 30)])
        for node in range(1, 20)
    ]
    rows += [rows[0]] * 5 + [
        (20, generate_words(20, 104)),
        (21, generate_words(20, 84)),
        (22, generate_words(20, 131)),
    ]
    rows += [
        (node, [*generate_words(30, 89), *generate_words(node, 15)])
        for node in (31, 32)
    ]
    encoded_rows = [(node, " ".join(words).encode()) for node, words in rows]
    docs = make_df(spark, "node long, text binary", encoded_rows).repartition(tasks)
    candidates_df = find_candidate_clusters(docs, 2**22, 5, 0.8)
    assert collect_sorted(candidates_df) == [
        (20, False),
        (21, False),
        (31, True),
        (32, True),
    ]


def test_work_is_linear_for_variants_of_original_and_template(spark, monkeypatch):
    # Each variant has similarity 0.85 to its source and 0.74 to other variants of that source.
    # The original is in the corpus, but the template is not.
    original = generate_words(1, 174)
    template = generate_words(2, 174)
    variants = [
        [*(original, template)[n % 2], *generate_words(10 + n, 30)] for n in range(1000)
    ]
    real_links, row_counts = near_dedup._links, []

    def links_spy(cells_df, *args):
        row_counts.append(cells_df.count())
        return real_links(cells_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    docs = texts(spark, enumerate(map(" ".join, [*variants, original])))
    clusters_df = cluster_near_duplicates(docs, SimilarityConfig(cell_shingles=4096))

    assert collect_sorted(clusters_df) == [(n, n if n % 2 else 0) for n in range(1001)]
    cell_row_count, tile_row_count = row_counts
    assert cell_row_count < 20 * len(variants) and tile_row_count == 0


def test_tiles_cover_all_pairs_except_within_fringe_or_largest_cluster(spark):
    fringe = range(60)
    singletons = range(60, 80)
    largest_cluster = range(80, 130)
    rows = [(0, n, min(n, largest_cluster[0]), 256, n in fringe) for n in range(130)]
    rows += [(1, n, n, 256, True) for n in range(200, 260)]
    members_df = make_df(
        spark, "pivot long, doc_id long, node long, load long, is_fringe boolean", rows
    )

    tiles = {}
    for doc_id, _, tile in collect_sorted(
        _build_remaining_tiles(members_df, SimilarityConfig(cell_shingles=1024))
    ):
        tiles.setdefault(tile, []).append(doc_id)

    covered_pairs = {pair for ids in tiles.values() for pair in combinations(ids, 2)}
    skippable_pairs = {*combinations(fringe, 2), *combinations(largest_cluster, 2)}
    assert (
        covered_pairs - skippable_pairs
        == set(combinations(range(130), 2)) - skippable_pairs
    )
    assert len(covered_pairs & skippable_pairs) < len(skippable_pairs) / 5


def test_keeps_one_full_row_per_cluster_including_long_documents(spark):
    long_doc = generate_words(1, 250_000)
    shared_prefix_text = " ".join([*long_doc[:150_000], *generate_words(2, 100_000)])
    rows = [
        (3, " ".join(long_doc)),
        (2, " ".join(long_doc[100:])),
        (4, shared_prefix_text),
        (5, "b"),
        (5, "a"),
    ]
    docs = with_conflicting_columns(
        texts(spark, [*rows, (5, "a"), (None, "a"), (None, "a")]), "row", "_place"
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert [(row[0], len(row[1]) == 1, *row[2:]) for row in collect_sorted(result)] == [
        (doc_id, doc_id in (5, None), "mine", "mine")
        for doc_id in (2, 4, 5, None, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(cluster_near_duplicates(texts(spark, []))) == []


def test_query_clusters_match_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        collect_sorted(read_documents(spark, data_dir), "doc_id", "text")
    )
    assert collect_sorted(queries.near_duplicates(spark, data_dir)) == [
        (doc_id, cluster_id, doc_id != cluster_id) for doc_id, cluster_id in expected
    ]
