"""Test the graph and fuzzy matching operators against brute-force reference results."""

import random
from itertools import combinations

import numpy as np
import pytest

from courselake.entities import STUDENTS
from courselake.operators import similar_text
from courselake.operators.components import connected_components
from courselake.operators.pagerank import pagerank
from courselake.quality.accounts import duplicate_account_groups
from tests.support import make_df, collect_sorted, make_silver


def bounded_edit_distance(left, right):
    """Return the edit distance if it is 0 or 1, otherwise None."""
    shorter, longer = sorted([left, right], key=len)
    for pos in range(len(longer) if left != right else 0):
        candidate = longer[:pos] + longer[pos + 1 :]
        if candidate == (
            shorter[:pos] + shorter[pos + 1 :] if len(left) == len(right) else shorter
        ):
            return 1
    return 0 if left == right else None


def test_pairs_within_one_edit(spark, monkeypatch):
    monkeypatch.setattr(similar_text, "_TILE_ROWS", 2)
    rng = random.Random(3)
    texts = ["".join(rng.choices("aé😀", k=rng.randint(1, 4))) for _ in range(120)]
    for length in (63, 64, 65, 128, 129, 700):
        long_text = "".join(rng.choices("abcя", k=length))
        texts.append(long_text)
        for pos in {0, 62, 63, 64, 65, length - 1, length}:
            head, tail = long_text[:pos], long_text[pos:]
            texts += [
                head + "ü" + tail,
                head + tail[1:],
                head + "ü" + tail[1:],
                head + "üü" + tail,
            ]
    rows = [(i, "y" if i % 7 else "x", text) for i, text in enumerate(texts)]

    expected = [
        (a[0], b[0], distance)
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and (distance := bounded_edit_distance(a[2], b[2])) is not None
    ]
    texts_df = make_df(spark, "id long, block string, text string", rows)
    result = similar_text.find_pairs_within_one_edit(texts_df)
    assert collect_sorted(result) == expected


def test_connected_components_on_long_chain_star_and_self_loop(spark, nothing_is_small):
    chain = [(node, node + 1) for node in range(-100, 100)]
    star = [(leaf, 2000) for leaf in range(1000, 1200)]
    edges_df = make_df(
        spark, "a long, b long", [*chain, *star, *star, (5000, 5000), (6001, 6000)]
    )
    groups = {}
    for node, component in collect_sorted(connected_components(edges_df)):
        groups.setdefault(component, []).append(node)
    expected = [[*range(-100, 101)], [*range(1000, 1200), 2000], [6000, 6001]]
    assert sorted(groups.values()) == expected


def test_duplicate_accounts_match_on_email_or_name_ignoring_blanks(spark):
    # Synthetic accounts.
    students = [
        (1, "Ann Lee", "a@example.com", "Pune", None),
        (2, "A Lee", "A@Example.com", "Oslo", None),
        (3, "a lee ", "other@example.com", " OSLO", None),
        (4, "Ann Lee", " ", "Rome", None),
        (5, " ", " ", "Rome", None),
        (6, " ", None, "Rome", None),
    ]
    groups_df = duplicate_account_groups(
        make_silver(spark, {STUDENTS: students}).students
    )
    assert collect_sorted(groups_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def solve_pagerank(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport)


@pytest.mark.parametrize(
    "edges",
    [[], [(0, 1, 5), (1, 0, 1), (1, 2, 1), (2, 3, 2), (4, 3, 1)]],
    ids=["none", "some"],
)
def test_pagerank_converges_to_fixed_point(spark, edges):
    nodes = range(6)
    scores_df = pagerank(
        make_df(spark, "node long", [(node,) for node in nodes]),
        make_df(spark, "source long, target long, weight long", edges),
    )
    assert [score for _, score in collect_sorted(scores_df)] == pytest.approx(
        solve_pagerank(nodes, edges)
    )
