"""Tests that compare iterative graph algorithms and fuzzy joins with brute-force results."""

from __future__ import annotations

import random
import string

from fieldtally.operators.graphs import find_ancestors, find_connected_components
from fieldtally.operators.similarity import generate_candidate_pairs, find_fuzzy_matches
from tests.support import make_df, values


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def test_find_ancestors_handles_long_chains_and_cycles(spark):
    parents = {node: node + 1 for node in range(20)} | {
        20: 14,
        30: 31,
        31: 30,
        40: 41,
        50: 3,
    }
    expected = []
    for node in parents:
        chain = [parents[node]]
        while chain[-1] in parents and parents[chain[-1]] not in chain:
            chain.append(parents[chain[-1]])
        expected += [
            ("t", node, ancestor, depth) for depth, ancestor in enumerate(chain, 1)
        ]
    edges_df = make_df(
        spark,
        tenant_id=["t"] * len(parents),
        node=list(parents),
        parent=list(parents.values()),
    )
    assert values(find_ancestors(edges_df)) == sorted(expected)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [("path", max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [("hub", 500, leaf) for leaf in range(100, 150)] + [
        ("hub", 7, 3),
        ("hub", 7, 3),
    ]
    tenant_id, high, low = map(list, zip(*edges))
    expected = [("path", node, 0) for node in range(1, 200)] + [("hub", 7, 3)]
    expected += [("hub", node, 100) for node in [*range(101, 150), 500]]
    assert values(
        find_connected_components(
            make_df(spark, tenant_id=tenant_id, high=high, low=low)
        )
    ) == sorted(expected)


def test_fuzzy_join_finds_all_matches_within_two_edits_at_any_length(spark):
    rng = random.Random(4)

    def apply_random_edits(text: str) -> str:
        characters = list(text)
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, len(characters))
            characters[start : start + rng.randint(0, 1)] = rng.choice(["", "a", "😀"])
        return "".join(characters)

    lengths = [
        0,
        1,
        2,
        3,
        5,
        9,
        30,
        31,
        32,
        33,
        34,
        35,
        36,
        62,
        63,
        64,
        65,
        66,
        67,
        68,
        150,
    ]
    references = sorted(
        {"".join(rng.choices("ab😀 ", k=length)) for length in lengths * 2}
    )
    queries = sorted({apply_random_edits(text) for text in references * 8})
    distances = {
        (text, match): edit_distance(text, match)
        for text in queries
        for match in references
        if abs(len(text) - len(match)) <= 2
    }
    matches_df = find_fuzzy_matches(
        make_df(spark, scope=["t"] * len(queries), text=queries),
        make_df(
            spark, scope=["t"] * len(references) + ["other"], text=[*references, "aa"]
        ),
        ["scope"],
    )
    expected = sorted(
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    )
    assert values(matches_df, "text", "match", "distance") == expected


def test_common_prefix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(6)
    prefix = "Senior Regional Business Manager for the Greater Metropolitan Area, "
    names = [
        prefix + "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(1000)
    ]
    queries_df = make_df(
        spark,
        scope=["t"] * 1000,
        text=[name.replace("Regional", "Regionel") for name in names],
    )
    assert (
        1000
        <= generate_candidate_pairs(
            queries_df, make_df(spark, scope=["t"] * 1000, text=names), ["scope"]
        ).count()
        < 1200
    )
