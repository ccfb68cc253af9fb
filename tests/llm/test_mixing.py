"""Tests for source mix targets against iterative redistribution, and for pivotal rounding guarantees."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fieldtally.llm.mixing import SourceMix, cycling_weights, fixed_weights
from fieldtally.llm.rounding import sample_by_dependent_rounding
from fieldtally.operators.grouping import MAX_ROWS_PER_KEY_SETTING
from fieldtally.session import changed_settings
from tests.llm.support import DOCUMENT_SCHEMA, table, with_clashing_columns
from tests.support import values

MIX = SourceMix(cycling_weights(3, 1, 2), volume=1.5, max_copies=2)
SOURCES = ["B", "a", "hot", "é", "\uffff", "😀", None]


def reference_mix_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_words = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_words * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [2, 9, 30, 14, 3, 12, 20], k=900)
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (n, "word\n" * rng.randint(1, 80), source)
            for n, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def plan(docs) -> list:
    return sorted(MIX.plan(docs).collect())


def test_each_source_is_within_half_a_document_of_redistributed_target(plan):
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = reference_mix_targets(sizes, dict(zip(SOURCES, [3, 1, 2] * 3)))
    assert (
        1
        < sum(targets[source] < 2 * sizes[source] for source in SOURCES)
        < len(SOURCES)
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 40
        assert abs(row.copies - row.target / row.source_size) < 1


def test_mix_is_independent_of_partitioning_and_max_rows_per_key(spark, docs, plan):
    with changed_settings(spark, {MAX_ROWS_PER_KEY_SETTING: "3"}):
        mixed_ids = values(MIX.apply(docs.repartition(7)), "doc_id")
    assert mixed_ids == [(row.doc_id,) for row in plan for _ in range(row.copies)]


def test_rounding_preserves_inclusion_probabilities_and_pool_totals(spark):
    item_types = [(1, 0.1), (1, 0.9), (3, 0.5), (5, 0.2), (5, 0.7)]
    rows = [
        (pool, f"{pool}-{n}", *item_types[n % 5])
        for pool in range(100)
        for n in range(100)
    ]
    items_df = table(
        spark, "pool int, key string, weight int, probability double", rows
    )
    sampled = [
        tuple(map(int, key.split("-")))
        for (key,) in values(sample_by_dependent_rounding(items_df, seed=1, fan_in=5))
    ]
    assert len(set(sampled)) == len(sampled)
    for type_index, (_, probability) in enumerate(item_types):
        assert sum(n % 5 == type_index for _, n in sampled) / 2000 == pytest.approx(
            probability, abs=0.03
        )
    pool_totals = Counter()
    for pool, n in sampled:
        pool_totals[pool] += item_types[n % 5][0]
    assert all(abs(pool_totals[pool] - 140) <= 2.5 for pool in range(100))


def test_mix_handles_edge_case_rows_and_preserves_columns(odd_documents):
    docs = with_clashing_columns(odd_documents, "copies", "size", "target", "_left")
    mixed_df = SourceMix(
        fixed_weights({"a": 0, None: 5}, default=1), volume=9, max_copies=2
    ).apply(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id", "copies")) == {
        (-7, "mine"): 2,
        (5, "mine"): 4,
        (6, "mine"): 4,
    }


def test_plan_includes_every_edge_case_row(odd_documents):
    plan = values(MIX.plan(odd_documents), "doc_id", "size", "copies")
    assert plan == [
        *[
            (None, 0, 0),
            (None, 120, 2),
            (-7, 200_000, 1),
            (1, 0, 0),
            (2, 0, 0),
            (3, 0, 0),
        ],
        *[(5, 120, 2), (5, 120, 2), (6, 120, 2), (6, 120, 2)],
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert MIX.apply(no_documents).collect() == []
