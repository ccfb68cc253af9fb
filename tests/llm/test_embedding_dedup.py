"""Tests for spherical cap filters and near-duplicate grouping against brute-force references."""

from __future__ import annotations

import numpy as np
import pytest

from fieldtally.llm.cap_filters import CentredFilters, ProductCode, normalize_rows
from fieldtally.llm.centres import Centres
from fieldtally.llm.embedding_dedup import group_similar_embeddings
from tests.llm.support import (
    VECTOR_SCHEMA,
    connected_components,
    table,
    with_clashing_columns,
)
from tests.support import values


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    noise = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise


def test_decode_returns_all_codewords_above_threshold():
    code = ProductCode(dimension=24, n_vectors=1000, min_filters=8, seed=1)
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(200, 24)))
    codeword_lists = code.decode(vectors)
    assert max(map(len, codeword_lists)) > 9
    for vector, codewords in zip(vectors, codeword_lists):
        scores = np.add.outer(*(code._books @ vector)).ravel()
        threshold = min(code.height, np.sort(scores)[-8])
        assert set(np.flatnonzero(scores > threshold + 1e-5)) <= set(codewords)
        assert set(codewords) <= set(np.flatnonzero(scores > threshold - 1e-5))


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(3, 100), (64, 50_000), (64, 10**7), (384, 10**6)]
)
def test_pairs_at_similarity_threshold_share_a_cap(dimension, n_vectors):
    rng = np.random.default_rng(2)
    code = ProductCode(dimension, n_vectors, min_filters=32, seed=0)
    vectors = normalize_rows(rng.normal(size=(1000, dimension)))
    pairs = zip(
        code.decode(vectors), code.decode(make_vectors_at_cosine(vectors, 0.98, rng))
    )
    assert np.mean([bool(set(left) & set(right)) for left, right in pairs]) >= 0.99


def make_clustered_vectors(
    count: int, cosine: float, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Generate vectors whose pairwise cosine similarity within a cluster is about `cosine`."""
    centroids = normalize_rows(np.random.default_rng(0).normal(size=(n_clusters, 64)))
    return make_vectors_at_cosine(
        centroids[rng.integers(0, n_clusters, count)], np.sqrt(cosine), rng
    )


@pytest.mark.parametrize(
    ("cosine", "n_cones"), [(0.5, 1), (0.7, 1), (0.8, 1), (0.7, 12)]
)
def test_clustered_vectors_yield_few_candidate_pairs_with_high_recall(cosine, n_cones):
    rng = np.random.default_rng(4)
    candidate_counts = []
    centres = Centres.fit(
        make_clustered_vectors(2000, cosine, n_cones, rng), min_cosine=0.98
    )
    for count in (2000, 4000):
        vectors = make_clustered_vectors(count, cosine, n_cones, rng)
        filters = CentredFilters(centres, count, 32, seed=0)
        caps = filters.decode(vectors)
        cap_sizes = np.unique(np.concatenate(caps), return_counts=True)[1]
        candidate_counts.append((cap_sizes * (cap_sizes - 1)).sum())
        pairs = zip(
            caps, filters.decode(make_vectors_at_cosine(vectors[:500], 0.98, rng))
        )
        assert np.mean([bool(set(left) & set(right)) for left, right in pairs]) >= 0.95
    assert (
        candidate_counts[1] < 2.5 * candidate_counts[0]
        and candidate_counts[1] < 40 * 4000
    )


def test_link_counts_within_clusters_have_high_recall_and_never_overcount(spark):
    rng = np.random.default_rng(5)
    base_vectors = np.vstack(
        [
            make_clustered_vectors(600, 0.7, 3, rng),
            -make_clustered_vectors(200, 0.9, 1, rng),
        ]
    )
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[::4], 0.981, rng)]
    ).astype(np.float32)
    expected = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98).sum(
        axis=1
    ) - 1
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    actual = np.array(
        values(group_similar_embeddings(vectors_df), "vec_id", "n_links")
    )[:, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum() > 0


def test_links_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(200, 32)))
    neighbours = make_vectors_at_cosine(
        base_vectors[:100], rng.uniform(0.97, 0.99, (100, 1)), rng
    )
    dense_cluster = make_vectors_at_cosine(
        np.tile(base_vectors[0], (150, 1)), 0.99, rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.985, rng))
    vectors = np.vstack(
        [
            base_vectors,
            7 * neighbours,
            dense_cluster,
            dense_cluster[:1].repeat(30, axis=0),
            *chain,
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in enumerate(connected_components(adjacency))
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    assert values(group_similar_embeddings(vectors_df, block_size=40)) == expected


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_linked(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, -infinity],
        [infinity, 1.0],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1)]
    )
    rows = [(n, *row) for n, row in enumerate(singletons)]
    rows += [
        (50, [1.0, 2.0], 1),
        (50, [1.0, 2.0], 1),
        (None, [1e30, 2e30], 1),
        (None, [-1.0, 0.0], 1),
    ]
    groups_df = group_similar_embeddings(
        with_clashing_columns(table(spark, VECTOR_SCHEMA, rows), "caps", "kept")
    )
    assert values(groups_df) == [
        (None, 0, None, True),
        (None, 2, 50, False),
        *((n, 0, n, True) for n in range(len(singletons))),
        *[(50, 2, 50, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(table(spark, VECTOR_SCHEMA, [])).collect() == []
