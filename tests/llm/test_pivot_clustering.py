"""Tests for pivot search and clustering against brute-force nearest-centroid search."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from fieldtally.llm import queries
from fieldtally.llm.pivot_clustering import (
    PivotSearch,
    cluster_vectors,
    compute_pivot_distances,
)
from tests.llm.support import (
    VECTOR_SCHEMA,
    run_corpus_sql,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


def brute_force_nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = ((points.astype(object)[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


@pytest.mark.parametrize(("dimension", "step"), [(1, 1), (2, 3), (3, 2**59), (64, 1)])
def test_pivot_search_matches_brute_force_on_ties_and_large_distances(dimension, step):
    points = step * np.random.default_rng(dimension).integers(-4, 5, (300, dimension))
    centroids, pivots = points[:20], points[20:23]
    clusters, distances, _ = PivotSearch(centroids, pivots).nearest(
        points, compute_pivot_distances(pivots, points)
    )
    expected = brute_force_nearest(points, centroids)
    assert [clusters.tolist(), distances.tolist()] == [
        column.tolist() for column in expected
    ]


def test_clustering_matches_reference_k_means_and_prunes_most_comparisons(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 3, (30, 8))[rng.integers(0, 30, 900)] + rng.normal(
        0, 0.2, (900, 8)
    )
    vectors[::3] = vectors[0]
    points = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    centroids = points[
        sorted(range(900), key=lambda n: sha256(f"5:{n}".encode()).hexdigest())[:40]
    ]
    for _ in range(3):
        clusters, _ = brute_force_nearest(points, centroids)
        for cluster_id in set(clusters):
            centroids[cluster_id] = (
                points[clusters == cluster_id].sum(axis=0)
                // (clusters == cluster_id).sum()
            )
    clusters, distances = brute_force_nearest(points, centroids)

    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())).repartition(3)
    result = cluster_vectors(vectors_df, dimension=8, n_clusters=40, n_rounds=3, seed=5)
    assert np.array_equal(result.centroids, centroids) and len(set(clusters)) < 40
    assert values(result.members.drop("n_compared")) == list(
        zip(range(900), clusters, distances)
    )
    assert result.inertias() == [
        distances[clusters == cluster_id].sum() for cluster_id in range(40)
    ]
    assert np.mean(values(result.members, "n_compared")) < 40 / 4


def test_clustering_drops_invalid_vectors_and_keeps_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("inf")],
    ]
    valid_rows = [
        (None, [1.0, 1.0]),
        (20, [-0.5, 0.0]),
        (20, [-0.5, 0.0]),
        (20, [3e38, 0.0]),
    ]
    base_df = table(spark, VECTOR_SCHEMA, [*enumerate(invalid_vectors), *valid_rows])
    vectors_df = with_clashing_columns(base_df, "point", "cluster")
    result = cluster_vectors(
        vectors_df, dimension=2, n_clusters=16, n_rounds=2, scale=1
    )
    assert result.centroids.tolist() == [[-1, 0], [-1, 0], [2**63 - 1, 0], [1, 1]]
    assert values(result.members.drop("n_compared")) == [
        (None, 3, 0),
        (20, 0, 0),
        (20, 0, 0),
        (20, 2, 0),
    ]

    single_cluster = cluster_vectors(
        vectors_df, dimension=2, n_clusters=1, n_rounds=1, scale=1
    )
    assert single_cluster.centroids.tolist() == [[(2**63 - 2) // 4, 0]]
    assert values(single_cluster.members, "distance") == [
        (None,)
    ] * 4 and single_cluster.inertias() == [None]


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, VECTOR_SCHEMA, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_sql(spark, sample):
    actual = queries.embedding_clusters(spark, sample).drop("n_compared").toArrow()
    expected = run_corpus_sql(sample, "embeddings", queries.CLUSTER_MEMBERS_SQL)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
