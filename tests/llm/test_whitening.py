"""Tests for whitening against an in-memory singular value decomposition (SVD) of all vectors."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fieldtally.llm import queries
from fieldtally.llm.whitening import whiten
from tests.llm.support import (
    VECTOR_SCHEMA,
    run_corpus_sql,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


def assert_whitened(
    actual: np.ndarray, points: np.ndarray, fit_points: np.ndarray
) -> np.ndarray:
    """Assert a match with SVD whitening up to component sign, and return the explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(
        fit_points - fit_points.mean(axis=0), full_matrices=False
    )
    n_components = actual.shape[1]
    expected = (
        (points - fit_points.mean(axis=0))
        @ axes[:n_components].T
        / singular_values[:n_components]
        * np.sqrt(len(fit_points))
    )
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-8
    )
    return singular_values[:n_components] ** 2 / (singular_values**2).sum()


@pytest.mark.parametrize(("count_copies", "offset"), [(False, 2**50), (True, 0)])
def test_respects_duplicate_weighting_and_preserves_precision_with_large_offset(
    spark, count_copies, offset
):
    rng = np.random.default_rng(1)
    distinct = np.unique(
        (rng.normal(size=(400, 6)) @ rng.normal(0, 90, (6, 6))).round(), axis=0
    )
    points = np.vstack([distinct, distinct[:1].repeat(200, axis=0)])
    rows = enumerate(
        ((points + offset + rng.choice([0, 0.5], points.shape)) / 256).tolist()
    )
    vectors = table(spark, "vec_id bigint, embedding array<double>", rows).repartition(
        3
    )
    result = whiten(vectors, n_components=4, count_copies=count_copies)

    actual = np.array([whitened for _, whitened in values(result.rows())])
    fit_points = points if count_copies else distinct
    np.testing.assert_allclose(
        result.whitening.explained, assert_whitened(actual, points, fit_points)
    )
    assert (result.whitening.weight, result.distinct.count()) == (
        len(fit_points),
        len(distinct),
    )
    assert result.identity_error() < 1e-9


def test_drops_or_nulls_invalid_vectors_and_omits_zero_variance_components(spark):
    invalid_vectors = [
        None,
        [1.0, None, 0.0],
        [float("nan"), 0.0, 0.0],
        [0.0, float("-inf"), 0.0],
    ]
    collinear_rows = [
        (None, [-1.0, 2.0, 0.0]),
        (7, [3.0, 2.0, -0.0]),
        (7, [3.0, 2.0, 0.0]),
    ]
    rows = [*enumerate(invalid_vectors), *collinear_rows, (8, []), (9, [1.0] * 5)]
    result = whiten(
        with_clashing_columns(
            table(spark, VECTOR_SCHEMA, rows), "point", "weight", "component"
        ),
        4,
    )
    assert values(result.rows(result.whitening.deviation(col("point")))) == [
        (None, [-1.0], 1024**2),
        *[(7, [1.0], 1024**2)] * 2,
        (8, None, None),
        (9, None, None),
    ]


def test_large_values_do_not_overflow(spark):
    result = whiten(
        table(
            spark, VECTOR_SCHEMA, enumerate([[3e38, 0.0], [3e38, 1.0], [-3e38, 0.0]])
        ),
        1,
    )
    rows = values(result.rows(result.whitening.deviation(col("point"))).drop("vec_id"))
    np.testing.assert_allclose(
        [whitened[0] for whitened, _ in rows], np.array([-2, 1, 1]) / np.sqrt(2)
    )
    assert [deviation for _, deviation in rows] == [None] * 3


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0])] * 2])
def test_query_returns_no_rows_without_variance(spark, tmp_path, rows):
    table(spark, VECTOR_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_sql_and_svd(spark, sample):
    actual_df = queries.whitened_embeddings(spark, sample)
    assert actual_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,"
        "whitened:double,explained:double,identity_error:double>"
    )
    rows = actual_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    expected = run_corpus_sql(sample, "embeddings", queries.DEVIATIONS_SQL)
    assert_same_rows(rows.select(expected.column_names), expected.to_pylist() * 4)

    vectors = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    points = np.floor(256 * np.array(vectors.to_pylist()))
    variance_ratios = assert_whitened(
        rows["whitened"].to_numpy().reshape(-1, 4), points, np.unique(points, axis=0)
    )
    np.testing.assert_allclose(rows["explained"], np.tile(variance_ratios, len(points)))
    assert (
        rows["component"][:4].to_pylist() == [1, 2, 3, 4]
        and rows["identity_error"][0].as_py() < 1e-9
    )
