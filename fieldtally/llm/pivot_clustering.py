"""Integer k-means that uses precomputed pivot distances to prune candidate centroids.

Distances from each point to a few fixed pivots are stored once. By the triangle inequality,
|d(point, pivot) - d(centroid, pivot)| is a lower bound on d(point, centroid). Centroids are checked in
order of that bound until it exceeds the best exact distance (LAESA: Micó, Oncina and Vidal, 1994).
The result is identical to a brute-force search, regardless of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, sha2, size
from pyspark.sql.types import StructType

from fieldtally.llm.points import (
    cast_to_exact_dtype,
    matrix_to_list_array,
    max_abs_value,
    matrix_of,
    sum_batches,
    quantize_embeddings,
)
from fieldtally.workspace import materialize_as_table

# Pivot distances are rounded square roots. Bounds are relaxed by this relative tolerance, well above that error.
_TOLERANCE = 1e-12
_ASSIGNMENT_SCHEMA = "cluster int, distance bigint, n_compared int"


@dataclass(frozen=True, eq=False)
class ClusteringResult:
    """The result of `cluster_vectors`.

    Attributes:
        centroids: Integer matrix with one row per cluster.
        members: Each vector's ``vec_id``, assigned ``cluster``, squared ``distance`` to that
            centroid, and ``n_compared``, the number of centroids checked during the search.
    """

    centroids: np.ndarray
    members: DataFrame

    def inertias(self) -> list[int | None]:
        """Return each cluster's sum of squared distances, or None if any of its distances is null."""
        inertia = expr(
            "IF(count(distance) = count(*), sum(CAST(distance AS decimal(38, 0))), NULL)"
        )
        inertia_by_cluster = dict(
            self.members.groupBy("cluster").agg(inertia).collect()
        )
        totals = (
            inertia_by_cluster.get(cluster_id, 0)
            for cluster_id in range(len(self.centroids))
        )
        return [None if inertia is None else int(inertia) for inertia in totals]


class PivotSearch:
    """Nearest-centroid search for points with precomputed pivot distances."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self._centroids = centroids
        self._to_pivots = compute_pivot_distances(pivots, centroids)

    def nearest(
        self, points: np.ndarray, pivot_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties), squared distance and comparison count."""
        lower_bounds = np.zeros((len(points), len(self._centroids)))
        for point_to_pivot, centroid_to_pivot in zip(
            pivot_distances.T, self._to_pivots.T
        ):
            np.maximum(
                lower_bounds,
                np.abs(point_to_pivot[:, None] - centroid_to_pivot),
                out=lower_bounds,
            )
        lower_bounds -= _TOLERANCE * (
            pivot_distances.max(axis=1, keepdims=True) + self._to_pivots.max()
        )

        search_order = lower_bounds.argsort(axis=1)
        clusters = search_order[:, 0].copy()
        n_compared = np.ones(len(points), np.int32)
        distances = squared_distances(points, self._centroids[clusters])
        active = np.arange(len(points))
        for candidates in search_order.T[1:]:
            radii = np.sqrt(distances[active].astype(np.float64))
            active = active[lower_bounds[active, candidates[active]] <= radii]
            if not len(active):
                break
            candidates = candidates[active]
            best_dists = distances[active]
            new_dists = squared_distances(points[active], self._centroids[candidates])
            is_better = (new_dists < best_dists) | (new_dists == best_dists) & (
                candidates < clusters[active]
            )
            clusters[active[is_better]], distances[active[is_better]] = (
                candidates[is_better],
                new_dists[is_better],
            )
            n_compared[active] += 1
        return clusters.astype(np.int32), distances, n_compared


def cluster_vectors(
    vectors: DataFrame,
    dimension: int,
    n_clusters: int,
    n_rounds: int,
    scale: int = 64,
    n_pivots: int = 8,
    seed: int = 1,
) -> ClusteringResult:
    """Run k-means on the ``embedding`` column, quantized by multiplying by ``scale`` and rounding down.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash
    order, and pivots are chosen from them by farthest-point sampling. Each iteration sets a centroid to
    the floored mean of its vectors; empty clusters keep their centroid. Only partial sums are shuffled.

    Vectors that are null, have the wrong ``dimension`` or contain non-finite values are dropped. With
    fewer vectors than clusters, each vector seeds one cluster. Ties go to the lowest centroid index.
    Duplicate rows are all counted; during initialization, duplicate ids are ordered by point and null
    ids sort last. Distances that overflow a long are compared exactly but returned as null. Empty
    input returns no clusters. No other columns are read.
    """
    if min(n_clusters, n_pivots) < 1:
        raise ValueError("there must be at least one cluster and one pivot")
    points = quantize_embeddings(vectors.filter(size("embedding") == dimension), scale)
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        points.orderBy(id_hash.asc_nulls_last(), "point").limit(n_clusters).collect()
    )
    centroids = np.array([row.point for row in initial_rows], np.int64).reshape(
        len(initial_rows), dimension
    )

    pivots = _sample_farthest_points(centroids, n_pivots)
    indexed_df = materialize_as_table(_with_pivot_distances(points, pivots))
    for _ in range(n_rounds):
        centroids, prev_centroids = (
            _update_centroids(centroids, pivots, indexed_df),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return ClusteringResult(
        centroids,
        materialize_as_table(
            _assign_clusters(indexed_df, PivotSearch(centroids, pivots))
        ),
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact row-wise squared distances between ``points`` and ``others``, which may be a single point."""
    diffs = (
        cast_to_exact_dtype(
            points.shape[1] * (max_abs_value(points) + max_abs_value(others)) ** 2,
            points,
        )
        - others
    )
    return np.einsum("ij,ij->i", diffs, diffs)


def compute_pivot_distances(pivots: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix with one row per point and one column per pivot."""
    squared_dists = np.array(
        [squared_distances(points, pivot) for pivot in pivots], np.float64
    )
    return np.sqrt(squared_dists.reshape(len(pivots), len(points)).T)


def _sample_farthest_points(points: np.ndarray, n_samples: int) -> np.ndarray:
    """Select the first point, then repeatedly add the point farthest from those already selected."""
    selected = []
    min_dists = np.full(len(points), np.inf)
    while len(selected) < n_samples and min_dists.any():
        selected.append(min_dists.argmax())
        min_dists = np.minimum(
            min_dists, compute_pivot_distances(points[selected[-1:]], points)[:, 0]
        )
    return points[selected]


def _with_pivot_distances(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "to_pivots",
                matrix_to_list_array(
                    compute_pivot_distances(pivots, matrix_of(batch["point"]))
                ),
            )

    schema = StructType(
        [*points.schema, *StructType.fromDDL("to_pivots array<double>")]
    )
    return points.mapInArrow(append_distances, schema)


def _update_centroids(
    centroids: np.ndarray, pivots: np.ndarray, indexed_df: DataFrame
) -> np.ndarray:
    search = PivotSearch(centroids, pivots)
    shape = (len(centroids), centroids.shape[1] + 1)

    def compute_sums_and_counts(batch: pa.RecordBatch) -> np.ndarray:
        points = matrix_of(batch["point"])
        clusters = search.nearest(points, matrix_of(batch["to_pivots"]))[0]
        terms = np.pad(points, ((0, 0), (0, 1)), constant_values=1)[clusters.argsort()]
        terms = cast_to_exact_dtype(len(terms) * max_abs_value(terms), terms)
        cluster_ids, starts = np.unique(np.sort(clusters), return_index=True)
        totals = np.zeros(shape, terms.dtype)
        totals[cluster_ids] = np.add.reduceat(terms, starts)
        return totals

    sums, counts = np.hsplit(
        sum_batches(indexed_df.drop("vec_id"), compute_sums_and_counts, shape, int),
        [-1],
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _assign_clusters(indexed_df: DataFrame, search: PivotSearch) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters, distances, n_compared = search.nearest(
                *map(matrix_of, (batch["point"], batch["to_pivots"]))
            )
            is_overflow = distances >= 1 << 63
            distances = pa.array(
                np.where(is_overflow, 0, distances).astype(np.int64), mask=is_overflow
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": clusters,
                    "distance": distances,
                    "n_compared": n_compared,
                }
            )

    return indexed_df.mapInArrow(
        assign,
        StructType(
            [indexed_df.schema["vec_id"], *StructType.fromDDL(_ASSIGNMENT_SCHEMA)]
        ),
    )
