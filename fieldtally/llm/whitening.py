"""PCA whitening: project embeddings onto uncorrelated principal components with unit variance.

Vectors are deduplicated first. Each distinct vector contributes to the covariance with a weight and
is whitened once, and the result is joined back to its duplicates. Duplicates therefore add no
matrix computation and need not bias the principal axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    lit,
    size,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from fieldtally.llm.points import (
    cast_to_exact_dtype,
    matrix_to_list_array,
    max_abs_value,
    matrix_of,
    sum_batches,
    quantize_embeddings,
)
from fieldtally.operators.joins import skew_safe_join
from fieldtally.workspace import materialize_as_table

# Components below this fraction of the total variance are treated as rounding noise.
_VARIANCE_TOLERANCE = 1e-11
# Two independent hashes serve as a point's surrogate key where its coordinates are not needed.
_KEY = "struct(xxhash64(point) AS one, xxhash64(size(point), point) AS other) AS key"


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted PCA whitening transform.

    Attributes:
        weight: Total weight of the training points.
        sums: Exact weighted sum of the training points in each dimension.
        axes: Unit eigenvectors of the covariance, one per column, each with its largest-magnitude entry positive.
        variances: The corresponding eigenvalues, in descending order.
        total_variance: Trace of the covariance matrix.
    """

    weight: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, points: DataFrame, dimension: int, n_components: int) -> Whitening:
        """Fit on ``point`` and ``weight`` in two full passes: exact sums, then centred outer products."""

        def weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
            coordinates = matrix_of(batch["point"])
            weights = batch["weight"].to_numpy()
            total = int(weights.sum())
            return np.append(
                weights
                @ cast_to_exact_dtype(total * max_abs_value(coordinates), coordinates),
                total,
            )

        totals = sum_batches(points, weighted_sums, (dimension + 1,), int)
        sums, weight = totals[:-1], totals[-1]

        def scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
            return _weighted_products(
                _centre_points(matrix_of(batch["point"]), sums, weight), batch
            )

        covariance = sum_batches(
            points, scatter_matrix, (dimension, dimension), float
        ) / max(weight, 1)
        variances, axes = np.linalg.eigh(covariance)
        top_indices = np.flatnonzero(
            variances > _VARIANCE_TOLERANCE * covariance.trace()
        )[::-1][:n_components]
        signs = np.where(
            axes.max(axis=0, initial=0) >= -axes.min(axis=0, initial=0), 1, -1
        )
        return cls(
            weight,
            sums,
            (axes * signs)[:, top_indices],
            variances[top_indices],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, points: np.ndarray) -> np.ndarray:
        return _centre_points(points, self.sums, self.weight) @ (
            self.axes / np.sqrt(self.variances)
        )

    def deviation(self, point: Column) -> Column:
        """Return a point's squared distance from the mean, multiplied by the squared total weight.

        The result is an exact integer, or null if it overflows a long.
        """
        # Subtract the integer part of the mean first so intermediates overflow only if the result does.
        means = arrays_zip(
            lit((self.sums // self.weight).astype(np.int64)).alias("whole"),
            lit((self.sums % self.weight).astype(np.int64)).alias("rest"),
        )

        def scaled_diff(coordinate: Column, mean: Column) -> Column:
            scaled = try_multiply(
                try_subtract(coordinate, mean["whole"]), lit(self.weight)
            )
            return try_subtract(scaled, mean["rest"])

        diffs = zip_with(point, means, scaled_diff)
        zero = lit(0).cast("long")
        return aggregate(diffs, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


@dataclass(frozen=True)
class WhitenedVectors:
    """The result of `whiten`.

    Attributes:
        distinct: Each distinct ``point`` with its ``key``, its sample ``weight`` and an array of its
            ``whitened`` components.
        members: Mapping from each ``vec_id`` to the ``key`` of its point.
    """

    whitening: Whitening
    distinct: DataFrame
    members: DataFrame

    def rows(self, *extra_cols: Column) -> DataFrame:
        """Return each ``vec_id`` with its ``whitened`` components and any ``extra_cols`` from ``distinct``."""
        return skew_safe_join(
            self.members, self.distinct.select("key", "whitened", *extra_cols), ["key"]
        ).drop("key")

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the output covariance and the identity matrix."""
        n_components = len(self.whitening.variances)
        weight = max(self.whitening.weight, 1)
        results = self.distinct.select("whitened", "weight")

        def weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
            return batch["weight"].to_numpy() @ matrix_of(batch["whitened"])

        mean = sum_batches(results, weighted_sums, (n_components,), float) / weight

        def scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
            return _weighted_products(matrix_of(batch["whitened"]) - mean, batch)

        covariance = (
            sum_batches(results, scatter_matrix, (n_components, n_components), float)
            / weight
        )
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def whiten(
    vectors: DataFrame, n_components: int, scale: int = 256, count_copies: bool = False
) -> WhitenedVectors:
    """Quantize each ``embedding`` by rounding down to multiples of ``1 / scale``, then whiten it.

    Vectors that are identical after quantization count once in the fit, or once each with ``count_copies``.

    Rows whose vector is null or has a null or non-finite component are dropped. The dimension is the
    most common remaining length, with ties going to the larger; vectors of other lengths get a null
    result. Zero-variance components are omitted, and components with equal variance form an arbitrary
    basis of their eigenspace. Duplicate rows and null IDs are preserved. Empty input produces no rows
    and no components. Other columns are ignored.
    """
    points = quantize_embeddings(vectors, scale)
    point_counts = materialize_as_table(points.groupBy("point").count())
    length_counts = point_counts.groupBy(size("point").alias("length")).agg(
        F.sum("count").alias("n_rows")
    )
    dimension = (
        length_counts.agg(F.max(struct("n_rows", "length"))["length"]).first()[0] or 0
    )
    weighted = point_counts.filter(size("point") == dimension).selectExpr(
        "point", "count AS weight" if count_copies else "1L AS weight"
    )
    whitening = Whitening.fit(weighted, dimension, n_components)

    def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "whitened",
                matrix_to_list_array(whitening.transform(matrix_of(batch["point"]))),
            )

    whitened = weighted.mapInArrow(
        whiten_partition, "point array<bigint>, weight bigint, whitened array<double>"
    )
    distinct = materialize_as_table(whitened.selectExpr("*", _KEY))
    return WhitenedVectors(whitening, distinct, points.selectExpr("vec_id", _KEY))


def _centre_points(points: np.ndarray, sums: np.ndarray, weight: int) -> np.ndarray:
    """Subtract the mean, handling its integer part exactly so a large common offset loses no precision."""
    mean_int = (sums // weight).astype(np.int64)
    mean_frac = (sums % weight / weight).astype(np.float64)
    offsets = (
        cast_to_exact_dtype(max_abs_value(points) + max_abs_value(mean_int), points)
        - mean_int
    )
    return offsets.astype(np.float64) - mean_frac


def _weighted_products(centred: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return (centred.T * batch["weight"].to_numpy()) @ centred
