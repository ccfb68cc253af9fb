"""Quantize embeddings to integer points and compute distributed sums over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# NaN sorts above infinity, so it is rejected too. An empty vector has a null maximum and counts as finite.
_IS_FINITE_SQL = """
    embedding IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
    AND coalesce(greatest(array_max(embedding), -array_min(embedding)), 0) < double('Infinity')
"""


def quantize_embeddings(vectors: DataFrame, scale: int) -> DataFrame:
    """Return the ``vec_id`` and quantized ``point`` of each non-null ``embedding`` with only finite values.

    Each component c becomes floor(scale * c), computed in double precision and clamped to the long range.
    """
    point_expr = f"transform(embedding, component -> floor({scale:d} * double(component))) AS point"
    return (
        vectors.select("vec_id", "embedding")
        .filter(_IS_FINITE_SQL)
        .selectExpr("vec_id", point_expr)
    )


def matrix_of(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. The inverse of `matrix_of`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def max_abs_value(integers: np.ndarray) -> int:
    return max(int(integers.max(initial=0)), -int(integers.min(initial=0)))


def cast_to_exact_dtype(upper_bound: int, integers: np.ndarray) -> np.ndarray:
    """Cast to arbitrary-precision integers if values up to ``upper_bound`` would overflow int64."""
    return integers if upper_bound < 1 << 63 else integers.astype(object)


def sum_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    value_type: type,
) -> np.ndarray:
    """Apply ``batch_fn`` to each record batch and sum the resulting arrays element-wise.

    ``value_type`` is float, or int for exact sums of up to 38 digits. Each task pre-aggregates its batches
    and shuffles at most one value per array index, so large or skewed inputs do not overload a reducer.
    """
    sql_type, arrow_type, numpy_dtype = {
        float: ("double", pa.float64(), np.float64),
        int: ("decimal(38, 0)", pa.decimal128(38), object),
    }[value_type]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch).astype(numpy_dtype) for batch in batches),
            np.zeros(shape, numpy_dtype),
        ).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"place": indices, "value": pa.array(total[indices], arrow_type)}
        )

    partial_sums = df.mapInArrow(sum_partition, f"place bigint, value {sql_type}")
    indices, values = (
        partial_sums.groupBy("place").agg(F.sum("value")).toArrow().columns
    )
    total = np.zeros(shape, numpy_dtype)
    total.put(
        indices.to_numpy(),
        np.array([value_type(value) for value in values.to_pylist()], numpy_dtype),
    )
    return total
