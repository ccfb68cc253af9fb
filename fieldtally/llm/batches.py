"""Executor-side helpers for processing Arrow text batches as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in chunks.
CHUNK_BYTES = 1 << 20


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the array's buffer, plus the final end offset."""
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offset_dtype = np.int64 if is_large else np.int32
    if not len(values):
        return np.zeros(1, np.int64)
    offsets = np.frombuffer(
        values.buffers()[1], offset_dtype, values.offset + len(values) + 1
    )
    return offsets[values.offset :].astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous items to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parts(values: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` bytes or items. An oversized row gets its own slice."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and its offsets. Nulls are treated as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffer_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a byte buffer and offsets as an Arrow array. The zero-copy inverse of `texts_to_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``kernel`` to a text column in chunks via an Arrow UDF, returning one small value per text."""

    def apply(texts):
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in parts(texts)])

    # Mark as nondeterministic so that filter pushdown does not duplicate the UDF call.
    return arrow_udf(apply, result_type).asNondeterministic()(text)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute unsigned 64-bit integers uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
