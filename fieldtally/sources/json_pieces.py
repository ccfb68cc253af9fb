"""Split a large JSON object into smaller ones without reading all of it in a single task.

The parser state and nesting depth at the start of an arbitrary chunk are unknown, so each chunk is
summarized for all three possible start states. A sequential pass over the summaries then resolves
each chunk's actual state and depth, which identifies its first comma between top-level members.
The text is split at those commas, and the missing braces are added to each fragment.

The object is well-formed if and only if every fragment is and, when there are several, none is empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from fieldtally.sources.object_store import ObjectStore
from fieldtally.workspace import materialize

# Parser states: outside a string, inside a string, or after a backslash inside a string.
OUTSIDE, IN_STRING, ESCAPED = range(3)

_SUMMARIES_TYPE = "array<struct<end_state: bigint, rise: bigint, comma_depth: bigint, comma_at: bigint>>"
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"{}[],'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"{[")).astype(np.int64) - np.isin(
    np.arange(256), list(b"}]")
)

_SPLIT_POINTS_EXPR = f"""
    aggregate(
        sort_array(collect_list(struct(start, summaries))),
        struct({OUTSIDE}L AS state, 0L AS depth, array(0L) AS cuts),
        (seen, chunk) -> transform(array(chunk.summaries[int(seen.state)]), own -> struct(
            own.end_state AS state,
            seen.depth + own.rise AS depth,
            IF(own.comma_at >= 0 AND seen.depth + own.comma_depth = 1,
               array_append(seen.cuts, chunk.start + own.comma_at), seen.cuts) AS cuts
        ))[0],
        seen -> array_append(seen.cuts, size_bytes)
    ) AS cuts
"""


def split_json_objects(
    store: ObjectStore, objects_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Split listed objects into one row per fragment of about ``chunk_bytes``, or one oversized member.

    Each fragment has a ``body``, a ``start`` offset and an ``is_whole`` flag marking unsplit objects.
    """

    def summarize_batch(chunks):
        states = (OUTSIDE, IN_STRING, ESCAPED)
        return pa.array(
            [
                [summarize_chunk(chunk.as_py() or b"", state) for state in states]
                for chunk in chunks
            ]
        )

    summaries = arrow_udf(summarize_batch, _SUMMARIES_TYPE)("content")
    chunks_df = store.chunks(objects_df, chunk_bytes).withColumn("summaries", summaries)
    fragments_df = store.ranges(
        materialize(
            chunks_df.groupBy(*objects_df.columns).agg(expr(_SPLIT_POINTS_EXPR))
        )
    )
    with_opening_brace = (
        "IF(start = 0, string(content), '{' || string(substr(content, 2)))"
    )
    return fragments_df.selectExpr(
        *objects_df.columns,
        f"try_validate_utf8({with_opening_brace} || IF(stop = size_bytes, '', '}}')) AS body",
        "start",
        "stop - start = size_bytes AS is_whole",
    )


def summarize_chunk(chunk: bytes, start_state: int) -> dict[str, int]:
    """Scan a chunk from the given parser state and summarize its structure.

    Returns the ``end_state``, the net depth change (``rise``), and the relative depth and offset of the
    first comma among those with the lowest nesting depth. The offset is -1 if there is no comma.
    """
    prefix = b"\\" if start_state == ESCAPED else b""
    masked = (prefix + chunk).replace(b"\\\\", b"__").replace(b'\\"', b"__")
    data = np.frombuffer(masked, np.uint8)[len(prefix) :]
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR.take(data))
    tokens = data[offsets]
    quote_counts = np.cumsum(np.append(start_state != OUTSIDE, tokens == ord('"')))
    is_outside_string = quote_counts[1:] % 2 == 0
    depth_deltas = _DEPTH_DELTA.take(tokens) * is_outside_string
    depths = depth_deltas.cumsum()
    comma_indices = np.flatnonzero(is_outside_string & (tokens == ord(",")))

    end_state = (
        OUTSIDE
        if quote_counts[-1] % 2 == 0
        else ESCAPED if masked.endswith(b"\\") else IN_STRING
    )
    summary = {
        "end_state": end_state,
        "rise": int(depth_deltas.sum()),
        "comma_depth": 0,
        "comma_at": -1,
    }
    if len(comma_indices):
        split_index = comma_indices[depths[comma_indices].argmin()]
        summary.update(
            comma_depth=int(depths[split_index]), comma_at=int(offsets[split_index])
        )
    return summary
