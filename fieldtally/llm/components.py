"""Connected components, each identified by its smallest id.

A node represents all rows with the same content. It is a struct of their minimum ``id`` and a
content ``key``, so nodes sort by id and stay distinct even when ids are null or duplicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, nullif, struct

from fieldtally.operators.graphs import find_connected_components

NODE_TYPE = "struct<id: bigint, key: bigint>"

_NULL_ID_SENTINEL = 2**63 - 1
_LINKS_PER_TASK = 1_000_000


def make_node(min_id: Column, key: Column) -> Column:
    return struct(
        coalesce(min_id.cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        key.alias("key"),
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component of each ``node``.

    ``component_key`` is the key of the root node, and distinguishes components with the same id.
    ``edges`` is a materialized table that links a ``high`` node to a smaller ``low`` one. Tasks first
    contract a million edges at a time into stars, which saves most iterations of `find_connected_components`.
    """
    n_tasks = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    star_edges = edges.select("high", "low").coalesce(n_tasks)
    star_edges = star_edges.mapInArrow(
        _contract_edges, f"high {NODE_TYPE}, low {NODE_TYPE}"
    )
    roots = find_connected_components(star_edges.withColumn("tenant_id", lit(0))).drop(
        "tenant_id"
    )
    root = coalesce("root", "node")
    component_cols = {
        "component_id": nullif(root["id"], lit(_NULL_ID_SENTINEL)),
        "component_key": root["key"],
    }
    return nodes.join(roots, "node", "left").withColumns(component_cols).drop("root")


def find_local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in the connected component of each of ``count`` nodes."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _LINKS_PER_TASK:
            yield _build_star_edges(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield _build_star_edges(pa.concat_batches(buffered))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["high"], edges["low"]])
    ids, keys = (field.to_numpy() for field in endpoints.flatten())
    order = np.lexsort((keys, ids))
    is_new_node = np.concatenate(
        [[True], (np.diff(ids[order]) != 0) | (np.diff(keys[order]) != 0)]
    )
    ranks = np.empty(len(endpoints), np.int64)
    ranks[order] = np.cumsum(is_new_node) - 1
    nodes = endpoints.take(order[is_new_node])
    roots = find_local_roots(len(nodes), *ranks.reshape(2, -1))
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
    )
