"""Near-duplicate detection for embeddings: bucket vectors by spherical cap and compare within each bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    first,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from fieldtally.llm.batches import lengths_to_offsets, get_offsets
from fieldtally.llm.cap_filters import CentredFilters, normalize_rows
from fieldtally.llm.centres import Centres
from fieldtally.llm.components import (
    NODE_TYPE,
    find_local_roots,
    make_node,
    with_component_ids,
)
from fieldtally.llm.tiles import assign_tiles, with_bucket_sizes
from fieldtally.operators.joins import skew_safe_join
from fieldtally.workspace import materialize_as_table, get_shuffle_partitions

# NaN sorts above infinity, and null before everything.
_IS_COMPARABLE_SQL = """
    label IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
    AND greatest(array_max(embedding), -array_min(embedding)) > 0
    AND greatest(array_max(embedding), -array_min(embedding)) < double('Infinity')
"""
# The label and two independent hashes identify a vector wherever its values are not needed.
_CONTENT_KEYS = ["label", "key", "second_key"]
_BUCKET_KEYS = ["label", "dimension", "cap"]
_SMALL_TILE_SIZE = 16
_ROW_BATCH_SIZE = 256


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    min_filters: int = 32,
    block_size: int = 256,
    seed: int = 0,
    sample_size: int = 4096,
) -> DataFrame:
    """Group near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two rows are linked if they have the same non-null ``label``, share a filter, and the cosine similarity
    of their ``embedding`` in double precision is at least ``min_cosine``. ``component_id`` is the
    smallest id in a row's connected component, and the row with that id is ``kept``. More filters improve
    recall. For pairs at exactly 0.98, the default recall is 99.7% with ten million vectors and 97% with
    ten billion, so raise ``min_filters`` at that scale or for lower thresholds.

    Clustered vectors are filtered relative to their cluster centre, with at least 95% recall for
    such pairs. The centres are fitted on at most ``sample_size`` distinct vectors, sampled by hash.

    Exact duplicates are compared once, and every copy is counted. Near-identical vectors share many
    caps, but are shuffled only to the largest. Oversized caps are split into tiles, which emit counts
    and a spanning forest instead of all pairs.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked;
    nor are vectors of different dimensions. Duplicate rows link to each other. Rows with null ids
    are included, and ``component_id`` is null only if the component has no other id. Empty input
    returns no rows. Other columns are not read.
    """
    hashed = vectors.selectExpr(
        "vec_id",
        "label",
        "embedding",
        f"IF({_IS_COMPARABLE_SQL}, xxhash64(embedding), NULL) AS key",
        "xxhash64(size(embedding), embedding) AS second_key",
    )
    comparable = hashed.filter("key IS NOT NULL")
    deduplicated = comparable.groupBy(*_CONTENT_KEYS).agg(
        make_node(F.min("vec_id"), xxhash64(*_CONTENT_KEYS)).alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
        F.size(first("embedding")).alias("dimension"),
    )
    repartitioned = deduplicated.repartition(
        get_shuffle_partitions(vectors.sparkSession), "node"
    )
    n_vectors = vectors.count()
    sampled_rows = comparable.filter(
        pmod("key", lit(n_vectors // sample_size + 1)) == 0
    )
    sample = (
        sampled_rows.select("key", "embedding")
        .distinct()
        .orderBy("key")
        .limit(sample_size)
        .toArrow()
    )
    get_filters = _fit_filters(
        sample["embedding"].combine_chunks(), min_cosine, n_vectors, min_filters, seed
    )
    nodes = materialize_as_table(_with_caps(repartitioned, get_filters))

    matches = materialize_as_table(_compare_in_caps(nodes, min_cosine, block_size))
    edges = matches.filter("node != root").selectExpr("node AS high", "root AS low")
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    results = with_component_ids(nodes.drop("embedding", "caps"), edges).join(
        match_counts, "node", "left"
    )
    component_id_sql = "IF(key IS NULL, vec_id, component_id)"
    return skew_safe_join(hashed.drop("embedding"), results, _CONTENT_KEYS).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        f"{component_id_sql} AS component_id",
        f"vec_id <=> {component_id_sql} AS kept",
    )


def assign_cap_tiles(nodes: DataFrame, block_size: int) -> DataFrame:
    """Assign each ``node`` to every tile of its ``caps`` in which it may form a new candidate pair.

    Caps are ordered by descending size, and ``earlier`` lists the node's preceding caps. A cap's hub
    is the earliest cap of any of its nodes. Nodes in the hub are already compared there, so a dense
    cluster is compared once, and in its other caps only against the few nodes outside the hub.
    """
    node_keys = ["label", "dimension", "node"]
    postings = with_bucket_sizes(
        nodes.select(*node_keys, explode("caps").alias("cap")), _BUCKET_KEYS
    )
    caps_by_size = sort_array(collect_list(struct("count", "cap")), asc=False)
    shared_caps = materialize_as_table(
        postings.groupBy(*node_keys).agg(caps_by_size.alias("turns"))
    )
    ranked_caps = shared_caps.selectExpr(
        "*", "posexplode(turns) AS (place, turn)"
    ).selectExpr(
        *node_keys,
        "turn.*",
        "turns[0] AS first_turn",
        "slice(turns.cap, 1, place) AS earlier",
    )
    first_cap_counts = ranked_caps.groupBy(*_BUCKET_KEYS, "first_turn").agg(
        count("*").alias("holders")
    )
    hubs = first_cap_counts.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("first_turn", "holders")).alias("hub")
    )
    tiled = assign_tiles(
        skew_safe_join(ranked_caps, hubs, _BUCKET_KEYS, "inner"),
        block_size,
        has_met="first_turn = hub.first_turn AND first_turn.cap != cap",
        n_met="IF(hub.first_turn.cap = cap, 0, hub.holders)",
    )
    return tiled.select(*_BUCKET_KEYS, "tile", "node", "side", "earlier")


def _fit_filters(
    sample: pa.ListArray, min_cosine: float, *code_args: int
) -> Callable[[int], CentredFilters]:
    """Fit filters and return a lookup by dimension. Dimensions rare in the sample use only the origin as centre."""
    dimensions = np.diff(get_offsets(sample))
    filters_by_dim = {}
    for dimension in np.unique(dimensions).tolist():
        centres = Centres.fit(
            _to_unit_vectors(sample.filter(dimensions == dimension)), min_cosine
        )
        if len(centres.points) > 1:
            filters_by_dim[dimension] = CentredFilters(centres, *code_args)
    return lambda dim: filters_by_dim.get(dim) or CentredFilters(
        Centres(np.zeros((1, dim)), 0), *code_args
    )


def _with_caps(
    nodes: DataFrame, get_filters: Callable[[int], CentredFilters]
) -> DataFrame:
    def add_caps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters_by_dim = {}
        for batch in batches:
            dimensions = np.diff(get_offsets(batch["embedding"]))
            for dimension in np.unique(dimensions).tolist():
                if dimension not in filters_by_dim:
                    filters_by_dim[dimension] = get_filters(dimension)
                rows = batch.filter(dimensions == dimension)
                caps = filters_by_dim[dimension].decode(
                    _to_unit_vectors(rows["embedding"])
                )
                yield rows.append_column("caps", pa.array(caps, pa.list_(pa.int64())))

    return nodes.mapInArrow(
        add_caps, StructType(list(nodes.schema)).add("caps", ArrayType(LongType()))
    )


def _compare_in_caps(nodes: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Return one row per tile and matched ``node``, with its match count (``partners``) and local ``root``."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(_may_have_links(batch["members"], min_cosine))
            matches = [
                _compare_tile(members.values, min_cosine)
                for members in batch["members"]
            ]
            if any(matches):
                yield pa.concat_batches(list(filter(None, matches)))

    vectors = nodes.select("node", "copies", "embedding")
    members = skew_safe_join(
        assign_cap_tiles(nodes, block_size), vectors, ["node"], "inner"
    )
    by_tile = members.repartition(
        get_shuffle_partitions(nodes.sparkSession), *_BUCKET_KEYS, "tile"
    )
    member = struct("node", "side", "copies", "embedding", "earlier")
    tiles = by_tile.groupBy(*_BUCKET_KEYS, "tile").agg(
        sort_array(collect_list(member)).alias("members")
    )
    return tiles.select("members").mapInArrow(
        compare_tiles, f"node {NODE_TYPE}, root {NODE_TYPE}, partners bigint"
    )


def _may_have_links(tiles: pa.ListArray, min_cosine: float) -> np.ndarray:
    """Return a mask of the tiles that may contain a match.

    Most tiles hold a few unrelated vectors, so small tiles of the same shape are stacked and pruned together.
    """
    embeddings = tiles.flatten().field("embedding")
    values = embeddings.values.to_numpy()
    sizes = np.diff(get_offsets(tiles))
    offsets = get_offsets(embeddings)[lengths_to_offsets(sizes)]
    lengths = np.diff(offsets)
    is_candidate = sizes > _SMALL_TILE_SIZE
    for size, length in set(zip(sizes[~is_candidate], lengths[~is_candidate])):
        same_shape_idx = np.flatnonzero((sizes == size) & (lengths == length))
        for tile_idx in _in_slices(same_shape_idx):
            stacked = values[offsets[tile_idx, None] + np.arange(length)].reshape(
                len(tile_idx), size, -1
            )
            unit_vectors = normalize_rows(stacked)
            # The tolerance defers pairs right on the threshold to `_compare_tile`.
            is_candidate[tile_idx] = np.triu(
                unit_vectors @ unit_vectors.mT >= min_cosine - 1e-9, 1
            ).any(axis=(1, 2))
    return is_candidate


def _compare_tile(members: pa.StructArray, min_cosine: float) -> pa.RecordBatch:
    """Find the matches in one tile. A pair counts only in its first shared cap, to avoid double counting."""
    nodes, sides, copies, embeddings, earlier_caps = members.flatten()
    sides = sides.to_numpy()
    copies = copies.to_numpy()
    unit_vectors = _to_unit_vectors(embeddings)
    earlier_membership = _build_cap_membership_matrix(earlier_caps)
    # Dense clusters share many caps. Members of the largest earlier cap only need comparing with non-members.
    already_compared = (
        earlier_membership[:, earlier_membership.sum(axis=0).argmax()] > 0
    )
    all_rows = roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for rows in _in_slices(all_rows[~already_compared]):
        is_match = unit_vectors[rows] @ unit_vectors.T >= min_cosine
        is_match &= (already_compared | (rows[:, None] < all_rows)) & (
            sides[rows, None] == -sides
        )
        is_match &= earlier_membership[rows] @ earlier_membership.T == 0
        match_counts[rows] += is_match @ copies
        match_counts += copies[rows] @ is_match
        left, right = np.nonzero(is_match)
        roots = find_local_roots(len(nodes), roots[rows[left]], roots[right])[roots]
    results = pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "partners": match_counts}
    )
    return results.filter(match_counts > 0)


def _build_cap_membership_matrix(caps: pa.ListArray) -> np.ndarray:
    """Build a node-by-cap indicator matrix for caps with multiple members, plus a trailing column of zeros."""
    cap_ids = caps.flatten().to_numpy()
    row_idx = np.repeat(np.arange(len(caps)), np.diff(get_offsets(caps)))
    distinct_caps, counts = np.unique(cap_ids, return_counts=True)
    shared_caps = distinct_caps[counts > 1]
    is_shared = np.isin(cap_ids, shared_caps, kind="sort")
    membership = np.zeros((len(caps), len(shared_caps) + 1), np.float32)
    membership[row_idx[is_shared], np.searchsorted(shared_caps, cap_ids[is_shared])] = 1
    return membership


def _in_slices(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _ROW_BATCH_SIZE]
        for start in range(0, len(rows), _ROW_BATCH_SIZE)
    )


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    return normalize_rows(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))
