"""SimHash near-duplicate detection using a range join on per-segment bit counts.

Each fingerprint maps to a point whose coordinates are the bit counts of its segments. Flipping a bit
changes one coordinate by 1, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. A grid join finds candidate pairs, which are then filtered by
Hamming distance.

The boundaries between adjacent counts on each axis are assigned to groups round-robin. Points at
distance ``d`` are separated by ``d`` boundaries. One grid is built for each combination of ``d``
groups, omitting their boundaries, so any two points in range share a cell and no match is missed.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from fieldtally.llm.batches import apply_text_kernel
from fieldtally.llm.components import make_node, with_component_ids
from fieldtally.llm.documents import row_key
from fieldtally.llm.tiles import assign_tiles, with_bucket_sizes
from fieldtally.operators.grouping import first_rows
from fieldtally.operators.joins import skew_safe_join
from fieldtally.workspace import materialize_as_table

_HASH_SEED = 42
# Short segments keep the points of unrelated texts apart, even with billions of documents.
_SEGMENT_BITS = 2
_MAX_GRIDS = 256
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of a text as a long: the bits set in over half of its shingles' XXH64 hashes.

    A-Z are lower-cased, and a shingle is consecutive words joined by a space. A text with too few
    words is treated as one shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        fingerprints = np.array(
            [_simhash(content or b"", shingle_words) for content in contents], np.uint64
        )
        return pa.array(fingerprints.view(np.int64))

    return apply_text_kernel(fingerprint_batch, "bigint", text)


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``row_key``, ``fingerprint`` and connected component.

    Documents match if the Hamming distance between their fingerprints is at most ``max_bits``.
    ``component_id`` is the smallest id in the component, and ``component_key`` is that document's
    fingerprint. Texts are read once, in full, and never shuffled.

    Null and empty texts share fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Null ids are included, but ``component_id`` is null only if all ids in the component
    are. Empty input returns no rows. Other columns are not read.
    """
    fingerprint_col = fingerprint(docs["text"], shingle_words)
    fingerprints = docs.select(
        "doc_id", row_key(docs).alias("row_key"), fingerprint_col.alias("fingerprint")
    )
    return group_fingerprints(materialize_as_table(fingerprints), max_bits)


def group_fingerprints(
    fingerprints: DataFrame, max_bits: int, block_size: int = 256
) -> DataFrame:
    """Add connected component columns to a materialized table of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the join, and cells larger than ``block_size`` are tiled.
    """
    nodes = fingerprints.groupBy("fingerprint").agg(
        make_node(F.min("doc_id"), col("fingerprint")).alias("node")
    )
    points = materialize_as_table(
        nodes.select("node", _encode_segment_counts(col("fingerprint")).alias("point"))
    )
    edges = materialize_as_table(_find_similar_pairs(points, max_bits, block_size))
    components = with_component_ids(points, edges).selectExpr(
        "node.key AS fingerprint", "component_id", "component_key"
    )
    return skew_safe_join(fingerprints, components, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each `group_by_simhash` group, with its columns unchanged.

    Exactly one row is kept per group, even if that id or the entire row is duplicated.
    """
    candidates = group_by_simhash(docs, shingle_words, max_bits).filter(
        "doc_id <=> component_id"
    )
    representatives = candidates.groupBy("component_key").agg(
        F.min("row_key").alias("row_key")
    )
    keyed_docs = docs.select(
        row_key(docs).alias("row_key"), struct("*").alias("document")
    )
    deduplicated = first_rows(keyed_docs, ["row_key"], ["xxhash64(string(document))"])
    keys = materialize_as_table(representatives.select("row_key"))
    return deduplicated.join(keys, "row_key").select("document.*")


def build_grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return each grid's boundaries as a bit mask, targeting about one unrelated point in a point's cell."""
    for n_groups in itertools.count(max_distance + 2):
        masks = [
            sum(
                1 << boundary
                for boundary in range(64)
                if boundary % n_groups not in omitted_groups
            )
            for omitted_groups in itertools.combinations(range(n_groups), max_distance)
        ]
        is_finest = n_groups == 64 or math.comb(n_groups + 1, max_distance) > _MAX_GRIDS
        if is_finest or n_points * max(map(_cell_collision_probability, masks)) <= 1:
            return masks


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(partial(xxhash.xxh64_intdigest, seed=_HASH_SEED), shingles), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def _encode_segment_counts(bits: Column) -> Column:
    """Replace each segment with the unary encoding of its bit count.

    Each bit of the resulting long indicates which side of one boundary the point is on. Masking the
    point therefore gives its cell, and Manhattan distance becomes Hamming distance.
    """

    def encode_segment(start: int) -> Column:
        segment = shiftrightunsigned(bits, start).bitwiseAND((1 << _SEGMENT_BITS) - 1)
        unary_count = (
            call_function("shiftleft", lit(1).cast("long"), bit_count(segment)) - 1
        )
        return shiftleft(unary_count, start)

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(encode_segment, range(0, 64, _SEGMENT_BITS))
    )


def _find_similar_pairs(points: DataFrame, max_bits: int, block_size: int) -> DataFrame:
    """Return each pair of nodes within ``max_bits`` once, from the first grid where they share a cell."""
    masks = [
        f"{np.uint64(mask).view(np.int64)}L"
        for mask in build_grid_masks(points.count(), max_bits)
    ]
    cell_exprs = ", ".join(f"point & {mask}" for mask in masks)
    bucketed = points.selectExpr(
        "*", f"posexplode(array({cell_exprs})) AS (grid, cell)"
    )
    tiled = assign_tiles(with_bucket_sizes(bucketed, ["grid", "cell"]), block_size)
    first_grid = " ".join(
        f"WHEN (a.point ^ b.point) & {mask} = 0 THEN {n}"
        for n, mask in enumerate(masks)
    )
    return (
        tiled.alias("a")
        .join(tiled.alias("b").hint("merge"), ["grid", "cell", "tile"])
        .filter(f"bit_count(a.point ^ b.point) <= {max_bits:d}")
        .filter(f"bit_count(a.node.key ^ b.node.key) <= {max_bits:d}")
        .filter(
            f"a.side + b.side = 0 AND a.node > b.node AND grid = CASE {first_grid} END"
        )
        .selectExpr("a.node AS high", "b.node AS low")
    )


def _cell_collision_probability(walls: int) -> float:
    def axis_collision_probability(start: int) -> float:
        cell_probs = Counter()
        for count in range(_SEGMENT_BITS + 1):
            cell_probs[(1 << count) - 1 & walls >> start] += (
                math.comb(_SEGMENT_BITS, count) / 2**_SEGMENT_BITS
            )
        return sum(prob**2 for prob in cell_probs.values())

    return math.prod(map(axis_collision_probability, range(0, 64, _SEGMENT_BITS)))
