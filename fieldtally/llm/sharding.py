"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing.

Documents with identical text form a group, which is never split across shards. In descending size
order, each group is assigned to the shard that maximises the dot product of the group's demand and the
shard's residual capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). The product is
normalised by the demands of the remaining groups, so a shard with capacity for many bytes but few rows
receives the large groups while any remain.

The heuristic is sequential. To parallelise it, groups are bucketed into a few size tiers, and each tier
is hash-partitioned into lanes of bounded size. A tier's lanes are packed in parallel, each into its
share of the capacity left by earlier tiers.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    length,
    lit,
    log,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from fieldtally.llm.documents import word_count
from fieldtally.operators.grouping import DistributedGroupOperations
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.workspace import materialize_as_table, get_shuffle_partitions

# Bytes stored per row in addition to the text, to account for the id.
ROW_OVERHEAD_BYTES = 8

_DIMENSIONS = ("size", "n_tokens", "n_rows")
_TIER_RATIO = 256
# How much to discount imbalance in each dimension relative to imbalance in bytes.
_TOLERANCES = (0, 10, 10)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    n_tokens: Column | None = None,
    lane_groups_per_shard: int = 1000,
) -> DataFrame:
    """Return one row per document with its ``shard`` and zero-based ``slot`` in that shard, ordered by id.

    The other columns are ``doc_id``, ``size`` (UTF-8 bytes plus `ROW_OVERHEAD_BYTES`), ``n_tokens``
    (word count by default), ``text_crc32`` and ``text_digest``. Bytes take priority when the three
    dimensions cannot all be balanced. A group larger than the target shard size gets its own shard.
    No task holds an entire group or shard, and the text is read once and never shuffled.

    Null texts count as zero bytes and form one group, and empty texts form another. Long texts are
    not truncated. Duplicate rows each get a slot, and null ids sort first. Ties are broken by digest,
    so the result is deterministic. Empty input returns no rows. Other columns are not read.
    """
    content = coalesce(docs["text"].cast("binary"), lit(b""))
    token_count = (
        word_count(docs["text"])
        if n_tokens is None
        else coalesce(n_tokens.cast("long"), lit(0))
    )
    doc_stats = materialize_as_table(
        docs.select(
            "doc_id",
            (length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            token_count.alias("n_tokens"),
            crc32(content).alias("text_crc32"),
            _text_digest(docs).alias("text_digest"),
        )
    )
    groups = doc_stats.groupBy("text_digest").agg(
        F.sum("size").alias("size"),
        F.sum("n_tokens").alias("n_tokens"),
        F.count("*").alias("n_rows"),
    )
    group_shards = _assign_groups_to_shards(
        materialize_as_table(groups), n_shards, lane_groups_per_shard * n_shards
    )
    assigned = skew_safe_join(doc_stats, group_shards, ["text_digest"])
    numbered = DistributedGroupOperations().number(
        assigned, ["shard"], ["doc_id", "text_digest"], "slot"
    )
    return numbered.withColumn("slot", col("slot") - 1)


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write the documents as Parquet to new ``shard=N`` partitions, using the output of `assign_shards`.

    Reading a shard's files in name order yields its rows in slot order. Any existing ``shard``
    column in the documents is replaced.
    """
    group_shards = materialize_as_table(
        assignment.select("text_digest", "shard").distinct()
    )
    keyed_docs = docs.drop("shard").select(
        _text_digest(docs).alias("text_digest"), struct("*").alias("document")
    )
    ordered = keyed_docs.join(group_shards, "text_digest").orderBy(
        "shard", "document.doc_id", "text_digest"
    )
    ordered.select("document.*", "shard").write.partitionBy("shard").parquet(output_dir)


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign a bin index to each row of ``demands`` in order. ``capacity`` has one row per bin."""
    remaining_moments = (demands[:, :, None] * demands[:, None, :])[::-1].cumsum(
        axis=0
    )[::-1]
    regularised = remaining_moments * (1 + np.diag(_TOLERANCES)) + np.finfo(
        float
    ).tiny * np.eye(len(_TOLERANCES))
    scaled_demands = np.linalg.solve(regularised, demands[:, :, None])[:, :, 0]
    residual = capacity.copy()
    bins = np.empty(len(demands), np.int32)
    for i, demand in enumerate(demands):
        bins[i] = best_bin = (residual @ scaled_demands[i]).argmax()
        residual[best_bin] -= demand
    return bins


def _text_digest(docs: DataFrame) -> Column:
    return coalesce(unhex(sha2(docs["text"], 256)), lit(b""))


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, groups_per_lane: int
) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _DIMENSIONS]
    target_load = (
        np.array([total or 1 for total in groups.agg(*sum_exprs).first()]) / n_shards
    )
    max_fraction = greatest(
        *(col(name) / float(target) for name, target in zip(_DIMENSIONS, target_load))
    )
    tiered = groups.withColumn(
        "tier", greatest(floor(-log(float(_TIER_RATIO), max_fraction)), lit(0))
    )

    # Merge as many leading tiers as fit in a single lane.
    counts = dict(sorted(tiered.groupBy("tier").count().collect()))
    mergeable_tiers = (
        tier
        for tier, total in zip(counts, accumulate(counts.values()))
        if total <= groups_per_lane
    )
    tiered = tiered.withColumn(
        "tier", greatest("tier", lit(max(mergeable_tiers, default=0)))
    )

    loads = np.zeros((n_shards, len(_DIMENSIONS)))
    assignments = [groups.limit(0).withColumn("shard", lit(0))]
    for tier, count, *tier_totals in sorted(
        tiered.groupBy("tier").agg(F.count("*"), *sum_exprs).collect()
    ):
        fractions = _compute_shard_fractions(loads, np.array(tier_totals) / target_load)
        tier_groups = tiered.filter(col("tier") == tier)
        n_lanes = math.ceil(count / groups_per_lane)
        assignments.append(
            materialize_as_table(
                _pack_lanes(tier_groups, n_lanes, target_load, fractions)
            )
        )
        for shard, *added_load in (
            assignments[-1].groupBy("shard").agg(*sum_exprs).collect()
        ):
            loads[shard] += np.array(added_load) / target_load
    return union_by_name(*assignments).select("text_digest", "shard")


def _compute_shard_fractions(loads: np.ndarray, tier_load: np.ndarray) -> np.ndarray:
    """Return the fraction of a tier that each shard should receive to balance the load in each dimension."""
    cumulative_loads = np.sort(loads, axis=0).cumsum(axis=0)
    fill_level = (
        (tier_load + cumulative_loads) / np.arange(1, len(loads) + 1)[:, None]
    ).min(axis=0)
    capacity = np.maximum(fill_level - loads, 0) + 1e-12
    return capacity / capacity.sum(axis=0)


def _pack_lanes(
    groups: DataFrame, n_lanes: int, target_load: np.ndarray, fractions: np.ndarray
) -> DataFrame:
    def pack_lane(lane):
        lane = lane.sort_by("text_digest")
        demands = (
            np.column_stack([lane[name].to_numpy() for name in _DIMENSIONS])
            / target_load
        )
        order = np.argsort(-demands.sum(axis=1), kind="stable")
        # Rotate the shard order per lane so that ties break differently and small errors do not accumulate.
        shards = np.roll(
            np.arange(len(fractions), dtype=np.int32), lane["lane"][0].as_py()
        )
        bins = pack_bins(demands[order], fractions[shards] * demands.sum(axis=0))
        return (
            lane.take(order)
            .select(["text_digest", *_DIMENSIONS])
            .append_column("shard", [shards[bins]])
        )

    with_lane = groups.withColumn(
        "lane", pmod(xxhash64("text_digest"), lit(n_lanes)).cast("int")
    )
    return (
        with_lane.repartitionById(
            min(n_lanes, get_shuffle_partitions(groups.sparkSession)), "lane"
        )
        .groupBy("lane")
        .applyInArrow(
            pack_lane,
            "text_digest binary, size bigint, n_tokens bigint, n_rows bigint, shard int",
        )
    )
