"""Cluster stored rows for data skipping, so a small batch reads only the state it affects.

Each row's key is hashed to a bucket, and files are sorted by bucket. Parquet stores min/max statistics
for each row group and page, so a filter on a few buckets can skip the rest. Each tenant's buckets
are contiguous, which also keeps large batches cheap when they span few tenants.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, lit

BUCKET_SCHEMA = {"_bucket": "int"}
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

_TENANT_RANGES, _BUCKETS_PER_RANGE = 64, 1024
_MAX_PREDICATES = 64


def cluster_by_bucket(
    df: DataFrame, key_columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``_bucket`` and sort each partition by ``within``, bucket and key.

    Keeping rows with the same key adjacent improves compression in files and later shuffles.
    """
    return df.withColumn("_bucket", _bucket(key_columns)).sortWithinPartitions(
        *within, "_bucket", *key_columns
    )


def bucket_pruning_filter(keys_df: DataFrame, key_columns: Sequence[str]) -> Column:
    """Build a bucket range predicate that matches at least the stored rows whose keys are in ``keys_df``."""
    buckets = sorted(keys_df.agg(collect_set(_bucket(key_columns))).first()[0])
    if not buckets:
        return lit(False)
    widest_gaps = sorted(pairwise(buckets), key=lambda gap: gap[0] - gap[1])[
        : _MAX_PREDICATES - 1
    ]
    if (
        2 * sum(upper - lower - 1 for lower, upper in widest_gaps)
        < buckets[-1] - buckets[0]
    ):
        # Too little data would be skipped to justify evaluating many range predicates per row.
        widest_gaps = []
    bounds = [
        buckets[0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        buckets[-1],
    ]
    ranges = zip(bounds[::2], bounds[1::2])
    return expr(
        " OR ".join(
            f"_bucket >= {lower} AND _bucket <= {upper}" for lower, upper in ranges
        )
    )


def _bucket(key_columns: Sequence[str]) -> Column:
    tenant_offset = (
        f"pmod(xxhash64({key_columns[0]}), {_TENANT_RANGES}) * {_BUCKETS_PER_RANGE}"
    )
    return expr(
        f"int({tenant_offset} + pmod(xxhash64({', '.join(key_columns)}), {_BUCKETS_PER_RANGE}))"
    )
