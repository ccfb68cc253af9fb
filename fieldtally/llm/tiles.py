"""Split pairwise comparisons within buckets into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldtally.operators.joins import skew_safe_join


def with_bucket_sizes(df: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Add each row's bucket size as ``count`` and drop singleton buckets."""
    return skew_safe_join(
        df, df.groupBy(*bucket_keys).count().filter("count > 1"), bucket_keys, "inner"
    )


def assign_tiles(
    df: DataFrame, block_size: int, has_met: str = "false", n_met: str = "0"
) -> DataFrame:
    """Replicate each ``node`` in a bucket once per ``tile`` it belongs to, and add its ``side``.

    A bucket of ``count`` nodes is hash-partitioned into blocks of about ``block_size``. A tile pairs
    two blocks, or a block with itself. Each pair of nodes in a bucket shares exactly one tile where
    their sides sum to 0, so a skewed bucket is spread across many tasks without losing any pairs.

    The SQL expression ``has_met`` flags the ``n_met`` nodes in a bucket already compared with each
    other. No tile contains only those nodes, so their cost is linear as long as the rest are few.
    """
    n_separated_expr = f"IF(count > {block_size:d}, {n_met}, 0)"
    block_counts_df = df.filter(f"count > {n_met}").selectExpr(
        "*",
        f"count > {block_size:d} AND {has_met} AS is_apart",
        f"ceil((count - {n_separated_expr}) / {block_size:d}) AS n_open",
        f"ceil({n_separated_expr} / {block_size:d}) AS n_apart",
    )
    block_pairs_df = block_counts_df.selectExpr(
        "*",
        "IF(is_apart, n_open, 0) + pmod(xxhash64(node), IF(is_apart, n_apart, n_open)) AS own",
        "explode(sequence(0, n_open + IF(is_apart, 0, n_apart) - 1)) AS other",
    )
    return block_pairs_df.selectExpr(
        *df.columns,
        "least(own, other) * (n_open + n_apart) + greatest(own, other) AS tile",
        "tinyint(sign(own - other)) AS side",
    )
