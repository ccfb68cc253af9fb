"""Report formatting metadata: row styles and column widths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    greatest,
    lit,
    try_element_at,
)

from fieldtally.functions.roles import ROLE_RANK, ROLES, policy_setting

# Row background colour by role, as hex RGB: white, light yellow, light red, light purple.
ROLE_FILLS = {"mr": "FFFFFF", "abm": "FFF7CE", "rbm": "F8CBAD", "sm": "E4DFEC"}

MIN_WIDTH = 10
PADDING = 2


def style_rows(df: DataFrame) -> DataFrame:
    """Add a ``fill`` colour by role, and a ``bold`` flag for roles above the policy's worker role.

    A DataFrame without a ``designation`` column is returned unchanged.
    """
    if "designation" not in df.columns:
        return df
    fill_by_role = create_map(
        [lit(item) for pair in ROLE_FILLS.items() for item in pair]
    )
    worker_rank = policy_setting(lambda policy: ROLES.index(policy.worker_role) + 1)
    return df.withColumns(
        {
            "fill": coalesce(
                try_element_at(fill_by_role, "designation"), lit(ROLE_FILLS["mr"])
            ),
            "bold": expr(ROLE_RANK) > worker_rank,
        }
    )


def column_widths(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ("tenant_id",)
) -> DataFrame:
    """Compute each column's ``longest`` text length (header included) and ``width`` per group."""
    max_lengths = (
        expr(f"greatest(max(length(string({column}))), {len(column)}) AS {column}")
        for column in columns
    )
    return (
        df.groupBy(*group_by)
        .agg(*max_lengths)
        .unpivot(list(group_by), list(columns), "column_name", "longest")
        .withColumn("width", greatest(col("longest") + PADDING, lit(MIN_WIDTH)))
    )
