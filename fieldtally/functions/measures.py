"""Measures and aggregations for actual versus expected camps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MEASURES = ("total_camps", "expected_camps")


def execution_percent(
    total_col: str = "total_camps", expected_col: str = "expected_camps"
) -> Column:
    """Return quota attainment as an integer percentage, rounded half to even, or 0 without a quota.

    The division is done first, in double precision, so 23 out of 40 rounds to 57 rather than 58.
    """
    return expr(
        f"coalesce(bigint(bround(try_divide({total_col}, {expected_col}) * 100)), 0)"
    )


def sum_or_zero(value_expr: str, condition: str = "true") -> Column:
    """Sum an expression over the rows matching ``condition``, returning 0 instead of null."""
    return expr(f"coalesce(sum(IF({condition}, {value_expr}, NULL)), 0)")


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]
