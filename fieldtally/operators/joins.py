"""Joins and unions shared by the other operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join on keys that may be skewed in ``df``.

    Adaptive query execution only splits a skewed partition when both sides come directly from a
    shuffle, which is not the case if ``lookup_df`` was just grouped by the join keys. A null-safe
    comparison hashes nullable keys differently, forcing a separate shuffle. No broadcast hint is
    set: Spark broadcasts ``lookup_df`` when it is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    joined = df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how)
    return joined.drop(*key_aliases.values())


def semi_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key is in ``lookup_df``, which may have duplicate keys."""
    return skew_safe_join(df, lookup_df.select(*on).distinct(), on, "left_semi")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
