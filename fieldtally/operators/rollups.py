"""Steps for `apply_per_tenant` that roll up camps and quotas through the hierarchy.

Rollups group by manager name rather than full path, so managers with the same name share a total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldtally.functions.measures import MEASURES, execution_percent
from fieldtally.functions.roles import MANAGER_ROLES
from fieldtally.operators.grouping import GroupOperations


def rollup_from_reps(
    nodes: DataFrame, groups: GroupOperations, quota: int
) -> DataFrame:
    """Assign the quota to each rep, then roll up rep camps and quotas to their managers."""
    return roll_up_from_reps(_with_quota(_with_camps(nodes, "mr"), "mr", quota), groups)


def roll_up_from_reps(df: DataFrame, groups: GroupOperations) -> DataFrame:
    """Set each manager's measures to the sums over their reps. Managers with no reps are unchanged."""
    for role in MANAGER_ROLES:
        df = _roll_up_to_role(df, groups, role, source="mr", known_as="name")
    return df


def rollup_from_areas(
    nodes: DataFrame, groups: GroupOperations, quota: int
) -> DataFrame:
    """Drop reps, assign the quota to each area manager and roll up their own camps and quotas."""
    df = _with_quota(
        _with_camps(nodes.filter("designation != 'mr'"), "abm"), "abm", quota
    )
    df = _roll_up_to_role(df, groups, "rbm", source="abm")
    return _roll_up_to_role(df, groups, "sm", source="abm")


def rollup_level_by_level(
    nodes: DataFrame, groups: GroupOperations, quota: int
) -> DataFrame:
    """Assign the quota to each area, then aggregate each level from the one directly below it.

    Camps under a missing manager therefore do not propagate to higher levels.
    """
    df = _with_quota(_with_camps(nodes, "mr"), "abm", quota)
    df = _roll_up_to_role(df, groups, "abm", source="mr", measures=["total_camps"])
    df = _roll_up_to_role(df, groups, "rbm", source="abm")
    return _roll_up_to_role(df, groups, "sm", source="rbm")


def recompute_area_quotas(
    df: DataFrame, groups: GroupOperations, quota: int
) -> DataFrame:
    """Recompute quotas level by level so that vacant and synthetic areas are included."""
    df = _with_quota(df, "abm", quota)
    df = _roll_up_to_role(df, groups, "rbm", source="abm", measures=["expected_camps"])
    return _roll_up_to_role(df, groups, "sm", source="rbm", measures=["expected_camps"])


def with_execution_percent(df: DataFrame) -> DataFrame:
    return df.withColumn("execution_percent", execution_percent())


def _roll_up_to_role(
    df: DataFrame,
    groups: GroupOperations,
    role: str,
    source: str,
    measures: Sequence[str] = MEASURES,
    known_as: str | None = None,
) -> DataFrame:
    """Set each ``role`` manager's measures to the sums over their ``source`` rows, if there are any.

    Managers are matched by the name in their own path, unless ``known_as`` specifies another column.
    """
    level_col = f"{role}_name"
    team_key = (
        f"IF(designation = '{role}', {known_as}, {level_col})"
        if known_as
        else level_col
    )
    team_sums = {
        f"team_{name}": f"sum(IF(designation = '{source}', {name}, NULL))"
        for name in measures
    }
    updated_measures = {
        name: expr(f"coalesce(IF(designation = '{role}', team_{name}, NULL), {name})")
        for name in measures
    }
    return (
        groups.aggregate(df, ["tenant_id", team_key], **team_sums)
        .withColumns(updated_measures)
        .drop(*team_sums)
    )


def _with_camps(nodes: DataFrame, role: str) -> DataFrame:
    return nodes.withColumn(
        "total_camps", expr(f"IF(designation = '{role}', own_camps, 0L)")
    )


def _with_quota(df: DataFrame, role: str, quota: int) -> DataFrame:
    return df.withColumn(
        "expected_camps", expr(f"IF(designation = '{role}', {quota:d}L, 0L)")
    )
