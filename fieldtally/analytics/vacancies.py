"""Vacancy periods for manager positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from fieldtally.functions.measures import sums
from fieldtally.functions.roles import MANAGER_ROLES, ROLE_RANK, ROLES, title_to_role
from fieldtally.operators.hierarchy import MANAGER
from fieldtally.sources.roster_timeline import RosterTimeline


def find_vacancy_periods(timeline: RosterTimeline) -> DataFrame:
    """Find contiguous date ranges during which employees reported to an unfilled position.

    A position is keyed by manager role and name. Its reports are the lower-ranked employees who list
    that name at that level, and ``peak_reports`` is their maximum daily count. The ``outcome`` is
    ``filled``, ``no_reports``, or ``open`` if the vacancy lasts to the end of the timeline.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(MANAGER)} ORDER BY day)"
    position_states = (
        _compute_daily_deltas(timeline.stints())
        .selectExpr(
            *MANAGER,
            "day",
            f"sum(reports) {window_sql} AS reports",
            f"sum(holders) {window_sql} > 0 AS is_held",
        )
        .withColumn("is_vacant", expr("reports > 0 AND NOT is_held"))
    )
    outcome_sql = f"IF(day > DATE '{timeline.last_day}', 'open', IF(is_held, 'filled', 'no_reports'))"
    intervals = position_states.selectExpr(
        "*",
        f"count_if(NOT is_vacant) {window_sql} AS spell",
        f"lead(day) {window_sql} - 1 AS last_day",
        f"lead({outcome_sql}) {window_sql} AS outcome",
    )
    vacancies = (
        intervals.filter("is_vacant")
        .groupBy(*MANAGER, "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            expr("date_diff(max(last_day), min(day)) + 1 AS days"),
            F.max("reports").alias("peak_reports"),
            max_by("outcome", "day").alias("outcome"),
        )
    )
    return vacancies.drop("spell")


def _compute_daily_deltas(stints: DataFrame) -> DataFrame:
    """Compute net changes in ``reports`` and ``holders``, aggregated to one row per position and ``day``."""
    position_structs = [
        "struct(designation, IF(designation = 'mr', '', mr_name) AS name, 0 AS reports, 1 AS holders)"
    ]
    for role in MANAGER_ROLES:
        manager_name = f"IF({ROLE_RANK} <= {ROLES.index(role)}, {role}_name, '')"
        position_structs.append(
            f"struct('{role}' AS designation, {manager_name} AS name, 1 AS reports, 0 AS holders)"
        )
    deltas_sql = "stack(2, since, reports, holders, until, -reports, -holders) AS (day, reports, holders)"
    return (
        stints.withColumn("designation", title_to_role("mr_designation"))
        .selectExpr(
            "tenant_id",
            "since",
            "until",
            f"inline(array({', '.join(position_structs)}))",
        )
        .filter("name != ''")
        .selectExpr(*MANAGER, deltas_sql)
        .groupBy(*MANAGER, "day")
        .agg(*sums("reports", "holders"))
    )
