"""Queries on the management hierarchy: structure, vacancies and rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldtally.analytics.vacancies import find_vacancy_periods
from fieldtally.functions.measures import MEASURES
from fieldtally.functions.roles import ROLE_RANK
from fieldtally.operators import hierarchy, rollups
from fieldtally.operators.grouping import Step, apply_per_tenant
from fieldtally.operators.stand_ins import BACKFILL, VACANCY
from fieldtally.operators.waterfall import Waterfall
from fieldtally.plans.common import AS_OF, month_to_date
from fieldtally.policy import AREA_WORKER, PER_AREA, PER_REP
from fieldtally.schemas import EMPLOYEE, PATH, PLACE, REGION
from fieldtally.sources.roster_timeline import RosterTimeline
from fieldtally.workspace import materialize

_NODE_COLUMNS = (*EMPLOYEE, "name", "designation", *PATH)
_EXECUTION_COLUMNS = (*MEASURES, "execution_percent")


def hierarchy_nodes(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return every employee with a single role, a reporting path and their own camp count."""
    nodes = month_to_date(spark, folder, as_of).nodes
    return nodes.selectExpr(
        *_NODE_COLUMNS, *PLACE, f"{ROLE_RANK} AS role_rank", "own_camps"
    )


def repaired_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return reporting lines with references to a manager outside their own branch replaced by vacancies."""
    repaired = month_to_date(spark, folder).repaired_org_chart
    return repaired.select(*_NODE_COLUMNS, "abm_repaired", "rbm_repaired")


def named_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the employees who reference each manager name and those who have that name."""
    return hierarchy.named_managers(month_to_date(spark, folder).org_chart)


def missing_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Find managers who are referenced but not on the roster, and flag which get a placeholder."""
    missing = hierarchy.find_missing_managers(month_to_date(spark, folder).org_chart)
    return hierarchy.flag_placeholders(materialize(missing))


def manager_vacancy_spells(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each vacancy's duration, affected headcount and outcome, based on all roster uploads."""
    data = month_to_date(spark, folder, as_of)
    return find_vacancy_periods(
        RosterTimeline(
            data.tenants, data.inputs.roster_versions(), data.period.last_day
        )
    )


def orphan_reps(spark: SparkSession, folder: str) -> DataFrame:
    """Return reps who have no area manager after hierarchy repair, with the cause."""
    nodes = month_to_date(spark, folder).org_chart
    with_assignments = apply_per_tenant(
        nodes, hierarchy.repair_links, hierarchy.seat_managers
    )
    return hierarchy.explain_orphans(with_assignments)


def manager_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headcount of each team, region and zone, and whether its manager is missing or duplicated."""
    return hierarchy.summarize_block_headcounts(
        month_to_date(spark, folder).repaired_org_chart
    )


def manager_rollup(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Roll up reps' camps and quotas to every manager in their reporting path."""
    rollup = partial(rollups.rollup_from_reps, quota=PER_REP.quota)
    return _build_execution_rollup(
        spark, folder, as_of, [hierarchy.repair_links, rollup]
    )


def cascade_rollup(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Roll up camps and per-area quotas level by level; totals do not propagate past a missing manager."""
    rollup = partial(rollups.rollup_level_by_level, quota=PER_AREA.quota)
    return _build_execution_rollup(
        spark, folder, as_of, [hierarchy.repair_links, rollup]
    )


def area_worker_rollup(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up area managers' own camps and quotas to regional and top managers."""
    rollup = partial(rollups.rollup_from_areas, quota=AREA_WORKER.quota)
    return _build_execution_rollup(spark, folder, as_of, [rollup])


def vacancy_rows(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the synthetic rows for vacant area and regional positions, with their camp totals."""
    rows = Waterfall.under(PER_REP, month_to_date(spark, folder, as_of).nodes).rows()
    return rows.filter(f"origin = '{VACANCY}'").select(
        *REGION, "designation", "name", "abm_name", *_EXECUTION_COLUMNS
    )


def area_backfill_rows(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the missing managers backfilled by the per-area waterfall, with their camp totals."""
    rows = Waterfall.under(PER_AREA, month_to_date(spark, folder, as_of).nodes).rows()
    return rows.filter(f"origin = '{BACKFILL}'").select(
        "tenant_id",
        "designation",
        "sm_name",
        "rbm_name",
        "abm_name",
        "name",
        "total_camps",
    )


def _build_execution_rollup(
    spark: SparkSession, folder: str, as_of: date, steps: Sequence[Step]
) -> DataFrame:
    with_totals = apply_per_tenant(month_to_date(spark, folder, as_of).nodes, *steps)
    return rollups.with_execution_percent(with_totals).select(
        *_NODE_COLUMNS, *_EXECUTION_COLUMNS
    )
