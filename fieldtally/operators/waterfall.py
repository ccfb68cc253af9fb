"""Build the waterfall: a tenant's flattened hierarchy, with each manager listed after their reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fieldtally.functions.measures import MEASURES
from fieldtally.operators import rollups, stand_ins
from fieldtally.operators.grouping import GroupOperations, Step, apply_per_tenant
from fieldtally.operators.hierarchy import (
    build_placeholders,
    repair_links,
    seat_managers,
)
from fieldtally.operators.joins import union_by_name
from fieldtally.operators.stand_ins import BACKFILL, NODE, VACANCY
from fieldtally.policy import (
    AREA_WORKER,
    PER_AREA,
    PER_REP,
    PER_REP_RECONCILED,
    POLICIES,
    Policy,
)
from fieldtally.schemas import PATH, count_columns, text_columns
from fieldtally.workspace import materialize

WATERFALL_SCHEMA = {
    "tenant_id": "string",
    "row_order": "bigint",
    **text_columns("emp_id", "name", *PATH, "state", "city", "designation", "hq"),
    **count_columns(*MEASURES, "execution_percent"),
    "is_synthetic": "boolean",
}
_VALUE_COLUMNS = [column for column in WATERFALL_SCHEMA if column != "row_order"]


@dataclass(frozen=True)
class Waterfall:
    """Builds waterfalls for any number of tenants, using the ``policy`` column of each tenant's nodes.

    The query plan has one branch per entry in ``policies``, regardless of the number of tenants.
    """

    nodes: DataFrame
    policies: Sequence[Policy] = tuple(POLICIES.values())

    @classmethod
    def under(cls, policy: Policy, nodes: DataFrame) -> Waterfall:
        """Create a waterfall that applies ``policy`` to all tenants, overriding their own."""
        return cls(nodes.withColumn("policy", lit(policy.name)), [policy])

    def rows(self) -> DataFrame:
        """Return the shown rows, unordered, with their ``origin`` and ``policy``."""
        return self._build().filter("is_shown")

    def ordered(self) -> DataFrame:
        """Return the shown rows with ``row_order``: zones and regions by name, each with its manager last."""
        return _select_shown_rows(self._build(_number_shown))

    def regional_summary(self) -> DataFrame:
        """Return the regional managers, renumbered by zone, region and ID.

        Some policies use the original hierarchy rows, before the waterfall hides or adds any.
        """
        return _select_summary_rows(
            self._build(lambda rows, _: rows.filter("in_summary"), _number_summary)
        )

    def ordered_with_summary(self) -> tuple[DataFrame, DataFrame]:
        """Return the results of `ordered` and `regional_summary`, materialized in one pass."""
        rows = materialize(
            self._build(_number_shown, _number_summary).drop("in_region")
        )
        return _select_shown_rows(rows), _select_summary_rows(rows)

    def _build(self, *extra_steps: Step) -> DataFrame:
        def apply_policies(nodes: DataFrame, groups: GroupOperations) -> DataFrame:
            branches = []
            for policy in self.policies:
                rows = _POLICY_BUILDERS[policy.name](
                    _filter_by_policy(policy, nodes), groups, policy
                )
                branches.append(groups.run(rows, extra_steps))
            return union_by_name(*branches)

        nodes = self.nodes
        if any(policy.name == PER_REP_RECONCILED.name for policy in self.policies):
            placeholders = build_placeholders(
                _filter_by_policy(PER_REP_RECONCILED, nodes)
            )
            nodes = union_by_name(
                nodes, placeholders.withColumn("policy", lit(PER_REP_RECONCILED.name))
            )
        return apply_per_tenant(nodes, apply_policies, sized_by=self.nodes)


def _region_sort_key(team: str, last: str, then: str = "''") -> str:
    """Build a key that sorts by ``team``, nulls last, with rows matching ``last`` at the end of each team."""
    return f"struct(({team}) IS NULL AS no_team, {team} AS team, {last} AS is_last, {then} AS rest)"


_TEAMS_THEN_ORPHANS = _region_sort_key(
    team=f"IF(is_orphan OR origin = '{VACANCY}', NULL, abm_name)",
    last="designation = 'abm'",
)


def _build_per_rep(
    nodes: DataFrame, groups: GroupOperations, policy: Policy
) -> DataFrame:
    with_totals = rollups.rollup_from_reps(
        repair_links(nodes, groups), groups, policy.quota
    )
    rows = _with_vacancies(with_totals, groups)
    return _finalize_rows(rows, policy, _TEAMS_THEN_ORPHANS, summarized="is_shown")


def _build_per_rep_reconciled(
    nodes: DataFrame, groups: GroupOperations, policy: Policy
) -> DataFrame:
    with_totals = rollups.rollup_from_reps(
        repair_links(nodes, groups), groups, policy.quota
    )
    rows = rollups.roll_up_from_reps(_with_vacancies(with_totals, groups), groups)
    return _finalize_rows(
        rows, policy, _TEAMS_THEN_ORPHANS, summarized=f"origin = '{NODE}'"
    )


def _build_per_area(
    nodes: DataFrame, groups: GroupOperations, policy: Policy
) -> DataFrame:
    with_totals = rollups.rollup_level_by_level(
        repair_links(nodes, groups), groups, policy.quota
    )
    backfilled = stand_ins.backfill_level_by_level(
        _with_vacancies(with_totals, groups), groups
    )
    rows = rollups.recompute_area_quotas(backfilled, groups, policy.quota)
    sort_key = _region_sort_key(team="abm_name", last="designation = 'abm'")
    return _finalize_rows(rows, policy, sort_key, summarized="is_shown")


def _build_area_worker(
    nodes: DataFrame, groups: GroupOperations, policy: Policy
) -> DataFrame:
    with_totals = rollups.rollup_from_areas(nodes, groups, policy.quota)
    with_assignments = seat_managers(with_totals, groups, heed_labels=False)
    rows = stand_ins.backfill_above_areas(
        stand_ins.flag_shown_rows(with_assignments, "abm"), groups
    )
    sort_key = _region_sort_key(team="abm_name", last="name IS NULL", then="name")
    # This policy reports 0 percent for backfilled managers, regardless of their totals.
    execution_percent = expr(f"IF(origin = '{BACKFILL}', 0, execution_percent)")
    finalized = _finalize_rows(rows, policy, sort_key, summarized=f"origin = '{NODE}'")
    return finalized.withColumn("execution_percent", execution_percent)


_POLICY_BUILDERS = {
    PER_REP.name: _build_per_rep,
    PER_REP_RECONCILED.name: _build_per_rep_reconciled,
    PER_AREA.name: _build_per_area,
    AREA_WORKER.name: _build_area_worker,
}


def _filter_by_policy(policy: Policy, nodes: DataFrame) -> DataFrame:
    return nodes.filter(f"policy = '{policy.name}'")


def _with_vacancies(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    flagged = stand_ins.flag_shown_rows(seat_managers(rows, groups), "mr")
    return stand_ins.add_vacancies(flagged, groups)


def _finalize_rows(
    rows: DataFrame, policy: Policy, sort_key: str, summarized: str
) -> DataFrame:
    return rollups.with_execution_percent(rows).selectExpr(
        *_VALUE_COLUMNS,
        "is_orphan",
        "is_shown",
        "origin",
        f"'{policy.name}' AS policy",
        f"{sort_key} AS in_region",
        f"designation = 'rbm' AND {summarized} AS in_summary",
    )


def _number_shown(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    zone_order = ("sm_name", "designation = 'sm'")
    region_order = ("rbm_name", "designation = 'rbm'")
    order_by = [*zone_order, *region_order, "in_region", "emp_id"]
    return groups.number(rows, ["tenant_id", "is_shown"], order_by, "row_order")


def _number_summary(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    order_by = ["sm_name", "rbm_name", "emp_id", "is_synthetic"]
    return groups.number(rows, ["tenant_id", "in_summary"], order_by, "summary_order")


def _select_shown_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("is_shown").select(*WATERFALL_SCHEMA, "policy", "is_orphan")


def _select_summary_rows(rows: DataFrame) -> DataFrame:
    renumbered = rows.filter("in_summary").withColumn("row_order", col("summary_order"))
    return renumbered.select(*WATERFALL_SCHEMA, "policy")
