"""Staff turnover and prorated quotas, derived from the roster upload history.

Both split stints at month boundaries. An employee has at most 31 stints per month, and usually one
or two, which avoids exploding the roster into daily rows and prevents key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, explode, expr, when

from fieldtally.functions.dates import report_month
from fieldtally.functions.measures import execution_percent, sum_or_zero, sums
from fieldtally.functions.roles import policy_setting, title_to_role
from fieldtally.operators.joins import union_by_name
from fieldtally.period import Period
from fieldtally.policy import PER_AREA
from fieldtally.schemas import EMPLOYEE, TEAM
from fieldtally.workspace import materialize_as_table

_MONTH_KEYS = ("tenant_id", "report_month")
_MANAGER_COLUMNS = TEAM[1:]

# Predicates that classify a stint within a month. `role_before` or `role_after` is null if no stint is adjacent.
_MOVEMENT_CONDITIONS = {
    "opening_staff": "since < report_month",
    "joiners": "since >= report_month AND NOT is_known",
    "returners": "since >= report_month AND is_known AND role_before IS NULL",
    "from_other_roles": "since >= report_month AND role_before != designation",
    "leavers": "until < month_stop AND role_after IS NULL",
    "to_other_roles": "until < month_stop AND role_after != designation",
    "closing_staff": "until >= month_stop",
    "reassignments": "since >= report_month AND role_before = designation AND has_new_managers",
}


def compute_monthly_turnover(stints: DataFrame, period: Period) -> DataFrame:
    """Compute opening headcount, staff movements and closing headcount per tenant, month and role.

    ``stints`` must come from a `RosterTimeline` through the period's last day. A joiner appears on the
    roster for the first time, which includes everyone in a tenant's first upload; a returner reappears
    after a gap. A reassignment is a change of any manager's name within the same role and does not
    affect headcount. An employee who moves twice in a month is counted twice. ``turnover_percent`` is
    leavers as a percentage of average daily headcount (``mean_staff``), or null when that is 0.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(EMPLOYEE)} ORDER BY since)"
    path = f"({', '.join(_MANAGER_COLUMNS)})"
    transitions = stints.withColumn(
        "designation", title_to_role("mr_designation")
    ).selectExpr(
        "tenant_id",
        "designation",
        "since",
        "until",
        f"lag(until) {window_sql} IS NOT NULL AS is_known",
        f"IF(lag(until) {window_sql} = since, lag(designation) {window_sql}, NULL) AS role_before",
        f"IF(lead(since) {window_sql} = until, lead(designation) {window_sql}, NULL) AS role_after",
        f"lag({path}) {window_sql} != {path} AS has_new_managers",
    )
    movement_counts = (
        _explode_stints_by_month(transitions, period)
        .groupBy(*_MONTH_KEYS, "designation")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _MOVEMENT_CONDITIONS.items()
            ),
            expr(
                "sum(bit_count(days)) / date_diff(max(month_stop), report_month) AS mean_staff"
            ),
        )
    )
    return movement_counts.withColumn(
        "turnover_percent", expr("try_divide(leavers, mean_staff) * 100")
    )


def prorated_execution(
    stints: DataFrame, camps: DataFrame, period: Period
) -> DataFrame:
    """Compare monthly camps to quotas prorated by daily staffing, per team, region, zone and tenant.

    Each camp is attributed to the employee's managers as of the camp date. It counts as ``total_camps``
    if the employee held the tenant's worker role on that date, and as ``other_camps`` otherwise. Camps
    with no roster match appear only in the tenant row. A worker's quota is prorated by days in each
    team. Under ``per_area`` the quota applies to the team, prorated by the days it had a rep or an
    area manager. Units are keyed by their full path, so each row is the sum of its child rows.
    """
    is_worker = col("designation") == policy_setting(lambda policy: policy.worker_role)
    monthly_stints = _explode_stints_by_month(
        stints.withColumn("designation", title_to_role("mr_designation")), period
    )
    assignments = materialize_as_table(
        monthly_stints.filter("days != 0").select(
            *_MONTH_KEYS,
            "emp_id",
            *_MANAGER_COLUMNS,
            "designation",
            "policy",
            "days",
            is_worker.alias("is_worker"),
        )
    )
    teams = union_by_name(
        _compute_team_quotas(assignments),
        _attribute_camps_to_managers(assignments, camps),
    ).fillna(0)
    grouping_sets = [
        [*_MONTH_KEYS, *_MANAGER_COLUMNS[:depth]]
        for depth in range(len(_MANAGER_COLUMNS) + 1)
    ]
    totals = teams.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        expr(
            "elt(bit_count(grouping_id()) + 1, 'team', 'region', 'zone', 'tenant') AS level"
        ),
        *sums("worker_days", "owed", "total_camps", "other_camps"),
    )
    return (
        totals.filter("level = 'tenant' OR sm_name IS NOT NULL")
        .select(
            *_MONTH_KEYS,
            "level",
            *_MANAGER_COLUMNS,
            "worker_days",
            "other_camps",
            "total_camps",
            "owed",
        )
        .withColumn("expected_camps", expr("owed / day(last_day(report_month))"))
        .withColumn("execution_percent", execution_percent())
        .drop("owed")
    )


def _explode_stints_by_month(stints: DataFrame, period: Period) -> DataFrame:
    """Explode each stint into one row per month it overlaps in the period, counting its exclusive end date.

    ``days`` is a bitmask of the days of the month that the stint covers. ``month_stop`` is the
    exclusive end date of the month or the period, whichever is earlier.
    """
    first_month = f"trunc(DATE '{period.first_day}', 'month')"
    last_day = f"DATE '{period.last_day}'"
    months = f"sequence(greatest(trunc(since, 'month'), {first_month}), least(until, {last_day}), INTERVAL 1 MONTH)"
    start_bit, stop_bit = (
        f"shiftleft(1L, date_diff({day}, report_month))"
        for day in ("greatest(since, report_month)", "least(until, month_stop)")
    )
    overlapping_months = (
        f"IF(since <= {last_day} AND until >= {first_month}, {months}, NULL)"
    )
    return (
        stints.withColumn("report_month", explode(expr(overlapping_months)))
        .withColumn(
            "month_stop", expr(f"least(add_months(report_month, 1), {last_day} + 1)")
        )
        .withColumn("days", expr(f"{stop_bit} - {start_bit}"))
    )


def _compute_team_quotas(assignments: DataFrame) -> DataFrame:
    """Compute each team's ``worker_days`` and ``owed``, its quota multiplied by the number of eligible days."""
    is_per_area = f"policy = '{PER_AREA.name}'"
    eligible_assignments = assignments.filter(
        f"is_worker OR {is_per_area} AND designation = 'abm'"
    )
    worker_days = sum_or_zero("bit_count(days)", "is_worker")
    quota_days = when(expr(is_per_area), bit_count(bit_or("days"))).otherwise(
        worker_days
    )
    day_weighted_quota = quota_days * policy_setting(lambda policy: policy.quota)
    teams = eligible_assignments.groupBy(*_MONTH_KEYS, *_MANAGER_COLUMNS, "policy")
    return teams.agg(
        worker_days.alias("worker_days"), day_weighted_quota.alias("owed")
    ).drop("policy")


def _attribute_camps_to_managers(assignments: DataFrame, camps: DataFrame) -> DataFrame:
    """Join each employee's daily camp counts to their managers as of that day, with nulls if unmatched."""
    daily_camps = (
        camps.groupBy(*EMPLOYEE, report_month("camp_day"), "camp_day")
        .count()
        .alias("daily")
    )
    keys_match = " AND ".join(
        f"daily.{key} = post.{key}" for key in (*_MONTH_KEYS, "emp_id")
    )
    join_condition = expr(f"{keys_match} AND getbit(days, day(camp_day) - 1) = 1")
    return daily_camps.join(
        assignments.alias("post"), join_condition, "left"
    ).selectExpr(
        *(f"daily.{key}" for key in _MONTH_KEYS),
        *_MANAGER_COLUMNS,
        "IF(is_worker, count, 0) AS total_camps",
        "IF(is_worker, 0, count) AS other_camps",
    )
