"""Rep execution metrics that supplement the waterfall: trends, rankings and geographic breakdowns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    posexplode,
    rank,
    size,
    to_date,
    try_divide,
    when,
)

from fieldtally.functions.dates import timestamp_ntz_literal, report_month
from fieldtally.functions.measures import MEASURES, sum_or_zero
from fieldtally.functions.regions import distinct_towns
from fieldtally.functions.roles import has_role
from fieldtally.operators.activity import distinct_camps, valid_tests
from fieldtally.operators.rollups import with_execution_percent
from fieldtally.operators.waterfall import Waterfall
from fieldtally.period import Period
from fieldtally.policy import POLICIES
from fieldtally.schemas import EMPLOYEE, PATH, PLACE, REGION


def compare_policies(nodes: DataFrame, tenants: DataFrame) -> DataFrame:
    """Compute each tenant's waterfall row count and top-level execution under every policy."""
    exploded_policy = explode(lit(list(POLICIES)))
    waterfall = Waterfall(nodes.withColumn("policy", exploded_policy)).rows()
    totals = waterfall.groupBy("tenant_id", "policy").agg(
        count("*").alias("waterfall_rows"),
        count_if("is_synthetic").alias("synthetic_rows"),
        *(
            sum_or_zero(measure, "designation = 'sm'").alias(measure)
            for measure in MEASURES
        ),
    )
    tenant_policies = tenants.select("tenant_id", exploded_policy.alias("policy"))
    return with_execution_percent(
        tenant_policies.join(totals, ["tenant_id", "policy"], "left").fillna(0)
    )


def compute_daily_progress(
    repaired_nodes: DataFrame, tests: DataFrame, month: date, quota: int
) -> DataFrame:
    """Compute each region's daily and month-to-date camps against its linearly prorated quota."""
    period = Period.whole_months(month)
    reps = repaired_nodes.filter(has_role("mr"))
    by_rep = distinct_camps(tests, period).groupBy(*EMPLOYEE, "camp_day").count()
    by_region = (
        by_rep.join(reps, list(EMPLOYEE))
        .groupBy(*REGION, "camp_day")
        .agg(F.sum("count").alias("camps"))
    )
    date_spine = (
        reps.groupBy(*REGION)
        .agg((count("*") * quota).alias("expected_camps"))
        .withColumn("camp_day", explode(period.days()))
    )
    running_total = F.sum("camps").over(Window.partitionBy(*REGION).orderBy("camp_day"))
    return (
        date_spine.join(by_region, [*REGION, "camp_day"], "left")
        .fillna({"camps": 0})
        .select(
            *REGION,
            "camp_day",
            "camps",
            running_total.alias("camps_to_date"),
            "expected_camps",
        )
        .withColumn(
            "on_pace",
            expr(
                f"camps_to_date * {period.last_day.day} >= expected_camps * day(camp_day)"
            ),
        )
    )


def compute_missed_quota_streaks(
    nodes: DataFrame, tests: DataFrame, period: Period, quota: int
) -> DataFrame:
    """Compute each rep's monthly camp count and number of consecutive months below quota."""
    by_month = (
        distinct_camps(tests, period)
        .groupBy(*EMPLOYEE, report_month("camp_day"))
        .agg(count("*").alias("camps"))
    )
    month_spine = nodes.filter(has_role("mr")).select(
        *EMPLOYEE, posexplode(period.months()).alias("month_no", "report_month")
    )
    rep_months = month_spine.join(by_month, [*EMPLOYEE, "report_month"], "left").fillna(
        {"camps": 0}
    )
    employee_window = Window.partitionBy(*EMPLOYEE).orderBy("month_no")
    last_month_at_quota = F.max(expr(f"IF(camps >= {quota:d}, month_no, -1)")).over(
        employee_window
    )
    return rep_months.select(
        *EMPLOYEE,
        "report_month",
        "camps",
        (col("camps") - lag("camps").over(employee_window)).alias("camps_change"),
        (col("month_no") - last_month_at_quota).alias("miss_streak"),
    )


def build_leaderboard(
    repaired_nodes: DataFrame, totals: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each region's top active reps, ranked by camps and then tests. Ties share a rank."""
    rank_window = Window.partitionBy(*REGION).orderBy(
        desc("total_camps"), desc("total_tests")
    )
    return (
        repaired_nodes.filter(has_role("mr"))
        .join(totals, list(EMPLOYEE))
        .select(*EMPLOYEE, "name", "sm_name", "rbm_name", "total_camps", "total_tests")
        .withColumn("place", rank().over(rank_window))
        .filter(col("place") <= top_n)
    )


def find_reps_without_camps(
    nodes: DataFrame, tests: DataFrame, period: Period
) -> DataFrame:
    """Find reps with no camps in the period, with the date of their last camp before it."""
    last_camps = (
        valid_tests(tests.filter(col("camp_ts") < timestamp_ntz_literal(period.start)))
        .groupBy(*EMPLOYEE)
        .agg(to_date(F.max("camp_ts")).alias("last_camp_day"))
    )
    days_idle = datediff(lit(period.last_day), "last_camp_day")
    return (
        nodes.filter(has_role("mr") & (col("own_camps") == 0))
        .join(last_camps, list(EMPLOYEE), "left")
        .select(*EMPLOYEE, "name", *PATH, "last_camp_day", days_idle.alias("days_idle"))
    )


def compute_execution_by_location(nodes: DataFrame, quota: int) -> DataFrame:
    """Roll up rep execution by headquarters, city, state and tenant."""
    totals = (
        nodes.filter(has_role("mr"))
        .fillna("", list(PLACE))
        .groupingSets(
            [["tenant_id", *PLACE[:depth]] for depth in range(4)], "tenant_id", *PLACE
        )
        .agg(
            count("*").alias("reps"),
            expr("count_if(own_camps > 0) AS active_reps"),
            F.sum("own_camps").alias("total_camps"),
            (count("*") * quota).alias("expected_camps"),
        )
    )
    levels_finest_first = (when(isnotnull(level), level) for level in reversed(PLACE))
    geo_level = coalesce(*levels_finest_first, lit("tenant")).alias("geo_level")
    return with_execution_percent(
        totals.select("tenant_id", geo_level, *PLACE, "reps", "active_reps", *MEASURES)
    )


def compute_town_coverage(employees: DataFrame, totals: DataFrame) -> DataFrame:
    """Count the employees covering each town, allocating each employee's camps evenly across their towns."""
    employee_towns = employees.join(totals, list(EMPLOYEE), "left").select(
        "tenant_id",
        coalesce("total_camps", lit(0)).alias("camps"),
        explode(array(distinct_towns("region_list"))).alias("towns"),
    )
    allocations = employee_towns.withColumn("share", try_divide("camps", size("towns")))
    return (
        allocations.select(
            "tenant_id", "camps", "share", explode("towns").alias("town")
        )
        .groupBy("tenant_id", "town")
        .agg(
            count("*").alias("employees"),
            expr("count_if(camps > 0) AS active_employees"),
            F.sum("share").alias("shared_camps"),
        )
    )
