"""Sales analytics queries that supplement the monthly report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtally.analytics import doctors, execution, prescriptions, sketches, staffing
from fieldtally.operators.activity import distinct_camps
from fieldtally.operators.tenants import scope_to_tenants
from fieldtally.period import Period
from fieldtally.plans.common import AS_OF, history_period, month_to_date, read_table
from fieldtally.policy import PER_REP
from fieldtally.sinks.tables import StoredTable
from fieldtally.sources.roster_timeline import RosterTimeline
from fieldtally.workspace import materialize, new_temp_path


def policy_comparison(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each tenant's overall execution across all policies."""
    data = month_to_date(spark, folder, as_of)
    return execution.compare_policies(materialize(data.nodes), data.tenants)


def daily_execution_progress(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each region's daily camp progress with a linear target over the full month."""
    data = month_to_date(spark, folder, as_of)
    org_chart = materialize(data.repaired_org_chart)
    tests = data.inputs.read("user_tests", Period.whole_months(as_of))
    return execution.compute_daily_progress(org_chart, tests, as_of, PER_REP.quota)


def monthly_quota_streaks(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each rep's monthly camp counts and consecutive months below quota."""
    data = month_to_date(spark, folder, as_of)
    period = history_period(as_of)
    tests = data.inputs.read("user_tests", period)
    return execution.compute_missed_quota_streaks(
        data.org_chart, tests, period, PER_REP.quota
    )


def employee_turnover(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly joiners, leavers and role or manager changes from all roster uploads."""
    data = month_to_date(spark, folder, as_of)
    period = history_period(as_of)
    timeline = RosterTimeline(
        data.tenants, data.inputs.roster_versions(), period.last_day
    )
    return staffing.compute_monthly_turnover(timeline.stints(), period)


def prorated_execution(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each unit's monthly execution, allocating camps and quota by day across employee transfers."""
    data = month_to_date(spark, folder, as_of)
    period = history_period(as_of)
    timeline = RosterTimeline(
        data.registered_tenants, data.inputs.roster_versions(), period.last_day
    )
    tests = scope_to_tenants(
        data.inputs.read("user_tests", period), data.registered_tenants
    )
    return staffing.prorated_execution(
        timeline.stints(), distinct_camps(tests, period), period
    )


def rep_leaderboard(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the top three reps in each region."""
    data = month_to_date(spark, folder, as_of)
    return execution.build_leaderboard(data.repaired_org_chart, data.employee_totals)


def idle_reps(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return reps with no camps this month, with their managers and length of inactivity."""
    data = month_to_date(spark, folder, as_of)
    return execution.find_reps_without_camps(
        data.nodes, data.inputs.read("user_tests"), data.period
    )


def geography_rollup(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up rep execution by headquarters, city, state and tenant."""
    return execution.compute_execution_by_location(
        month_to_date(spark, folder, as_of).nodes, PER_REP.quota
    )


def region_coverage(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Count the assigned and active employees for each town."""
    data = month_to_date(spark, folder, as_of)
    return execution.compute_town_coverage(data.employees, data.employee_totals)


def product_rx_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum Rx and strips by month for every product on the forms, not only the tenant's own."""
    return prescriptions.compute_product_totals(read_table(spark, folder, "rx"))


def top_prescribing_doctors(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each tenant's top ten doctors by prescription count, with prescriptions per test."""
    return prescriptions.get_top_prescribers(
        month_to_date(spark, folder, as_of).doctor_metrics
    )


def rx_camp_attribution(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Attribute each prescription to exactly one employee and doctor, so none is dropped or double-counted."""
    data = month_to_date(spark, folder, as_of)
    return prescriptions.attribute_to_camps(
        data.product_entries, data.inputs.read("user_tests")
    )


def doctor_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly doctor retention, with cohorts defined by the month of the first camp."""
    return doctors.compute_retention_cohorts(read_table(spark, folder, "user_tests"))


def doctor_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster doctor IDs that refer to the same person."""
    return doctors.resolve_doctor_identities(read_table(spark, folder, "user_tests"))


def approx_monthly_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches to ``output`` and use them to estimate distinct tests, doctors and employees."""
    sketch_table = StoredTable(
        spark, output or new_temp_path(spark, "reach"), sketches.REACH_SKETCH_SCHEMA
    )
    sketch_table.replace(
        sketches.build_daily_reach_sketches(read_table(spark, folder, "user_tests"))
    )
    return sketches.estimate_monthly_reach(sketch_table.read())


def approx_upload_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate upload delay percentiles per tenant to determine when a monthly report can be finalized."""
    return sketches.compute_upload_delay_percentiles(
        read_table(spark, folder, "user_tests")
    )
