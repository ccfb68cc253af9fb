"""Data quality audits that explain the numbers in a report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtally.analytics import activity_audits, hierarchy_audits
from fieldtally.operators.tenants import tenant_settings
from fieldtally.operators.waterfall import Waterfall
from fieldtally.plans.common import AS_OF, month_to_date, read_table
from fieldtally.policy import PER_REP
from fieldtally.sinks.tables import StoredTable
from fieldtally.workspace import materialize, new_temp_path


def test_rejection_funnel(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down all uploaded test rows by outcome: counted in the report, or rejected with a reason."""
    data = month_to_date(spark, folder, as_of)
    settings = tenant_settings(data.tenants, data.inputs.read("registry"))
    return activity_audits.build_rejection_funnel(
        data.inputs.read("user_tests"), settings, data.period
    )


def rx_entry_quality(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count forms by validation status, and quarantine those with unparseable entries in ``output``."""
    data = month_to_date(spark, folder)
    invalid_forms, quality_summary = activity_audits.audit_forms(
        data.inputs.read("rx"), data.tenants
    )
    quarantine_path = output or new_temp_path(spark, "rx-quarantine")
    StoredTable(spark, quarantine_path, activity_audits.VALIDATED_FORM_SCHEMA).replace(
        invalid_forms
    )
    return quality_summary


def rx_credit_audit(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Find bookings whose prescriptions the report omits or counts more than once."""
    data = month_to_date(spark, folder, as_of)
    return activity_audits.find_misattributed_bookings(
        data.visits, data.product_entries
    )


def camp_count_audit(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find employees whose reported camp count differs from their booked days or days in the field."""
    return activity_audits.find_camp_count_mismatches(
        month_to_date(spark, folder, as_of).counted_tests
    )


def off_roster_activity(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find activity logged under IDs that appear in no report, and suggest the likely intended ID."""
    data = month_to_date(spark, folder, as_of)
    return activity_audits.find_unreported_activity(
        data.employee_totals, data.inputs.read("roster")
    )


def conflicting_test_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find tests recorded under more than one employee, doctor, booking or day."""
    return activity_audits.find_conflicting_tests(
        read_table(spark, folder, "user_tests")
    )


def camp_size_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find camps with an unusually high test count for their tenant."""
    return activity_audits.find_oversized_camps(read_table(spark, folder, "user_tests"))


def namesake_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Find managers with the same name and role, whose teams are therefore merged in rollups."""
    return hierarchy_audits.find_duplicate_manager_names(
        month_to_date(spark, folder).org_chart
    )


def waterfall_reconciliation(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find managers whose published totals differ from the sum of the reps listed under them."""
    waterfall = Waterfall.under(PER_REP, month_to_date(spark, folder, as_of).nodes)
    return hierarchy_audits.find_unreconciled_managers(materialize(waterfall.ordered()))


def manager_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the likely intended manager for each unmatched, possibly misspelled manager name."""
    return hierarchy_audits.suggest_managers(month_to_date(spark, folder).org_chart)


def reporting_chain_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's ancestor IDs in the hierarchy, skipping vacancies and handling cycles."""
    return hierarchy_audits.build_reporting_chains(
        month_to_date(spark, folder).org_chart
    )
