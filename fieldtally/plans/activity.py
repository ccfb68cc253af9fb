"""Month-to-date activity queries, from individual bookings to the employee report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtally.jobs.handouts import export_flat_report, read_flat_report
from fieldtally.operators import employee_report
from fieldtally.operators.activity import summarize_rx
from fieldtally.plans.common import AS_OF, month_to_date
from fieldtally.workspace import materialize, new_temp_path


def test_summary(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Count distinct tests and camp days per employee, doctor and booking."""
    return month_to_date(spark, folder, as_of).visits.drop("has_product")


def rx_entries(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each prescription form with Rx and strip counts for the tenant's product; null if malformed."""
    return month_to_date(spark, folder, as_of).product_entries


def rx_summary(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate Rx and strip counts for the tenant's product by booking and form timestamp."""
    return summarize_rx(rx_entries(spark, folder, as_of), "camp_ts")


def doctor_metrics(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return camp, test, Rx and strip counts per employee and doctor."""
    return month_to_date(spark, folder, as_of).doctor_metrics


def doctor_slots(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Number each employee's doctor metrics to produce the flat report in long format."""
    return employee_report.assign_doctor_slots(
        materialize(doctor_metrics(spark, folder, as_of))
    )


def employee_totals(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the per-employee camp and test totals that the hierarchy reports roll up."""
    return month_to_date(spark, folder, as_of).employee_totals


def employee_doctor_report(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every employee with roster attributes, total camps and an array of their doctors."""
    data = month_to_date(spark, folder, as_of)
    return employee_report.nest_doctors(data.employees, data.doctor_metrics)


def employee_doctor_wide_export(
    spark: SparkSession, folder: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Write the wide employee report to ``output``, with six columns per doctor slot, and read it back.

    The column count varies by tenant, so the result nests the slots back into an array.
    """
    data = month_to_date(spark, folder, as_of)
    return read_flat_report(
        spark,
        export_flat_report(data, output or new_temp_path(spark, "employee-doctor")),
    )


def off_role_activity(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return managers and other employees outside the worker role who logged tests themselves."""
    staff = month_to_date(spark, folder, as_of).staff
    return employee_report.off_role_employees(staff).drop("roster_order")
