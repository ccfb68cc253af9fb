"""Activity metrics per employee and doctor, and totals per employee."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fieldtally.functions.measures import sum_or_zero
from fieldtally.operators.joins import skew_safe_join
from fieldtally.schemas import BOOKING, CONTACT, EMPLOYEE

METRIC_COLUMNS = (
    *EMPLOYEE,
    "doctor_name",
    "doctor_id",
    "doc_total_camps",
    "total_rx",
    "total_strips",
    "total_tests",
)

# Visits are grouped into report rows by this key. `unmerged_o_id` is null for tenants that track a
# product, so their bookings with equal counts are merged and counted once.
METRIC_KEY = (*CONTACT, "doc_total_camps", "total_tests", "unmerged_o_id")


def merge_visits(visits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge visits like `attribute_prescriptions`, but omit Rx and strips to avoid reading forms."""
    keyed = _with_metric_key(visits)
    return (
        keyed.groupBy(*METRIC_KEY).agg(*extra_aggs)
        if extra_aggs
        else keyed.select(*METRIC_KEY).distinct()
    )


def attribute_prescriptions(
    visits: DataFrame, booking_rx: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Build doctor metrics: join each visit to its booking's full Rx, then group by `METRIC_KEY`.

    ``booking_rx`` has one row per booking, so heavily reused booking ids cause no join fan-out.
    """
    return merge_attributed_visits(
        skew_safe_join(visits, booking_rx.filter("o_id IS NOT NULL"), BOOKING),
        *extra_aggs,
    )


def merge_attributed_visits(visits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate visits already joined to their booking's Rx; see `attribute_prescriptions`."""
    return (
        _with_metric_key(visits)
        .groupBy(*METRIC_KEY)
        .agg(
            sum_or_zero("total_rx").alias("total_rx"),
            sum_or_zero("total_strips").alias("total_strips"),
            *extra_aggs,
        )
    )


def total_by_employee(metrics: DataFrame) -> DataFrame:
    """Count doctor rows and sum camps and tests for each non-null employee id."""
    return (
        metrics.filter("emp_id IS NOT NULL")
        .groupBy(*EMPLOYEE)
        .agg(
            count("*").alias("slots"),
            F.sum("doc_total_camps").alias("total_camps"),
            F.sum("total_tests").alias("total_tests"),
        )
    )


def attach_totals(employees: DataFrame, totals: DataFrame) -> DataFrame:
    """Left-join employees to their totals (null if no activity). Unmatched totals are dropped."""
    return employees.join(totals, list(EMPLOYEE), "left")


def _with_metric_key(visits: DataFrame) -> DataFrame:
    return visits.selectExpr(
        "*",
        "total_camps AS doc_total_camps",
        "IF(has_product, NULL, o_id) AS unmerged_o_id",
    )
