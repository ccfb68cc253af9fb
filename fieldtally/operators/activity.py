"""Aggregate uploaded tests and prescription forms into counts per visit and booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count_distinct, expr, isnotnull, to_date

from fieldtally.functions.dates import camp_day
from fieldtally.functions.prescriptions import parse_entry_counts, get_product_entry
from fieldtally.operators.tenants import scope_to_tenants
from fieldtally.period import Period
from fieldtally.schemas import BOOKING, CAMP, VISIT

STATUS_OK = 200


def is_live() -> Column:
    """Match rows that are not soft-deleted. Like the other predicates here, this propagates nulls."""
    return expr("is_deleted = 0")


def is_successful() -> Column:
    return expr(f"status_code = {STATUS_OK}")


def valid_tests(tests: DataFrame, period: Period | None = None) -> DataFrame:
    """Return successful, non-deleted tests in ``period``, or with any non-null date if it is omitted."""
    return tests.filter(is_successful() & is_live() & _is_in_period(period))


def valid_tests_by_day(tests: DataFrame, period: Period | None = None) -> DataFrame:
    """Return `valid_tests` with an added ``camp_day`` column."""
    return valid_tests(tests, period).select("*", camp_day())


def valid_rx(rx: DataFrame, period: Period | None = None) -> DataFrame:
    """Return non-deleted prescription forms in ``period``, or with any non-null date if it is omitted."""
    return rx.filter(is_live() & _is_in_period(period))


def counted_tests(tests: DataFrame, tenants: DataFrame, period: Period) -> DataFrame:
    """Return the tests in scope for a report, flagged by whether their tenant tracks a product."""
    has_product = isnotnull("product_key").alias("has_product")
    return scope_to_tenants(valid_tests(tests, period), tenants, has_product)


def day_of_month_bitmask(condition: str = "true") -> Column:
    """Aggregate the days of the month of matching rows into a 64-bit mask, or null if no rows match."""
    return expr(f"bit_or(IF({condition}, shiftleft(1L, day(camp_ts)), NULL))")


def summarize_visits(
    report_tests: DataFrame, within_one_month: bool = False, *extra_aggs: Column
) -> DataFrame:
    """Count distinct tests and distinct days per employee, doctor and booking.

    Two distinct counts make Spark shuffle every row twice. If no visit spans multiple months, days
    can be counted with a bitmask, leaving only one distinct count.
    """
    if within_one_month:
        day_count = bit_count(day_of_month_bitmask()).cast("long")
    else:
        day_count = count_distinct(to_date("camp_ts"))
    return report_tests.groupBy(*VISIT, "has_product").agg(
        count_distinct("test_id").alias("total_tests"),
        day_count.alias("total_camps"),
        *extra_aggs,
    )


def distinct_camps(tests: DataFrame, period: Period | None = None) -> DataFrame:
    """Return one row per employee, doctor, booking and day with a valid test."""
    return valid_tests_by_day(tests, period).select(*CAMP).distinct()


def product_entries(
    rx: DataFrame, tenants: DataFrame, period: Period | None = None, *extra_cols: Column
) -> DataFrame:
    """Extract the tracked product's Rx and strip counts from each valid form, for tenants that track one."""
    forms = scope_to_tenants(
        valid_rx(rx, period), tenants.filter("product_key IS NOT NULL"), "product_key"
    )
    entry = get_product_entry("prescriptions", "product_key").alias("entry")
    return forms.select(*BOOKING, "camp_ts", entry, *extra_cols).withColumns(
        parse_entry_counts("entry")
    )


def summarize_rx(entries: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Sum Rx and strip counts per booking. A total is null if none of its values could be parsed."""
    return entries.groupBy(*BOOKING, *extra_keys).agg(
        F.sum("rx_count").alias("total_rx"), F.sum("strips").alias("total_strips")
    )


def _is_in_period(period: Period | None) -> Column:
    return period.contains("camp_ts") if period else isnotnull("camp_ts")
