"""Prescription totals by product and doctor, and attribution to camps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    isnotnull,
    last,
    row_number,
    struct,
    try_divide,
    when,
)

from fieldtally.functions.dates import camp_day, report_month
from fieldtally.functions.json_text import (
    deduplicate_members_keep_first,
    parse_json_members,
)
from fieldtally.functions.measures import sum_or_zero, sums
from fieldtally.functions.prescriptions import SEPARATOR, parse_entry_counts
from fieldtally.operators.activity import valid_rx, valid_tests_by_day
from fieldtally.operators.joins import union_by_name
from fieldtally.schemas import BOOKING, CAMP, DOCTOR


def compute_product_totals(rx: DataFrame) -> DataFrame:
    """Compute monthly entry, Rx and strip totals for every product on the forms."""
    members = valid_rx(rx).select(
        "tenant_id",
        report_month(),
        inline(deduplicate_members_keep_first(parse_json_members("prescriptions"))),
    )
    return (
        members.filter(f"kind = 'string' AND contains(value, '{SEPARATOR}')")
        .withColumns(parse_entry_counts("value"))
        .groupBy("tenant_id", col("name").alias("product"), "report_month")
        .agg(
            count("*").alias("entries"),
            sum_or_zero("rx_count").alias("total_rx"),
            sum_or_zero("strips").alias("total_strips"),
        )
    )


def get_top_prescribers(metrics: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each tenant's top doctors by Rx, aggregated across employees and doctor name variants."""
    doctors = (
        metrics.filter("doctor_id IS NOT NULL")
        .groupBy(*DOCTOR)
        .agg(
            *sums("total_rx", "total_strips", "total_tests"),
            count_distinct("emp_id").alias("employees"),
        )
        .filter("total_rx > 0")
    )
    rank_window = Window.partitionBy("tenant_id").orderBy(
        desc("total_rx"), desc("total_strips"), "doctor_id"
    )
    return doctors.select(
        "tenant_id",
        row_number().over(rank_window).alias("place"),
        "doctor_id",
        "total_rx",
        "total_strips",
        "total_tests",
        "employees",
        try_divide("total_rx", "total_tests").alias("rx_per_test"),
    ).filter(col("place") <= top_n)


def attribute_to_camps(entries: DataFrame, tests: DataFrame) -> DataFrame:
    """Sum Rx per employee and doctor, attributing each form to its booking's latest camp on or before its date.

    This is an as-of join. Both sides are pre-aggregated to one row per booking and day, so window
    partition size is bounded by the date range, even for a heavily reused booking id.
    """
    host_sort_key = expr("struct(emp_id IS NULL, emp_id, doctor_id IS NULL, doctor_id)")
    daily_camps = (
        valid_tests_by_day(tests.filter("o_id IS NOT NULL"))
        .select(*CAMP)
        .groupBy(*BOOKING, "camp_day")
        .agg(F.min(host_sort_key).alias("host"))
    )
    daily_rx = entries.groupBy(*BOOKING, camp_day()).agg(
        count("*").alias("rx_rows"), *sums("rx_count", "strips")
    )
    as_of_window = Window.partitionBy(*BOOKING).orderBy("camp_day")
    camp = when(isnotnull("host"), struct("camp_day", "host.emp_id", "host.doctor_id"))
    attributed_rx = (
        union_by_name(daily_camps, daily_rx)
        .withColumn("camp", last(camp, ignorenulls=True).over(as_of_window))
        .filter("rx_rows IS NOT NULL")
    )
    return attributed_rx.groupBy(
        "tenant_id", isnotnull("camp").alias("matched"), "camp.emp_id", "camp.doctor_id"
    ).agg(
        F.sum("rx_rows").alias("rx_rows"),
        sum_or_zero("rx_rows", "camp_day > camp.camp_day").alias("follow_up_rows"),
        sum_or_zero("rx_count").alias("total_rx"),
        sum_or_zero("strips").alias("total_strips"),
    )
