"""Approximate distinct counts and percentiles from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from fieldtally.functions.dates import hours_between, report_month
from fieldtally.operators.activity import valid_tests_by_day
from fieldtally.period import Period

# Maps each metric name to the column whose distinct values it counts.
_REACH_COLUMNS = {"tests": "test_id", "doctors": "doctor_id", "employees": "emp_id"}
REACH_SKETCH_SCHEMA = {
    "tenant_id": "string",
    "camp_day": "date",
    **dict.fromkeys(_REACH_COLUMNS, "binary"),
}

# 2**14 registers give a standard error of 0.8% and use at most about 8 KiB.
_HLL_LG_CONFIG_K = 14

_DELAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The rank error is at most the tenant's row count divided by this value.
_PERCENTILE_ACCURACY = 2000


def build_daily_reach_sketches(
    tests: DataFrame, period: Period | None = None
) -> DataFrame:
    """Build HyperLogLog sketches of valid tests, doctors and employees per tenant and day."""

    def build_sketch(column: str) -> Column:
        # Hash first because HLL sketches ignore the empty string, which is a valid id here.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    return (
        valid_tests_by_day(tests, period)
        .groupBy("tenant_id", "camp_day")
        .agg(
            *(
                build_sketch(column).alias(name)
                for name, column in _REACH_COLUMNS.items()
            )
        )
    )


def estimate_reach(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate each tenant's distinct tests, doctors and employees by merging the period's daily sketches."""
    return (
        sketches.filter(period.touches())
        .groupBy("tenant_id")
        .agg(*_reach_estimate_columns())
    )


def estimate_monthly_reach(sketches: DataFrame) -> DataFrame:
    """Compute the `estimate_reach` metrics per calendar month, plus an all-time row with a null month."""
    keys = ["tenant_id", "report_month"]
    by_month = sketches.select("*", report_month("camp_day"))
    return by_month.groupingSets([keys, keys[:1]], *keys).agg(
        *_reach_estimate_columns()
    )


def compute_upload_delay_percentiles(tests: DataFrame) -> DataFrame:
    """Estimate each tenant's p50, p90 and p99 delay from test to upload, in hours."""
    delay = hours_between("camp_ts", "synced_ts")
    quantiles = percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        tests.filter("camp_ts IS NOT NULL AND synced_ts IS NOT NULL")
        .groupBy("tenant_id")
        .agg(
            count("*").alias("uploads"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
        )
    )


def _reach_estimate_columns() -> list[Column]:
    return [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _REACH_COLUMNS
    ]
