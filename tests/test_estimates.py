"""Tests that validate sketches against exact results and models against held-out months."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from fieldtally import Period
from fieldtally.analytics import sketches
from fieldtally.operators.activity import product_entries
from fieldtally.plans import insights
from fieldtally.plans.common import month_to_date
from fieldtally.sinks.tables import StoredTable
from tests.support import (
    records,
    run_sql,
    run_named_sql,
    make_upload,
    values,
    write_inputs,
)

DISTINCT_COUNT_COLUMNS = {
    "tests": "test_id",
    "doctors": "doctor_id",
    "employees": "emp_id",
}


def table(rows, *key_columns: str) -> pd.DataFrame:
    return pd.DataFrame(records(rows)).set_index(list(key_columns)).sort_index()


@pytest.fixture(params=["sample", "messy"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_estimate_is_within_five_percent(spark, folder):
    distinct_ids = defaultdict(lambda: defaultdict(set))
    for row in records(run_named_sql(folder, "valid_tests")):
        for month in (row["camp_day"].replace(day=1), None):
            for metric, column in DISTINCT_COUNT_COLUMNS.items():
                distinct_ids[row["tenant_id"], month][metric] |= {row[column]} - {None}
    estimates = records(insights.approx_monthly_reach(spark, folder))
    assert len(estimates) == len(distinct_ids)
    for row in estimates:
        for metric in DISTINCT_COUNT_COLUMNS:
            exact_count = len(
                distinct_ids[row["tenant_id"], row["report_month"]][metric]
            )
            assert row[metric] == pytest.approx(exact_count, rel=0.05)


def test_reach_estimate_supports_arbitrary_date_ranges(spark, tmp_path):
    tests = [
        make_upload(test_id, day, doctor_id=None)
        for test_id, day in zip(["", "a", "a", "b"], range(1, 5))
    ]
    folder = write_inputs(tmp_path, user_tests=tests)
    insights.approx_monthly_reach(spark, folder, output=f"{folder}/sketches")
    daily_df = StoredTable(
        spark, f"{folder}/sketches", sketches.REACH_SKETCH_SCHEMA
    ).read()
    assert values(
        sketches.estimate_reach(daily_df, Period.month_to_date(date(2025, 6, 3)))
    ) == [("t", 2, 0, 1)]


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, folder):
    delays = defaultdict(list)
    for row in records(
        run_sql(folder, "FROM user_tests WHERE synced_ts - camp_ts IS NOT NULL")
    ):
        delays[row["tenant_id"]].append(
            (row["synced_ts"] - row["camp_ts"]).total_seconds() / 3600
        )
    estimates = records(insights.approx_upload_delay_quantiles(spark, folder))
    assert len(estimates) == len(delays)
    for row in estimates:
        sorted_delays = sorted(delays[row["tenant_id"]])
        n = row["uploads"]
        assert n == len(sorted_delays)
        for column, quantile in [
            ("p50_hours", 0.5),
            ("p90_hours", 0.9),
            ("p99_hours", 0.99),
        ]:
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                sorted_delays[min_rank - 1]
                <= row[column]
                <= sorted_delays[max_rank - 1]
            )
