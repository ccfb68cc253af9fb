"""Tests that named queries return the same rows as their reference SQL."""

from __future__ import annotations
from importlib.resources import files

import pytest

from fieldtally.plans.catalog import NAMED_QUERIES
from tests.support import assert_same_rows, records, run_named_sql, write_inputs

EQUIVALENT_QUERIES = dict.fromkeys(
    ("doctor_metrics_bucketed", "doctor_metrics_incremental", "stream_doctor_metrics"),
    "doctor_metrics",
)
QUERIES_WITH_SQL = [
    name
    for name in NAMED_QUERIES
    if name in EQUIVALENT_QUERIES
    or files("fieldtally.plans.sql").joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize(
    "name",
    [
        "employee_doctor_report",
        "waterfall_per_rep",
        "waterfall_reconciled",
        "waterfall_per_area",
        "waterfall_area_worker",
        "roster_change_log",
        "roster_history_credit",
        "manager_vacancy_spells",
        "employee_turnover",
        "prorated_execution",
    ],
)
def test_query_matches_reference_sql_on_sample_data(spark, sample, name):
    assert_same_rows(NAMED_QUERIES[name](spark, sample), run_named_sql(sample, name))


@pytest.mark.parametrize(
    "name",
    [
        "doctor_metrics_bucketed",
        "roster_history_credit",
        "prorated_execution",
        "activity_extract",
        "latest_test_upsert",
        "employee_doctor_wide_export",
        "reporting_chain_closure",
        "doctor_identity_clusters",
        "stream_test_ingest",
        "stream_camp_sessions",
    ],
)
def test_write_and_iterative_jobs_handle_empty_inputs(spark, tmp_path, name):
    assert (
        NAMED_QUERIES[name](spark, write_inputs(tmp_path, tenant_config=[])).collect()
        == []
    )
