"""Tests for jobs that maintain stored tables: idempotency, out-of-order loads and failure recovery."""

from __future__ import annotations

from datetime import date

import pytest

from fieldtally import FieldData, Period
from fieldtally.jobs.extract import ActivityExtract
from fieldtally.jobs.latest_tests import LatestTests
from fieldtally.jobs.live_metrics import LiveMetrics
from fieldtally.jobs.rosters import SyncedRoster
from fieldtally.plans.common import month_to_date
from fieldtally.sinks.tables import KeyedTable
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_roster_document,
    form,
    make_employee,
    run_named_sql,
    tenant,
    make_upload,
    values,
    write_inputs,
)


def test_reports_are_correct_after_refreshing_extract_twice(spark, messy, tmp_path):
    data = month_to_date(spark, messy)
    extract = ActivityExtract(spark, str(tmp_path))
    extract.refresh(data.inputs, Period.month_to_date(date(2025, 6, 10)))
    extract.refresh(data.inputs, data.period)
    extract_data = FieldData(extract.feed(data.inputs, data.period), data.period)
    assert_same_rows(
        extract_data.doctor_metrics, run_named_sql(messy, "doctor_metrics")
    )


def test_roster_merge_is_idempotent(spark, tmp_path):
    existing_employees = [
        make_employee(emp_id, "M", "MR", abm=None)
        for emp_id in ("stays", "moves", "leaves")
    ]
    incoming_employees = [
        make_employee("stays", "M", "MR"),
        make_employee("moves", "M", "ABM"),
        make_employee("joins", "M", "MR"),
    ]
    folder = write_inputs(
        tmp_path / "in",
        tenant_config=[tenant("t"), tenant("lost")],
        roster=[
            *existing_employees,
            make_employee("safe", "M", "MR", tenant_id="lost"),
        ],
        roster_files=[make_roster_document("t.json", incoming_employees)],
    )
    data = month_to_date(spark, folder)
    for _ in range(2):
        roster = SyncedRoster(spark, str(tmp_path / "roster"))
        roster.start_from(data.inputs.read("roster"))
        roster.merge(data.roster_documents)
        assert values(roster.table.read(), "emp_id", "last_action") == [
            ("joins", "inserted"),
            ("moves", "updated"),
            ("safe", "kept"),
            ("stays", "kept"),
        ]


def test_upsert_keeps_latest_record_regardless_of_load_order(spark, tmp_path):
    loads = {
        "late": [
            make_upload("1", day=9, is_deleted=1),
            make_upload("1", day=9),
            make_upload(None),
        ],
        "early": [make_upload("1", day=2), make_upload("2", synced_ts=None)],
    }
    latest_tests = LatestTests(spark, str(tmp_path))
    for load_id in ("late", "early", "late"):
        latest_tests.apply(
            load_id,
            spark.createDataFrame(make_arrow_table("user_tests", loads[load_id])),
        )
    assert values(latest_tests.table.read(), "test_id", "is_deleted") == [
        ("1", 1),
        ("2", 0),
    ]
    assert latest_tests.quarantine.read().count() == 1


def test_live_metrics_split_merged_rows_and_recover_from_failure(
    spark, tmp_path, monkeypatch
):
    def make_batch(name: str, **tables) -> FieldData:
        return month_to_date(spark, write_inputs(tmp_path / name, **tables))

    def apply_and_read(load_id: str, batch: FieldData) -> list[tuple]:
        metrics = LiveMetrics(spark, str(tmp_path / "metrics"))
        metrics.apply(load_id, batch)
        return values(metrics.read(), "total_tests", "total_rx")

    def raise_connection_error(*args, **kwargs) -> None:
        raise ConnectionError

    forms_batch = make_batch("forms", rx=[form("3|1", o_id="a"), form("4|1", o_id="b")])
    tests_batch = make_batch(
        "tests", user_tests=[make_upload("1", o_id="a"), make_upload("2", o_id="b")]
    )
    late_batch = make_batch(
        "late",
        user_tests=[make_upload("1", o_id="a"), make_upload("3", o_id="b")],
        rx=[form("4|1", o_id="b")],
    )
    assert apply_and_read("forms", forms_batch) == []
    assert apply_and_read("tests", tests_batch) == [(1, 7)]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "merge", raise_connection_error)
        apply_and_read("late", late_batch)
    assert apply_and_read("late", late_batch) == [(1, 3), (2, 8)]
    assert apply_and_read("forms", forms_batch) == [(1, 3), (2, 8)]

    remerge_batch = make_batch("again", user_tests=[make_upload("4", o_id="a")])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "merge", raise_connection_error)
        apply_and_read("again", remerge_batch)
    assert (
        apply_and_read("overtakes", forms_batch)
        == [(2, 18)]
        == apply_and_read("again", remerge_batch)
    )
