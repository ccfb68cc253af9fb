"""Tests for month-end close, which reconciles each month against its last report."""

from __future__ import annotations

from datetime import date, datetime

from fieldtally import Inputs
from fieldtally.jobs.month_close import close_months
from tests.support import form, make_upload, values, write_inputs

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
LATE_ARRIVAL_TS = datetime(2025, 7, 1)


def test_restates_late_arriving_and_last_day_activity(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        user_tests=[
            make_upload(
                "1", emp_id="in time", camp_ts=datetime(2025, 6, 30), synced_ts=None
            ),
            make_upload(
                "2", emp_id="in time", synced_ts=datetime(2025, 6, 30, 23, 59, 59)
            ),
            make_upload("2", emp_id="in time", synced_ts=LATE_ARRIVAL_TS),
            make_upload("3", emp_id="last day", day=30),
            make_upload("4", emp_id=None, day=30),
            make_upload("5", emp_id="late form", o_id="f"),
            make_upload("6", emp_id="merged", o_id="a"),
            make_upload("7", emp_id="merged", o_id="a"),
            make_upload("8", emp_id="merged", o_id="b"),
            make_upload("9", emp_id="merged", o_id="b", synced_ts=LATE_ARRIVAL_TS),
        ],
        rx=[
            form("1|10", o_id="f"),
            *[form("2|20", o_id="f", synced_ts=LATE_ARRIVAL_TS)] * 2,
        ],
    )
    restatements = close_months(
        Inputs.from_folder(spark, input_dir), str(tmp_path / "out"), JUNE, JUNE
    )
    assert values(restatements.read().drop("tenant_id", "report_month")) == [
        ("last day", 0, 1, 0, 1, 0, 0, 0, 0),
        ("late form", 1, 1, 1, 1, 1, 5, 10, 50),
        ("merged", 2, 1, 3, 2, 0, 0, 0, 0),
    ]


def test_rerun_overwrites_only_the_requested_month(spark, tmp_path):
    user_tests = [
        make_upload("1", day=30),
        make_upload("2", camp_ts=datetime(2025, 5, 20)),
    ]
    input_dir = write_inputs(tmp_path / "both", user_tests=user_tests)
    output_dir = str(tmp_path / "out")
    restatements = close_months(
        Inputs.from_folder(spark, input_dir), output_dir, MAY, JUNE
    )
    assert values(restatements.read(), "report_month") == [(MAY,), (JUNE,)]
    close_months(
        Inputs.from_folder(spark, write_inputs(tmp_path / "none")),
        output_dir,
        JUNE,
        JUNE,
    )
    assert values(restatements.read(), "report_month") == [(MAY,)]
