"""Tests for the intermediate data shared by a report's tables."""

from __future__ import annotations

from datetime import date

from fieldtally import Inputs, Period
from fieldtally.jobs.report_run import prepare_run
from tests.support import make_employee, make_upload, values, write_inputs

JUNE = Period.month_to_date(date(2025, 6, 24))


def test_prunes_region_list_and_keeps_malformed_and_duplicate_employee_rows(
    spark, tmp_path
):
    # The malformed JSON is synthetic test data.
    extras = {
        "a": '{"x": 1, "x": [2], "y": null}',
        "b": None,
        "c": '{"z":',
        "d": "{}",
        "e": '{"y":"é"}',
    }
    roster = [
        make_employee(emp_id, "M", "MR", extra=extra, region_list="Pune")
        for emp_id, extra in extras.items()
    ]
    inputs = Inputs.from_folder(
        spark, write_inputs(tmp_path, roster=[*roster, roster[-1]])
    )
    report = prepare_run(inputs, JUNE, stored_roster=True).report()
    employee_doctor_df = report.tables["employee_doctor"]()
    assert values(employee_doctor_df.select("titles").distinct()) == [(["x", "y"],)]
    assert values(employee_doctor_df, "emp_id", "extra") == [
        ("a", ["[2]", None]),
        *((emp_id, [None, None]) for emp_id in "bcd"),
        *[("e", [None, "é"])] * 2,
    ]
    assert (
        "region_list"
        not in employee_doctor_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_employee_and_off_role_counts_use_a_single_scan(spark, tmp_path):
    designations = {"rep": "MR", "boss": "RBM", "untitled": None, "idle": "ABM"}
    roster = [
        make_employee(emp_id, "M", designation)
        for emp_id, designation in designations.items()
    ]
    user_tests = [
        make_upload("1", emp_id=emp_id)
        for emp_id in ("rep", "boss", "boss", "untitled", None)
    ]
    inputs = Inputs.from_folder(
        spark, write_inputs(tmp_path, roster=roster, user_tests=user_tests)
    )
    report = prepare_run(inputs, JUNE, stored_roster=True).report()
    counts_df = report.counts()
    assert values(counts_df, "employees", "off_role_rows") == [(4, 2)]
    assert values(report.tables["off_role"](), "emp_id") == [("boss",), ("untitled",)]
    plan_lines = counts_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert (
        sum("LogicalRDD" in line and "mr_designation" in line for line in plan_lines)
        == 1
    )
