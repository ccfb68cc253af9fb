"""Check historical vacancy spells, month-end waterfalls, turnover and quotas against hand-computed values."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from fieldtally.plans.hierarchy import manager_vacancy_spells
from fieldtally.plans.insights import employee_turnover, prorated_execution
from tests.support import (
    make_roster_document,
    make_employee,
    tenant,
    make_upload,
    values,
    write_inputs,
)


def version(path: str, timestamp_parts: tuple, employees: list | None) -> dict:
    """Build a roster upload dated in 2025, with a truncated body if ``employees`` is None."""
    document = make_roster_document(path, employees or []) | {
        "updated_ts": datetime(2025, *timestamp_parts)
    }
    return document if employees is not None else document | {"body": '{"1": {'}


def test_vacancy_spells_use_latest_readable_upload_per_day(spark, tmp_path):
    rep_1 = make_employee("1", "M", "MR", "A")
    rep_2 = make_employee("2", "N", "mr ", "A")
    manager = make_employee("9", "A", "abm", "A")
    uploads = [
        version("t/a.json", (5, 1), [rep_1, manager]),
        version("t/a.json", (5, 3, 9), [rep_1]),
        version("t/a.json", (5, 5), None),
        version("t/a.json", (5, 6), [rep_1, rep_2]),
        version("t/a.json", (5, 8, 9), [rep_1, manager]),
        version("t/a.json", (5, 8, 23), [rep_1]),
        version("t/a.json", (5, 10), [rep_1]),
        # While b.json is in effect, its entries override those in a.json with the same employee ID.
        version("t/b.json", (6, 1), [{**manager, "mr_name": "Training"}]),
        version(
            "t/b.json",
            (6, 4),
            [{**manager, "mr_name": "Training"}, {**rep_1, "abm_name": " "}],
        ),
        version("t/b.json", (6, 25), []),
    ]
    input_dir = write_inputs(
        tmp_path,
        tenant_config=[tenant("t", roster_path="t/")],
        roster_uploads=uploads,
        roster_files=[version("t/a.json", (5, 10), [rep_1, manager])],
    )
    assert values(manager_vacancy_spells(spark, input_dir).drop("tenant_id")) == [
        ("abm", " ", date(2025, 6, 4), date(2025, 6, 24), 21, 1, "open"),
        ("abm", "A", date(2025, 5, 3), date(2025, 5, 9), 7, 2, "filled"),
        ("abm", "A", date(2025, 6, 1), date(2025, 6, 3), 3, 1, "no_reports"),
    ]


def test_turnover_reconciles_monthly_opening_and_closing_headcount(spark, tmp_path):
    rep_1, rep_2, rep_3 = (make_employee(emp_id, "M", "MR", "A") for emp_id in "123")
    promoted_rep = {**rep_1, "mr_designation": "ABM"}
    transferred_rep = {**rep_2, "abm_name": "B"}
    uploads = [
        version("t.json", (1, 5), [rep_1, rep_2]),
        version("t.json", (1, 9), [rep_1]),
        version("t.json", (4, 16), [rep_1, rep_2, rep_3]),
        version("t.json", (4, 20), None),
        version("t.json", (5, 1), [rep_1, rep_2]),
        version("t.json", (6, 16), [promoted_rep, transferred_rep]),
        version("t.json", (7, 1), []),
    ]
    rows = values(
        employee_turnover(spark, write_inputs(tmp_path, roster_uploads=uploads)).drop(
            "tenant_id"
        )
    )
    assert [(month.month, *rest) for month, *rest in rows] == [
        (3, "mr", 1, 0, 0, 0, 0, 0, 1, 0, 1.0, 0.0),
        (4, "mr", 1, 1, 1, 0, 0, 0, 3, 0, 2.0, 0.0),
        (5, "mr", 3, 0, 0, 0, 1, 0, 2, 0, 2.0, 50.0),
        (6, "abm", 0, 0, 0, 1, 0, 0, 1, 0, 0.5, 0.0),
        (6, "mr", 2, 0, 0, 0, 0, 1, 1, 1, 1.5, 0.0),
    ]


@pytest.mark.parametrize(
    "policy, of_a, of_b",
    [("per_rep", (6.0, 17), (2.0, 100)), ("per_area", (2.0, 50), (1.0, 200))],
)
def test_rep_transfer_splits_camps_and_quota_between_teams(
    spark, tmp_path, policy, of_a, of_b
):
    transferred_rep = make_employee("e", "M", "MR", "A", "R", "S")
    unchanged_rep = make_employee("f", "N", "MR", "A", "R", "S")
    manager = make_employee("b", "A", "ABM", "A", "R", "S")
    input_dir = write_inputs(
        tmp_path,
        tenant_config=[tenant("t", policy=policy)],
        roster_uploads=[
            version("t.json", (6, 1), [transferred_rep, unchanged_rep, manager])
        ],
        roster_files=[
            version(
                "t.json",
                (6, 16, 23),
                [{**transferred_rep, "abm_name": "B"}, unchanged_rep, manager],
            )
        ],
        user_tests=[
            *(make_upload("1", day) for day in (15, 15, 16, 30)),
            *(make_upload("2", emp_id=emp_id) for emp_id in ("b", "stranger", None)),
        ],
    )
    rows = values(
        prorated_execution(spark, input_dir).drop("tenant_id", "report_month")
    )
    expected_rollup = (of_a[0] + of_b[0], round(300 / (of_a[0] + of_b[0])))
    assert rows == [
        ("region", "S", "R", None, 60, 1, 3, *expected_rollup),
        ("team", "S", "R", "A", 45, 1, 1, *of_a),
        ("team", "S", "R", "B", 15, 0, 2, *of_b),
        ("tenant", None, None, None, 60, 3, 3, *expected_rollup),
        ("zone", "S", None, None, 60, 1, 3, *expected_rollup),
    ]
