"""Tests for the SCD Type 2 roster history and point-in-time camp attribution."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from fieldtally import FieldData, Inputs, Period
from fieldtally.jobs.roster_history import RosterHistory
from fieldtally.operators.activity import distinct_camps
from tests.support import (
    make_arrow_table,
    make_roster_document,
    make_employee,
    make_stored_object,
    make_upload,
    values,
    write_inputs,
)


def june(day: int) -> date:
    return date(2025, 6, day)


def make_reps(**areas: str) -> list[dict]:
    return [make_employee(emp_id, "M", "MR", area) for emp_id, area in areas.items()]


def make_roster_upload(day: int, **areas: str) -> dict:
    return {
        **make_roster_document("t.json", make_reps(**areas)),
        "updated_ts": datetime(2025, 6, day, 18),
    }


@pytest.fixture
def update(spark, tmp_path, tmp_path_factory):
    """Return a function that applies roster files to a history seeded with three reps in area A."""
    history = RosterHistory(spark, str(tmp_path))

    def apply_roster_files(*roster_files: dict) -> RosterHistory:
        initial_roster = make_reps(stays="A", moves="A", leaves="A")
        input_dir = write_inputs(
            tmp_path_factory.mktemp("in"),
            roster=initial_roster,
            roster_files=roster_files,
        )
        history.update(
            FieldData(
                Inputs.from_folder(spark, input_dir), Period.month_to_date(june(24))
            )
        )
        return history

    return apply_roster_files


def versions(history: RosterHistory) -> list[tuple]:
    return values(
        history.versions.read(), "emp_id", "first_day", "last_day", "abm_name"
    )


def test_versions_are_opened_and_closed_only_on_change(update):
    roster_upload = make_roster_upload(10, stays="A", moves="B", joins="B")
    expected = [
        ("joins", june(10), None, "B"),
        ("leaves", None, june(9), "A"),
        ("moves", None, june(9), "A"),
        ("moves", june(10), None, "B"),
        ("stays", None, None, "A"),
    ]
    # The truncated document is synthetic test data.
    for roster_files in (
        [roster_upload],
        [roster_upload],
        [],
        [make_stored_object("t.json", '{"stays": {', day=12)],
    ):
        assert versions(update(*roster_files)) == expected


def test_out_of_order_upload_corrects_the_latest_change(update):
    update(make_roster_upload(10, stays="A", moves="B", joins="B"))
    assert versions(update(make_roster_upload(8, stays="A", moves="C"))) == [
        ("leaves", None, june(9), "A"),
        ("moves", None, june(9), "A"),
        ("moves", june(10), None, "C"),
        ("stays", None, None, "A"),
    ]


def test_camps_are_attributed_to_managers_as_of_camp_date(spark, update):
    history = update(make_roster_upload(10, stays="A", moves="B", joins="B"))
    emp_ids = ("stays", "moves", "leaves", "joins", None)
    user_tests = make_arrow_table(
        "user_tests",
        [
            make_upload("1", day, emp_id=emp_id)
            for emp_id in emp_ids
            for day in (9, 10, 10)
        ],
    )
    credited_df = history.credit(distinct_camps(spark.createDataFrame(user_tests)))
    assert values(
        credited_df, "abm_name", "sm_name", "camps", "employees", "moved_camps"
    ) == [
        (None, None, 4, 2, 1),
        ("A", "", 4, 3, 2),
        ("B", "", 2, 2, 0),
    ]
