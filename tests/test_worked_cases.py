"""Audits and analyses on cases worked out by hand, each aimed at the edge of a rule.

The names are made up, and some documents are broken on purpose.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from fieldtally.analytics.activity_audits import VALIDATED_FORM_SCHEMA
from fieldtally.plans.catalog import NAMED_QUERIES
from fieldtally.sinks.tables import StoredTable
from tests.support import (
    make_roster_document,
    form,
    make_employee,
    make_stored_object,
    tenant,
    make_upload,
    values,
    write_inputs,
)


class Case(NamedTuple):
    """``expected`` holds the ``columns`` of all rows that meet ``where``, sorted with nulls first."""

    tables: dict
    columns: str
    expected: list[tuple]
    where: str = "true"


def make_camp_uploads(emp_id: str, *days: int, month: int = 6, **others) -> list[dict]:
    return [
        make_upload(
            f"{day}", emp_id=emp_id, camp_ts=datetime(2025, month, day, 10), **others
        )
        for day in days
    ]


def rep(emp_id: str, abm: str = "A", rbm: str = "R", **others) -> dict:
    return make_employee(emp_id, f"Rep {emp_id}", "MR", abm, rbm, "S", **others)


AREA = make_employee("a", "A", "ABM", "A", "R", "S")
REGION = make_employee("r", "R", "RBM", "", "R", "S")
TOP = make_employee("s", "S", "SM", "", "", "S")
MANAGERS = [AREA, REGION, TOP]
MARCH, APRIL, MAY, JUNE = (date(2025, month, 1) for month in (3, 4, 5, 6))
FORMS = [
    *(form(None, prescriptions=text) for text in (None, "", "[1]", '{"Brand": "1|2"}')),
    *map(form, [None, "12", "1|x", "1|x", " 1 | -2", "1|2"]),
    form("junk", is_deleted=1),
]

CASES = {
    "test_rejection_funnel": Case(
        {
            "tenant_config": [tenant("t"), tenant("new")],
            "registry": [tenant("t"), tenant("t"), tenant("unlisted")],
            "user_tests": [
                *(
                    make_upload("1", tenant_id=name, camp_ts=None)
                    for name in ("t", "new", "unlisted")
                ),
                make_upload(
                    "2", camp_ts=datetime(2025, 5, 31, 23, 59), status_code=500
                ),
                make_upload(
                    "3", camp_ts=datetime(2025, 6, 24, 0, 0, 0, 1), status_code=500
                ),
                make_upload("4", status_code=None, is_deleted=1),
                make_upload("5", is_deleted=None),
                *(
                    make_upload(test_id, camp_ts=datetime(2025, 6, 24))
                    for test_id in ("6", "6", None)
                ),
            ],
        },
        "outcome row_count tests",
        [
            *[
                ("bad_status", 1, 1),
                ("counted", 3, 1),
                ("deleted", 1, 1),
                ("last_day_cutoff", 1, 1),
            ],
            *[
                ("no_date", 1, 1),
                ("out_of_period", 1, 1),
                ("unconfigured", 1, 1),
                ("unregistered", 1, 1),
            ],
        ],
    ),
    "rx_entry_quality": Case(
        {"rx": FORMS},
        "verdict row_count share",
        [
            *[
                ("bad_number", 2, 0.2),
                ("key_absent", 1, 0.1),
                ("malformed", 1, 0.1),
                ("no_document", 2, 0.2),
            ],
            *[("no_separator", 1, 0.1), ("not_text", 1, 0.1), ("ok", 2, 0.2)],
        ],
    ),
    "rx_credit_audit": Case(
        {
            "user_tests": [
                *(make_upload("1", o_id="shared", doctor_id=n) for n in "123"),
                make_upload("2"),
                make_upload("3", o_id=None),
            ],
            "rx": [
                form("5|1", o_id="shared"),
                form("7|1"),
                form("4|2", o_id=None),
                form("junk", o_id="lost"),
            ],
        },
        "o_id finding claims total_rx excess_rx",
        [
            (None, "lost", 0, 4, -4),
            ("lost", "lost", 0, 0, 0),
            ("shared", "shared", 3, 5, 10),
        ],
    ),
    "camp_count_audit": Case(
        {
            "user_tests": [
                *make_camp_uploads("plain", 2, 3),
                *make_camp_uploads("merged", 2, o_id="x"),
                *make_camp_uploads("merged", 3, o_id="y"),
                *make_camp_uploads("busy", 2, doctor_id="x"),
                *make_camp_uploads("busy", 2, doctor_id="y"),
            ]
        },
        "emp_id reported_camps booked_camps field_days",
        [("busy", 2, 2, 1), ("merged", 1, 2, 2)],
    ),
    "off_roster_activity": Case(
        {
            "roster": [
                rep("7a"),
                rep("007A"),
                make_employee("9", "Training", "MR"),
                rep("09"),
            ],
            "user_tests": [
                make_upload("1", emp_id=emp_id)
                for emp_id in (" 07a", "7a", "9", "70", None)
            ],
        },
        "emp_id reason suggested_emp_id",
        [
            (" 07a", "unknown_id", "007A"),
            ("70", "unknown_id", None),
            ("9", "training", None),
        ],
    ),
    "off_role_activity": Case(
        {
            "tenant_config": [tenant("t"), tenant("w", policy="area_worker")],
            "roster": [
                make_employee(str(n), "N", title, tenant_id=name)
                for name in "tw"
                for n, title in enumerate(["Mr", "MR ", None, "abm", "RBM"])
            ],
            "user_tests": [
                make_upload(None, tenant_id=name, emp_id=emp_id)
                for name in "tw"
                for emp_id in "0123"
            ],
        },
        "tenant_id mr_designation overall_total_tests overall_total_camps",
        [
            *(("t", title, 0, 1) for title in (None, "MR ", "abm")),
            *(("w", title, 0, 1) for title in (None, "MR ", "Mr")),
        ],
    ),
    "conflicting_test_ids": Case(
        {
            "user_tests": [
                *[
                    make_upload("resent"),
                    make_upload(
                        "resent", camp_ts=datetime(2025, 6, 2, 23), doctor_name="Dr"
                    ),
                ],
                *[
                    make_upload("moved"),
                    make_upload("moved", emp_id=None),
                    make_upload("moved", day=30),
                ],
                *[
                    make_upload("withdrawn"),
                    make_upload("withdrawn", day=3, is_deleted=1),
                    make_upload(None),
                    make_upload(None, day=3),
                ],
            ]
        },
        "test_id filings employees first_day last_day",
        [("moved", 3, 1, date(2025, 6, 2), date(2025, 6, 30))],
    ),
    # Of nine camps the quartiles are the third and the seventh, so the fence is 5 + 3 * 3.
    "camp_size_outliers": Case(
        {
            "user_tests": [
                make_upload(str(n), day)
                for day, size in enumerate([1, 1, 2, 3, 3, 4, 5, 14, 15], 1)
                for n in range(size)
            ]
        },
        "tests lower_quartile upper_quartile",
        [(15, 2, 5)],
    ),
    "namesake_managers": Case(
        {
            "roster": [
                *(
                    make_employee(emp_id, "A", "ABM", "A", rbm, "S")
                    for emp_id, rbm in [("9", "R"), ("10", "R"), ("8", None)]
                ),
                *(
                    make_employee(emp_id, name, "RBM")
                    for emp_id, name in zip("1234", ["A", "a", "", ""])
                ),
                *(make_employee(emp_id, "S", "SM", sm=emp_id) for emp_id in "xy"),
            ]
        },
        "designation holders branches emp_ids",
        [("abm", 3, 2, ["10", "8", "9"]), ("sm", 2, 1, ["x", "y"])],
    ),
    "named_managers": Case(
        {
            "roster": [
                rep("1"),
                rep("2", abm=None),
                AREA,
                make_employee("x", "Unnamed", "RBM"),
            ]
        },
        "designation name named_by holders",
        [("abm", "A", 2, 1), ("rbm", "R", 3, 0), ("sm", "S", 3, 0)],
    ),
    "missing_managers": Case(
        {
            "roster": [
                rep("1", abm=" ", rbm="r"),
                rep("2", rbm="r"),
                AREA,
                REGION,
                make_employee("s", "S", "SM", "", "S", "S"),
            ]
        },
        "designation name named_by gets_placeholder",
        [("abm", " ", 1, False), ("rbm", "S", 1, True), ("rbm", "r", 2, False)],
    ),
    "orphan_reps": Case(
        {
            "roster": [
                *MANAGERS,
                rep("0"),
                rep("1", rbm="Q"),
                rep("2", "Vacant (R)"),
                rep("3", None),
                rep("4", "Vacant"),
            ]
        },
        "emp_id abm_name reason",
        [
            ("1", "Vacant (Q)", "relabelled"),
            ("2", "Vacant (R)", "declared_vacant"),
            ("3", "", "no_name"),
            ("4", "Vacant", "no_manager"),
        ],
    ),
    "manager_presence": Case(
        {
            "roster": [
                rep("1"),
                REGION,
                *(
                    make_employee(emp_id, name, "ABM", "A", "R", "S")
                    for emp_id, name in [("x", "a"), ("y", None)]
                ),
            ]
        },
        "block_level abm_name members reps managers has_named_manager",
        [
            ("abm", "", 1, 0, 0, False),
            ("abm", "A", 3, 1, 2, False),
            ("rbm", None, 4, 1, 1, True),
            ("sm", None, 4, 1, 0, False),
        ],
    ),
    # The area manager heads block A but is called B, so takes the totals of the orphan who names B.
    "waterfall_reconciliation": Case(
        {
            "roster": [rep("1"), rep("2", "B"), {**AREA, "mr_name": "B"}, REGION, TOP],
            "user_tests": make_camp_uploads("1", 2, 3),
        },
        "name total_camps shown_camps expected_camps shown_expected",
        [("B", 0, 2, 4, 4)],
    ),
    # One camp of eight is 12.5 percent, which rounds to the even 12.
    "policy_comparison": Case(
        {
            "roster": [*MANAGERS, rep("1"), rep("2")],
            "user_tests": [
                *make_camp_uploads("1", 2),
                *make_camp_uploads("a", 2, 3, 4),
            ],
        },
        "policy waterfall_rows total_camps expected_camps execution_percent",
        [
            ("area_worker", 3, 3, 4, 75),
            ("per_area", 5, 1, 2, 50),
            ("per_rep", 5, 1, 8, 12),
            ("per_rep_reconciled", 5, 1, 4, 25),
        ],
    ),
    # Two camps are exactly the pace of four a month on the 15th.
    "daily_execution_progress": Case(
        {
            "roster": [*MANAGERS, rep("1")],
            "user_tests": [
                *make_camp_uploads("1", 1, 15, 15, 30),
                *make_camp_uploads("a", 16),
                *make_camp_uploads("1", 31, month=5),
            ],
        },
        "camps camps_to_date on_pace",
        [(0, 2, False), (1, 2, True), (1, 3, False)],
        "day(camp_day) IN (15, 16, 30)",
    ),
    "monthly_quota_streaks": Case(
        {
            "roster": [rep("1"), AREA],
            "user_tests": [
                *make_camp_uploads("1", 1, 2, 3, 4, month=2),
                *make_camp_uploads("1", 1, 2, 3, 30, month=4),
                *make_camp_uploads("1", 1, 1, 2, 30),
            ],
        },
        "report_month camps camps_change miss_streak",
        [(MARCH, 0, None, 1), (APRIL, 4, 4, 0), (MAY, 0, -4, 1), (JUNE, 3, 3, 2)],
    ),
    "rep_leaderboard": Case(
        {
            "roster": [*map(rep, "123456"), rep("idle", rbm="Q")],
            "user_tests": [
                *(
                    make_upload("x", day, emp_id=emp_id)
                    for emp_id in "12"
                    for day in (2, 3)
                ),
                *(
                    make_upload(test_id, emp_id=emp_id)
                    for emp_id in "34"
                    for test_id in "xyz"
                ),
                make_upload("x", emp_id="5"),
            ],
        },
        "emp_id place",
        [("1", 1), ("2", 1), ("3", 3), ("4", 3)],
    ),
    "idle_reps": Case(
        {
            "roster": [*map(rep, "123"), AREA],
            "user_tests": [
                *make_camp_uploads("1", 1),
                *make_camp_uploads("2", 24),
                *make_camp_uploads("2", 1, 31, month=5),
                *make_camp_uploads("3", 9, month=5, is_deleted=1),
            ],
        },
        "emp_id last_camp_day days_idle",
        [("2", date(2025, 5, 31), 24), ("3", None, None)],
    ),
    "geography_rollup": Case(
        {
            "roster": [
                rep("1", state=None, city="X"),
                rep("2", state="", city="x"),
                AREA,
            ],
            "user_tests": make_camp_uploads("1", 2, 3, 4),
        },
        "geo_level state city reps active_reps execution_percent",
        [
            ("city", "", "X", 1, 1, 75),
            ("city", "", "x", 1, 0, 0),
            ("state", "", None, 2, 1, 38),
            ("tenant", None, None, 2, 1, 38),
        ],
        "geo_level != 'hq'",
    ),
    "region_coverage": Case(
        {
            "roster": [
                rep("1", region_list='["X", " X", "", 7, "x"]'),
                rep("2", region_list="X, x"),
                rep("3", region_list="X "),
            ],
            "user_tests": make_camp_uploads("1", 2, 3, 4),
        },
        "town employees active_employees shared_camps",
        [("X", 2, 1, 1.5), ("X, x", 1, 0, 0.0), ("x", 1, 1, 1.5)],
    ),
    "product_rx_totals": Case(
        {
            "rx": [
                form(
                    None,
                    prescriptions='{"a":"3|x","a":"9|9","A":"-1|2","b":1,"b":"9|9","c":"|","d":"7"}',
                )
            ]
            * 2
        },
        "product entries total_rx total_strips",
        [("A", 2, -2, 4), ("a", 2, 6, 0), ("c", 2, 0, 0)],
    ),
    "top_prescribing_doctors": Case(
        {
            "user_tests": [
                make_upload(None if n == 9 else "1", doctor_id=str(n), o_id=str(n))
                for n in range(12)
            ],
            "rx": [
                form(f"{int(n > 0) * 4}|{int(n == 9)}", o_id=str(n)) for n in range(12)
            ],
        },
        "place doctor_id rx_per_test",
        [
            (1, "9", None),
            *(
                (place, doctor_id, 4.0)
                for place, doctor_id in enumerate("1 10 11 2 3 4 5 6 7".split(), 2)
            ),
        ],
    ),
    "rx_camp_attribution": Case(
        {
            "user_tests": [
                *make_camp_uploads("early", 3),
                *make_camp_uploads(None, 5),
                *make_camp_uploads("9", 5),
                *make_camp_uploads("10", 5),
            ],
            "rx": [
                form(f"{day}|0", camp_ts=datetime(2025, 6, day)) for day in (2, 4, 5, 7)
            ],
        },
        "matched emp_id rx_rows follow_up_rows total_rx",
        [(False, None, 1, 0, 2), (True, "10", 2, 1, 12), (True, "early", 1, 1, 4)],
    ),
    "doctor_retention_cohorts": Case(
        {
            "user_tests": [
                *(
                    make_upload("1", doctor_id=doctor_id, camp_ts=datetime(2025, 3, 31))
                    for doctor_id in ("d", "D", None)
                ),
                *make_camp_uploads("e", 1, 2, month=5),
            ]
        },
        "cohort_month months_since active_doctors cohort_size retention",
        [(MARCH, 0, 2, 2, 1.0), (MARCH, 2, 1, 2, 0.5)],
    ),
    "roster_attribute_profile": Case(
        {
            "roster_files": [
                make_stored_object(
                    "t.json",
                    '{"1":{"a":1,"a":"1","b":{"a":1}},"2":{"a":null},"3":{"mr_name":"Training"}}',
                )
            ]
        },
        "attribute json_type employees share",
        [("a", "null", 1, 0.5), ("a", "string", 1, 0.5), ("b", "object", 1, 0.5)],
    ),
    "roster_change_log": Case(
        {
            "roster": [
                rep("same", abm=None),
                rep("moves", hq="X"),
                rep("leaves"),
                make_employee("demo", "Training", "MR"),
            ],
            "roster_files": [
                make_roster_document(
                    "t.json",
                    [rep("same", abm=""), rep("moves", hq="x", city=""), rep("demo")],
                )
            ],
        },
        "emp_id change_kind old_value new_value",
        [
            ("demo", "joined", None, None),
            ("leaves", "left", None, None),
            ("moves", "city", None, ""),
            ("moves", "hq", "X", "x"),
        ],
    ),
    "roster_document_validation": Case(
        {
            "tenant_config": [
                tenant("t", roster_path="t/"),
                tenant("bare"),
                tenant("list"),
                tenant("none", roster_path=None),
            ],
            "roster_files": [
                make_stored_object(
                    "t/1.json",
                    '{"1": {"mr_name": "Training"}, "01": {"mr_name": "Training"}}',
                ),
                make_roster_document("t/2.json", [rep("1", state="", city="", hq="")]),
                make_stored_object("t/3.JSON", None),
                make_stored_object("bare.json", "{}"),
                make_stored_object("list.json", '{"1": []}'),
            ],
        },
        "tenant_id status documents entries repeated_ids training_entries incomplete_entries",
        [
            ("bare", "ok", 1, 0, 0, 0, 0),
            ("list", "unreadable", 1, None, None, None, None),
            ("none", "missing", 0, None, None, None, None),
            ("t", "ok", 2, 2, 1, 1, 1),
        ],
    ),
    "waterfall_row_styles": Case(
        {
            "tenant_config": [tenant("t"), tenant("w", policy="area_worker")],
            "roster": [
                rep("1"),
                TOP,
                *({**manager, "tenant_id": "w"} for manager in MANAGERS),
            ],
        },
        "tenant_id row_order name fill bold",
        [
            *[
                ("t", 1, "Rep 1", "FFFFFF", False),
                ("t", 2, "Vacant (R)", "FFF7CE", True),
                ("t", 3, "S", "E4DFEC", True),
            ],
            *[
                ("w", 1, "A", "FFF7CE", False),
                ("w", 2, "R", "F8CBAD", True),
                ("w", 3, "S", "E4DFEC", True),
            ],
        ],
    ),
    "report_column_widths": Case(
        {"roster": [rep("1", city="😀" * 9 + " ")]},
        "column_name longest width",
        [("city", 10, 12), ("hq", 2, 10), ("name", 10, 12), ("total_camps", 11, 13)],
        "column_name IN ('city', 'hq', 'name', 'total_camps', 'sm_name')",
    ),
    "section_column_widths": Case(
        {
            "roster": [
                rep("1", city="x" * 20),
                rep("2", rbm="Q"),
                {**TOP, "rbm_name": "Q", "city": "x" * 30},
            ]
        },
        "section_label column_name width",
        [("Q", "city", 10), ("R", "city", 22)],
        "column_name IN ('city', 'sm_name')",
    ),
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """The selected cases, running side by side."""

    def run(name: str, folder: str) -> list[tuple]:
        case = CASES[name]
        return values(
            NAMED_QUERIES[name](spark, folder).filter(case.where), *case.columns.split()
        )

    items = (
        item
        for item in request.session.items
        if item.originalname == test_worked_case.__name__
    )
    names = [item.callspec.params["name"] for item in items]
    folders = [
        write_inputs(tmp_path_factory.mktemp(name), **CASES[name].tables)
        for name in names
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run, name, folder) for name, folder in zip(names, folders)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_worked_case(runs, name):
    assert runs[name].result() == CASES[name].expected


def test_faulty_forms_are_quarantined_with_their_repeats(spark, tmp_path):
    NAMED_QUERIES["rx_entry_quality"](
        spark, write_inputs(tmp_path, rx=FORMS), output=str(tmp_path / "out")
    )
    assert values(
        StoredTable(spark, str(tmp_path / "out"), VALIDATED_FORM_SCHEMA).read(),
        "verdict",
        "prescriptions",
    ) == [
        *[("bad_number", '{"brand": "1|x"}')] * 2,
        ("malformed", "[1]"),
        ("no_separator", '{"brand": "12"}'),
        ("not_text", '{"brand": null}'),
    ]
