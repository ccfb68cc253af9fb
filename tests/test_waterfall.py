"""Waterfall tests using a small hierarchy with hand-computed results for all four policies."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from fieldtally import AREA_WORKER, PER_AREA, PER_REP, POLICIES
from fieldtally.functions.roles import ROLES
from fieldtally.operators.hierarchy import to_nodes
from fieldtally.operators.waterfall import Waterfall
from tests.support import make_df, values

# Fields: name, designation, area, region, zone and individual camp count.
STAFF = [
    ("S1", "SM", "", "", "S1", 0),
    ("R1", "RBM", "", "R1", "S1", 1),
    ("R2", "RBM", "", "R2", "S1", 0),
    ("A1", "ABM", "A1", "R1", "S1", 3),
    ("A2", "ABM", "A2", "R2", "S1", 0),
    ("A3", "ABM", "A3", "R9", "S2", 2),  # R9 and S2 are missing from the roster.
    ("M1", "MR", "A1", "R1", "S1", 1),
    ("M2", "MR", "A1", "R1", "S1", 0),
    ("M3", "MR", "A2", "R2", "S1", 4),
    ("M4", "MR", "A1", "R2", "S1", 2),  # A1 belongs to another region.
    ("M5", "MR", "A9", "R2", "S1", 1),  # A9 is missing from the roster.
    ("M6", "MR", "A8", "R1", "S2", 3),  # R1 belongs to another zone.
    ("M7", "MR", "A3", "R9", "S2", 5),
]

# Row format: "name role total/expected/percent".
EXPECTED_WATERFALLS = {
    "per_rep": """
        M1 mr 1/4/25, M2 mr 0/4/0, A1 abm 1/8/12, R1 rbm 1/8/12,
        M3 mr 4/4/100, A2 abm 4/4/100, M4 mr 2/4/50, M5 mr 1/4/25, Vacant (R2) abm 3/8/38,
        R2 rbm 7/12/58, S1 sm 8/20/40,
        M7 mr 5/4/125, A3 abm 5/4/125,
        M6 mr 3/4/75, Vacant (Vacant (S2)) abm 3/4/75, Vacant (S2) rbm 0/0/0
    """,
    "per_rep_reconciled": """
        M1 mr 1/2/50, M2 mr 0/2/0, A1 abm 1/4/25, R1 rbm 1/4/25,
        M3 mr 4/2/200, A2 abm 4/2/200, M4 mr 2/2/100, M5 mr 1/2/50, Vacant (R2) abm 2/2/100,
        R2 rbm 7/6/117, S1 sm 8/10/80,
        M7 mr 5/2/250, A3 abm 5/2/250,
        M6 mr 3/2/150, Vacant (Vacant (S2)) abm 3/2/150, Vacant (S2) rbm 3/2/150, S2 sm 8/4/200
    """,
    "per_area": """
        M1 mr 1/0/0, M2 mr 0/0/0, A1 abm 1/2/50, R1 rbm 1/2/50,
        M3 mr 4/0/0, A2 abm 4/2/200, M5 mr 1/0/0, M4 mr 2/0/0, Vacant (R2) abm 3/2/150,
        R2 rbm 4/4/100, S1 sm 5/6/83,
        M7 mr 5/0/0, A3 abm 5/2/250, R9 rbm 5/2/250,
        M6 mr 3/0/0, Vacant (Vacant (S2)) abm 3/2/150, Vacant (S2) rbm 0/2/0, S2 sm 5/4/125
    """,
    "area_worker": """
        A1 abm 3/4/75, R1 rbm 3/4/75, A2 abm 0/4/0, R2 rbm 0/4/0, S1 sm 3/8/38,
        A3 abm 2/4/50, R9 rbm 2/4/0, S2 sm 2/4/0
    """,
}
EXPECTED_SUMMARIES = {
    "per_rep": ["R1", "R2", "Vacant (S2)"],
    "per_rep_reconciled": ["R1", "R2"],
    "per_area": ["R1", "R2", "R9", "Vacant (S2)"],
    "area_worker": ["R1", "R2"],
}


def make_nodes(spark, staff):
    columns = (
        "mr_name",
        "mr_designation",
        "abm_name",
        "rbm_name",
        "sm_name",
        "total_camps",
    )
    staff_df = make_df(
        spark,
        emp_id=[f"{index:02d}" for index in range(len(staff))],
        **{
            name: list(column_values)
            for name, column_values in zip(columns, zip(*staff))
        },
    )
    blank_columns = (f"'' AS {name}" for name in ("state", "city", "hq", "policy"))
    return to_nodes(staff_df.selectExpr("*", "'t' AS tenant_id", *blank_columns))


def format_waterfall(waterfall_df) -> list[str]:
    rows = sorted(waterfall_df.collect(), key=lambda row: row.row_order)
    assert [row.row_order for row in rows] == list(range(1, len(rows) + 1))
    return [
        f"{row.name} {row.designation} {row.total_camps}/{row.expected_camps}/{row.execution_percent}"
        for row in rows
    ]


@pytest.mark.parametrize("policy", POLICIES)
def test_waterfall_and_summary(spark, policy):
    ordered_df, summary_df = Waterfall.under(
        POLICIES[policy], make_nodes(spark, STAFF)
    ).ordered_with_summary()
    assert format_waterfall(ordered_df) == [
        line.strip() for line in EXPECTED_WATERFALLS[policy].split(",")
    ]
    assert [
        line.split(" rbm ")[0] for line in format_waterfall(summary_df)
    ] == EXPECTED_SUMMARIES[policy]


@pytest.mark.parametrize("policy", POLICIES.values(), ids=POLICIES)
def test_manager_totals_roll_up_preceding_workers_in_valid_hierarchy(spark, policy):
    rng = random.Random(1)
    staff = []

    def add_subtree(level: int, ancestors: tuple[str, ...]) -> None:
        name = f"P{len(staff)}"
        path = (*[""] * 3, *([name] if level else []), *ancestors)[-3:]
        staff.append((name, ROLES[level], *path, rng.randint(0, 9)))
        for _ in range(rng.randint(1, 3) if level else 0):
            add_subtree(level - 1, (name, *ancestors))

    for _ in range(3):
        add_subtree(ROLES.index("sm"), ())
    rng.shuffle(staff)

    rows = sorted(Waterfall.under(policy, make_nodes(spark, staff)).ordered().collect())
    included_roles = ROLES[ROLES.index(policy.worker_role) :]
    assert sorted(row.name for row in rows) == sorted(
        emp[0] for emp in staff if emp[1] in included_roles
    )
    running_total = 0
    previous_total_by_role = dict.fromkeys(ROLES, 0)
    for row in rows:
        running_total += row.total_camps if row.designation == policy.worker_role else 0
        assert (
            row.total_camps == running_total - previous_total_by_role[row.designation]
        )
        previous_total_by_role[row.designation] = running_total


def test_inferred_region_double_counts_orphans(spark):
    nodes = make_nodes(spark, [("M", "MR", "A", "R", "S", 3)])
    assert format_waterfall(Waterfall.under(PER_AREA, nodes).ordered()) == [
        "M mr 3/0/0",
        "A abm 3/2/150",
        "Vacant (R) abm 3/2/150",
        "R rbm 6/4/150",
        "S sm 6/4/150",
    ]


def test_area_worker_policy_aggregates_by_name_without_vacancy_handling(spark):
    name = "Vacant (X)"
    staff = [
        ("A", "ABM", "A", name, "", 1),
        (name, "RBM", "", name, "", 0),
        ("B", "ABM", "B", name, "S", 2),
    ]
    assert format_waterfall(
        Waterfall.under(AREA_WORKER, make_nodes(spark, staff)).ordered()
    ) == [
        "A abm 1/4/25",
        "Vacant (X) rbm 3/8/38",
        "B abm 2/4/50",
        "Vacant (X) rbm 3/8/0",
        "S sm 2/4/0",
    ]


def test_duplicate_manager_uses_smallest_id_with_custom_quota(spark):
    staff = [
        ("A", "ABM", "A", "", "", 0),
        ("A", "ABM", "A", "", "", 0),
        ("M", None, "A", "", "", 3),
    ]
    waterfall_df = Waterfall.under(
        replace(PER_REP, quota=6), make_nodes(spark, staff)
    ).ordered()
    assert format_waterfall(waterfall_df) == ["M mr 3/6/50", "A abm 3/6/50"]
    assert values(waterfall_df, "emp_id") == [("00",), ("02",)]
