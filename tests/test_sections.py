"""Tests for ordering and labelling regional sections."""

from __future__ import annotations

import random
from itertools import chain, count

import pytest

from fieldtally.functions.labels import RESERVED_LABELS
from fieldtally.operators.grouping import MAX_ROWS_PER_KEY_SETTING
from fieldtally.operators.sections import list_sections
from fieldtally.session import changed_settings
from tests.support import make_df


def get_labels(spark, names_by_tenant: dict[str, list[str]]) -> dict[str, list[str]]:
    rows = [
        (tenant, *row)
        for tenant, names in names_by_tenant.items()
        for row in enumerate(names)
    ]
    tenant_id, row_order, rbm_name = map(list, zip(*rows))
    waterfall_df = make_df(
        spark, tenant_id=tenant_id, row_order=row_order, rbm_name=rbm_name
    )
    labels = {tenant: [] for tenant in names_by_tenant}
    for section in sorted(
        list_sections(waterfall_df.selectExpr("*", "'mr' AS designation")).collect()
    ):
        labels[section.tenant_id].append(section.section_label)
    return labels


def test_duplicate_blank_and_reserved_names_get_unique_labels(spark):
    names = [
        "A/B",
        "A:B",
        "A-B_1",
        "[X]?",
        "",
        "RBM Summary",
        "\t",
        "? ?",
        "*",
        "?",
        "sheet1",
    ]
    labels = [
        "A-B",
        "A-B_1",
        "A-B_1_1",
        "(X)",
        " ",
        "RBM Summary_1",
        "  ",
        " _1",
        "",
        "_1",
        "sheet1",
    ]
    assert get_labels(spark, {"t": names}) == {"t": labels}


def test_top_manager_row_affects_section_order_but_creates_no_section(spark):
    waterfall_df = make_df(
        spark,
        tenant_id=["t"] * 4,
        row_order=[1, 2, 3, 4],
        designation=["sm", "sm", "mr", "mr"],
        rbm_name=["Late", "None", "Early", "Late"],
    )
    assert [row.rbm_name for row in sorted(list_sections(waterfall_df).collect())] == [
        "Late",
        "Early",
    ]


@pytest.mark.parametrize(
    ("max_rows", "largest_folded"), [(1000, 200), (30, 200), (1000, 0)]
)
def test_each_section_gets_first_available_label(
    spark, monkeypatch, max_rows, largest_folded
):
    monkeypatch.setattr(
        "fieldtally.operators.sections._LARGEST_FOLDED_FAMILY", largest_folded
    )
    rng = random.Random(5)
    prefixes = ["A", "Sheet1", "x" * 19, "x" * 28, "x" * 29, "x" * 29 + "y", "x" * 31]
    suffixes = ["", "", "", "_1", "_2", "_10", "_1_1", "_"]
    names_by_tenant = {
        str(tenant): [
            rng.choice(prefixes) + rng.choice(suffixes)
            for _ in range(rng.randint(1, 60))
        ]
        for tenant in range(40)
    }
    expected = {}
    for tenant, names in names_by_tenant.items():
        used_labels = list(RESERVED_LABELS)
        for name in names:
            candidates = chain(
                [name[:31]], (f"{name[: 30 - len(str(n))]}_{n}" for n in count(1))
            )
            used_labels.append(
                next(label for label in candidates if label not in used_labels)
            )
        expected[tenant] = used_labels[len(RESERVED_LABELS) :]

    # Trailing spaces make the names distinct while their base labels still collide.
    padded_names = {
        tenant: [name + " " * index for index, name in enumerate(names)]
        for tenant, names in names_by_tenant.items()
    }
    with changed_settings(spark, {MAX_ROWS_PER_KEY_SETTING: str(max_rows)}):
        assert get_labels(spark, padded_names) == expected


def test_resolves_twenty_thousand_label_collisions(spark):
    prefix = "x" * 31
    labels = get_labels(
        spark, {"t": [f"{prefix}{n}" for n in range(20_000)] + [f"{prefix[:29]}_1"]}
    )["t"]
    assert labels == [
        prefix,
        *(f"{prefix[: 30 - len(str(n))]}_{n}" for n in range(1, 20_001)),
    ]
