"""Tests for workbook delivery to stable paths and the delivery catalogue."""

from __future__ import annotations

from datetime import date
from io import BytesIO

import pyarrow.parquet as pq
import pytest

from fieldtally import Inputs
from fieldtally.jobs.handover import Handover
from fieldtally.operators.grouping import MAX_ROWS_PER_KEY_SETTING
from fieldtally.operators.sheet_limits import LONG_TEXTS_SHEET, SheetLimits
from fieldtally.session import changed_settings
from fieldtally.sinks.xlsx import read_workbook, write_workbook
from fieldtally.sources.source import SchemaMismatchError
from tests.support import (
    make_roster_document,
    make_employee,
    tenant,
    make_upload,
    values,
    write_inputs,
)

EARLY, LATE = date(2025, 6, 10), date(2025, 6, 24)


def read_sheets(workbook) -> dict[str, list]:
    return {sheet_name: list(rows) for _, sheet_name, rows in read_workbook(workbook)}


def get_workbook_paths(delivery: Handover) -> dict[str, list[str]]:
    first_sheets = values(
        delivery.catalogue().filter("sheet_no = 1"), "tenant_id", "workbooks"
    )
    return {
        tenant_id: [f"{delivery.root}/{path}" for path in paths]
        for tenant_id, paths in first_sheets
    }


def test_workbook_round_trips_any_text_and_sanitizes_sheet_names():
    # The malformed strings are synthetic test data.
    rows = [
        ["007", "", None, -5, " a\r\nb\t", "=1+1", "डॉ 🙂"],
        ["<&>\0\x1f\uffff", "_x0041_", "_x0041\x01"],
    ]
    stream = BytesIO()
    sheet_names = ["a", "A", "'b/c'", "", "🙂" * 31]
    write_workbook(
        stream, [(sheet_no, name, rows) for sheet_no, name in enumerate(sheet_names, 1)]
    )
    assert read_sheets(stream) == dict.fromkeys(
        ["a", "A~1", "_b_c_", "_", "🙂" * 15], rows
    )


def test_selected_columns_are_read_without_parsing_other_cells(monkeypatch):
    # The XML-like string is synthetic test data.
    markup = "</row><c><v>9</v></c>"
    rows = [
        ["id", "a<b", "camps", "rest"],
        *([markup, f"_x{n}&", n, markup] for n in range(-1, 2000)),
    ]
    stream = BytesIO()
    ragged_rows = [["x" * 200_000, "", None], ["short"]]
    write_workbook(stream, [(1, "full", rows + ragged_rows), (2, "bare", [["id"]])])
    monkeypatch.setattr("xml.etree.ElementTree.iterparse", None)
    actual = {
        name: list(sheet_rows)
        for _, name, sheet_rows in read_workbook(stream, ["camps", "a<b"])
    }
    assert actual == {
        "full": [*(row[1:3] for row in rows), ["", None], [None, None]],
        "bare": [[]],
    }


def test_redelivery_overwrites_reports_except_for_failed_tenants(spark, tmp_path):
    employees = [
        make_employee("z", "Z", "MR", "A", "North", "S"),
        make_employee("e", "E", "MR", "B", "South", "S"),
    ]
    tenant_ids = ("t", "lost", "renamed", "emptied")
    before_dir = write_inputs(
        tmp_path / "before",
        tenant_config=[
            tenant(tenant_id, tenant_name="A/B") for tenant_id in tenant_ids
        ],
        roster_files=[
            make_roster_document(f"{tenant_id}.json", employees)
            for tenant_id in tenant_ids
        ],
        user_tests=[make_upload("1")],
    )
    after_dir = write_inputs(
        tmp_path / "after",
        tenant_config=[
            tenant(tenant_id, tenant_name=" " if tenant_id == "renamed" else "A/B")
            for tenant_id in tenant_ids
        ],
        roster_files=[
            make_roster_document("t.json", employees[:1]),
            make_roster_document("renamed.json", employees),
            make_roster_document("emptied.json", []),
        ],
    )
    delivery = Handover(spark, str(tmp_path / "hand over"))
    delivery.deliver(Inputs.from_folder(spark, before_dir), EARLY)
    first_paths = get_workbook_paths(delivery)
    assert first_paths["t"][0].endswith("/A_B_employee_doctor_report.xlsx")
    sheets = read_sheets(first_paths["t"][0])
    assert list(sheets) == [
        "Sheet1",
        "Waterfall Summary",
        "RBM Summary",
        "Non MR Tests",
        "North",
        "South",
    ]
    header, inactive_row, active_row = sheets["Sheet1"]
    assert (header[8:11], header[-1]) == (
        ["hq", "total_camps", "doctor_1"],
        "total_strips_1",
    )
    assert (inactive_row[0], active_row[-7:]) == ("z", [1, "Doc", "d", 1, 1, 0, 0])
    assert "sm_name" not in sheets["South"][0] and len(sheets["Non MR Tests"]) == 1

    delivery.deliver(Inputs.from_folder(spark, after_dir), LATE)
    second_paths = get_workbook_paths(delivery)
    assert (second_paths["t"], second_paths["lost"]) == (
        first_paths["t"],
        first_paths["lost"],
    )
    assert "South" not in read_sheets(second_paths["t"][0]) and "South" in read_sheets(
        second_paths["lost"][0]
    )
    assert (
        list(read_sheets(first_paths["renamed"][0]))
        == list(read_sheets(first_paths["emptied"][0]))
        == ["Withdrawn"]
    )
    assert values(delivery.failures(), "tenant_id", "status") == [("lost", "missing")]
    assert values(
        delivery.catalogue().groupBy("tenant_id", "report_name", "as_of").count()
    ) == [
        ("lost", "A/B_employee_doctor_report", EARLY, 6),
        ("renamed", "renamed_employee_doctor_report", LATE, 6),
        ("t", "A/B_employee_doctor_report", LATE, 5),
    ]


def test_large_tenant_spans_multiple_workbooks_with_sections_intact(spark, tmp_path):
    regions = {"g": "P", "f": "Q", "e": "P", **dict.fromkeys("dcba", "R"), "z": "R"}
    employees = [
        make_employee(emp_id, "M", "MR", "A", region, "ST"[emp_id == "e"])
        for emp_id, region in regions.items()
    ]
    folder = write_inputs(
        tmp_path,
        roster_files=[make_roster_document("t.json", employees)],
        user_tests=[make_upload("1")],
    )
    delivery = Handover(
        spark, str(tmp_path / "out"), SheetLimits(rows=6, volume_rows=3)
    )
    with changed_settings(spark, {MAX_ROWS_PER_KEY_SETTING: "9"}):
        delivery.deliver(Inputs.from_folder(spark, folder), LATE)
    ids_per_volume = [
        "".join(row[0] for row in read_sheets(path)["Sheet1"][1:])
        for path in get_workbook_paths(delivery)["t"]
    ]
    assert ids_per_volume == ["gfe", "dcb", "az"]
    assert values(
        delivery.catalogue(["t"]).filter("sheet_no = 1"), "row_count", "camps"
    ) == [(8, 1)]
    row_counts = {
        name: [len(read_sheets(f"{delivery.root}/{path}")[name]) for path in paths]
        for name, paths in values(
            delivery.catalogue().filter("sheet_no > 4"), "sheet_name", "workbooks"
        )
    }
    assert row_counts == {"P": [5], "Q": [3], "R": [6, 2]}


def test_workbook_respects_xlsx_limits_without_data_loss(spark, tmp_path):
    oversized_note = "🙂\n" * 11_000 + "end"
    max_length_note = "é" * 32_767
    employees = [
        make_employee("e", "M", "MR", "A", "R", "S", note=oversized_note),
        make_employee("idle", "N", "MR", note=max_length_note),
    ]
    folder = write_inputs(
        tmp_path / "in",
        tenant_config=[tenant("t", tenant_name="a" + "é" * 150)],
        roster_files=[make_roster_document("t.json", employees)],
        user_tests=[make_upload("1", doctor_id=f"{i:04d}") for i in range(3000)],
    )
    delivery = Handover(spark, str(tmp_path / "out"))
    delivery.deliver(Inputs.from_folder(spark, folder), LATE)
    (path,) = get_workbook_paths(delivery)["t"]
    assert path.endswith(f"/a{'é' * 99}_employee_doctor_report.xlsx")

    sheets = read_sheets(path)
    rows = [row for sheet in sheets.values() for row in sheet]
    assert max(map(len, rows)) == 16_384
    assert (
        max(len(str(cell).encode("utf-16-le")) for row in rows for cell in row)
        == 2 * 32_767
    )
    (header, active_row, inactive_row), (overflow_header, overflow_row) = (
        sheets["Sheet1"],
        sheets["Sheet1 (2)"],
    )
    cells = dict(zip(header + overflow_header, active_row + overflow_row, strict=True))
    assert [cells[f"doctor_id_{i + 1}"] for i in range(3000)] == [
        f"{n:04d}" for n in range(3000)
    ]
    _, *chunks = sheets[LONG_TEXTS_SHEET]
    assert (
        "".join(text for *_, text in chunks) == oversized_note
        and inactive_row[9] == max_length_note
    )
    assert (
        cells["note"].endswith(f"[{LONG_TEXTS_SHEET}: {chunks[0][0]}]")
        and overflow_row[0] == "e"
    )
    assert values(
        delivery.catalogue().filter("sheet_no = 1"), "row_count", "camps"
    ) == [(2, 3000)]


def test_first_volume_includes_fixed_sheet_when_its_rows_are_in_later_volume(spark):
    values_sql = "(4L, 5L), (5L, 1L), (5L, 2L), (6L, 3L) AS lines(sheet_no, place)"
    df = spark.sql(
        f"SELECT 't' AS tenant_id, *, array(string(NULL)) AS cells FROM VALUES {values_sql}"
    )
    limits = SheetLimits(volume_rows=2)
    assigned_df, volumes_df = limits.into_volumes(df)
    assert values(assigned_df, "sheet_no", "volume") == [(4, 3), (5, 1), (5, 1), (6, 2)]
    assert values(volumes_df, "sheet_no", "volume") == [(4, 1), (4, 3), (5, 1), (6, 2)]
    assert [result_df.count() for result_df in limits.into_volumes(df.limit(0))] == [
        0,
        0,
    ]


def test_missing_source_column_prevents_delivery(spark, tmp_path):
    folder = write_inputs(tmp_path / "in", user_tests=[make_upload("1")])
    tests_path = f"{folder}/user_tests.parquet"
    pq.write_table(pq.read_table(tests_path).drop_columns("status_code"), tests_path)
    with pytest.raises(SchemaMismatchError):
        Handover(spark, str(tmp_path / "out")).deliver(
            Inputs.from_folder(spark, folder), LATE
        )
    assert not (tmp_path / "out").exists()
