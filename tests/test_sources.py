"""Tests for reading inputs from different source types."""

from __future__ import annotations

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldtally import FieldData, Inputs, Period, Source
from fieldtally.jobs.rosters import RosterSnapshot, SyncedRoster
from fieldtally.plans import loading
from fieldtally.plans.common import month_to_date
from fieldtally.schemas import RX, TENANT_CONFIG
from fieldtally.sources.roster_documents import list_documents
from fieldtally.sources.source import SchemaMismatchError
from tests.support import (
    assert_same_rows,
    make_employee,
    run_named_sql,
    make_stored_object,
    tenant,
    values,
    write_inputs,
)

JUNE = Period.month_to_date(date(2025, 6, 24))


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_tenant_config_allows_missing_product_key_and_column_mapping(
    spark, tmp_path, file_format
):
    row = {"roster_path": "a, b.json", "client id": "007"}
    path = tmp_path / "tenants"
    if file_format == "parquet":
        pq.write_table(pa.Table.from_pylist([row]), path)
    elif file_format == "json":
        path.write_text(json.dumps(row))
    else:
        path.write_text('roster_path,client id\n"a, b.json",007')
    tenants_df = Source(
        str(path), file_format, columns={"tenant_id": "client id"}
    ).read(spark, TENANT_CONFIG)
    assert dict(tenants_df.dtypes) == TENANT_CONFIG
    assert values(tenants_df) == [("007", None, "a, b.json", None, None)]


def test_schema_check_reports_all_missing_columns_and_type_mismatches(spark, tmp_path):
    table = pa.table(
        {"tenant_id": ["t"], "o_id": ["o"], "camp_ts": ["noon"], "is_deleted": [0.5]}
    )
    pq.write_table(table, tmp_path / "rx")
    expected_error = "prescriptions is missing; camp_ts is string, not timestamp_ntz; is_deleted is double"
    with pytest.raises(SchemaMismatchError, match=expected_error):
        Source(str(tmp_path / "rx")).check(spark, RX)


def test_repr_omits_connection_options():
    # The password is a dummy value.
    assert "made-up" not in repr(Source("forms", "jdbc", {"password": "made-up"}))


def test_reads_rosters_from_plain_files_in_directory(spark, tmp_path):
    store = tmp_path / "the store"
    (store / "zones").mkdir(parents=True)
    (store / "zones" / "north (new).json").write_text(
        '{"1": {"mr_name": "Änn"}}', encoding="utf-8"
    )
    (store / "zones" / "old.JSON").write_text("{}")
    (store / "logo.png").write_bytes(b"\x89\xff")
    input_dir = write_inputs(
        tmp_path / "tables", tenant_config=[tenant("t", roster_path="zones/")]
    )
    inputs = Inputs.from_folder(spark, input_dir).with_tables(
        roster_files=Source(str(store), "objects")
    )

    assert values(list_documents(inputs.roster_store())) == [
        ("zones/north (new).json", 26)
    ]
    assert values(
        inputs.read("roster_files").filter("object_path = 'logo.png'"), "body"
    ) == [(None,)]
    assert values(FieldData(inputs, JUNE).roster_documents.employees(), "mr_name") == [
        ("Änn",)
    ]


def test_hidden_file_is_read_and_empty_file_marks_roster_unreadable(spark, tmp_path):
    bodies = {
        "t/n.json": '{"1": {}}',
        "t/s.json": "",
        "u/n.json": '{"1": {}}',
        "u/.old/_w.json": '{"2": {}}',
    }
    for path, body in bodies.items():
        (tmp_path / "store" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "store" / path).write_text(body)
    existing_rows = [
        make_employee(emp_id, "M", "MR", tenant_id=name)
        for name in "tu"
        for emp_id in "12"
    ]
    tenants = [tenant(name, roster_path=f"{name}/") for name in "tu"]
    input_dir = write_inputs(
        tmp_path / "tables", tenant_config=tenants, roster=existing_rows
    )
    inputs = Inputs.from_folder(spark, input_dir).with_tables(
        roster_files=Source(str(tmp_path / "store"), "objects")
    )

    assert values(list_documents(inputs.roster_store())) == sorted(
        (path, len(body)) for path, body in bodies.items()
    )
    documents = FieldData(inputs, JUNE).roster_documents
    assert values(documents.status(), "status", "documents") == [
        ("ok", 2),
        ("unreadable", 2),
    ]
    roster = SyncedRoster(spark, str(tmp_path / "roster"))
    roster.start_from(inputs.read("roster"))
    roster.merge(documents)
    actions = values(roster.table.read(), "tenant_id", "last_action")
    assert actions == [("t", "kept")] * 2 + [("u", "updated")] * 2


def test_parses_employees_in_order_of_first_appearance(spark, tmp_path):
    first_json = """{"09": {"mr_name": "Old", "city": "Gone"}, "demo": {"mr_name": "Training"},
                "1": {"mr_name": "training", "mr_region": " HQ ", "state": {"code": [1, "x"]},
                      "abm_name": null, "region_list": ["A", "B"], "level": 1, "level": "2",
                      "tags": [true, null], "hq": 3.5}}"""
    second_json = '{"0": {"region_list": "[\\"A\\"]"}, "09": {"mr_name": "New", "region_list": ["A", 1]}}'
    input_dir = write_inputs(
        tmp_path / "in",
        tenant_config=[tenant("t", roster_path="t/"), tenant("u", roster_path="u/")],
        roster_files=[
            make_stored_object("t/b.json", second_json),
            make_stored_object("t/B/a.json", first_json),
            make_stored_object("u/fine.json", second_json),
            # Intentionally truncated JSON.
            make_stored_object("u/cut.json", '{"1": {'),
        ],
    )
    snapshot = RosterSnapshot(spark, str(tmp_path / "out"))
    snapshot.load(month_to_date(spark, input_dir).roster_documents)

    employees_df = snapshot.employees.read()
    assert values(
        employees_df,
        "roster_order",
        "emp_id",
        "mr_name",
        "abm_name",
        "city",
        "region_list",
    ) == [
        (1, "09", "New", "", None, '["A",1]'),
        (3, "1", "training", "", None, "A, B"),
        (4, "0", None, "", None, '["A"]'),
    ]
    assert values(employees_df.filter("extra IS NOT NULL"), "hq", "state", "extra") == [
        (" HQ ", '{"code":[1,"x"]}', '{"level":"2","tags":[true,null],"hq":3.5}')
    ]
    assert values(snapshot.unreadable.read()) == [("u", "u/cut.json", '{"1": {')]


def test_messy_document_load_matches_reference_sql(spark, messy):
    loaded_df = loading.roster_document_load(spark, messy).drop(
        "roster_order", "region_list", "extra"
    )
    assert_same_rows(loaded_df, run_named_sql(messy, "document_employees"))
