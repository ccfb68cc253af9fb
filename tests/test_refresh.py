"""Tests for incremental refresh, which rebuilds only reports whose inputs have changed."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import inline, to_date

from fieldtally import FieldData, Inputs, Period, run_reports
from fieldtally.jobs.refresh import (
    ReportRefresh,
    _materialize_valid_activity,
    compute_input_fingerprints,
)
from fieldtally.operators.grouping import first_rows
from fieldtally.sinks.report_layout import REPORT_TABLES
from fieldtally.sources.inputs import ACTIVITY_TABLES
from fieldtally.sources.source import Source
from fieldtally.workspace import run_concurrently
from tests.support import (
    assert_same_rows,
    make_roster_document,
    form,
    make_employee,
    make_stored_object,
    tenant,
    make_upload,
    values,
    write_inputs,
)

AS_OF = date(2025, 6, 24)
TEAM = [
    make_employee("e", "M", "MR", "A", "R", "S"),
    make_employee("r", "R", "RBM", "", "R", "S"),
]
TEST_RECORDS = [make_upload("1"), make_upload("2", emp_id="r", doctor_name=None)]

# Tenant ID -> (input overrides for the second run, inputs expected to be flagged as changed).
CHANGE_CASES = {
    "same": (
        {
            "tests": [
                *TEST_RECORDS[::-1],
                make_upload("9", is_deleted=1),
                make_upload("9", day=30),
            ]
        },
        [],
    ),
    "late": ({"tests": [*TEST_RECORDS, make_upload("3", day=3)]}, ["user_tests"]),
    "repeated": (
        {"tests": [*TEST_RECORDS, TEST_RECORDS[0], TEST_RECORDS[0]]},
        ["user_tests"],
    ),
    "shifted": (
        {
            "tests": [
                TEST_RECORDS[0],
                {**TEST_RECORDS[1], "doctor_id": None, "doctor_name": "d"},
            ]
        },
        ["user_tests"],
    ),
    "edited": ({"forms": [form("4|1")]}, ["rx"]),
    "removed": ({"forms": []}, ["rx"]),
    "reset": ({"policy": "per_area"}, ["settings"]),
    "emptied": ({"team": []}, ["roster_files"]),
    "broken": ({"team": None}, ["roster_files"]),
}


def make_inputs(spark, folder: Path, overrides_by_tenant: dict[str, dict]) -> Inputs:
    """Build inputs from per-tenant overrides. A team of None produces a truncated roster document."""
    tables = {"tenant_config": [], "roster_files": [], "user_tests": [], "rx": []}
    for tenant_id, overrides in overrides_by_tenant.items():
        team = overrides.get("team", TEAM)
        path = f"{tenant_id}.json"
        tables["tenant_config"].append(
            tenant(tenant_id, policy=overrides.get("policy"))
        )
        tables["roster_files"].append(
            make_stored_object(path, "{")
            if team is None
            else make_roster_document(path, team)
        )
        tables["user_tests"] += [
            {**row, "tenant_id": tenant_id}
            for row in overrides.get("tests", TEST_RECORDS)
        ]
        tables["rx"] += [
            {**row, "tenant_id": tenant_id}
            for row in overrides.get("forms", [form("3|1")])
        ]
    return Inputs.from_folder(spark, write_inputs(folder, **tables))


def test_refresh_rebuilds_only_changed_tenants_and_matches_full_run(spark, tmp_path):
    old_inputs = make_inputs(
        spark, tmp_path / "before", dict.fromkeys(CHANGE_CASES, {})
    )
    new_inputs = make_inputs(
        spark,
        tmp_path / "after",
        {name: overrides for name, (overrides, _) in CHANGE_CASES.items()},
    )
    refresh = ReportRefresh(spark, str(tmp_path / "reports"))
    first_run_df, full_run_store = run_concurrently(
        spark,
        [
            lambda: refresh.run(old_inputs, AS_OF),
            lambda: run_reports(new_inputs, str(tmp_path / "full"), AS_OF),
        ],
    )
    assert set(values(first_run_df, "run_no", "action", "built_in")) == {
        (1, "built", 1)
    }

    expected_outcomes = {"same": ("kept", 1), "broken": ("failed", 1)}
    assert values(
        refresh.run(new_inputs, AS_OF), "tenant_id", "action", "built_in", "changed"
    ) == sorted(
        (name, *expected_outcomes.get(name, ("built", 2)), changed)
        for name, (_, changed) in CHANGE_CASES.items()
    )
    rewritten_partitions = {
        path.name
        for path in max((tmp_path / "reports" / "runs").iterdir()).rglob("tenant_id=*")
    }
    assert rewritten_partitions == {
        f"tenant_id={name}"
        for name in CHANGE_CASES.keys() - {"same", "broken", "emptied"}
    }
    for table in REPORT_TABLES:
        assert_same_rows(
            refresh.store.read(table).filter("tenant_id != 'broken'"),
            full_run_store.read(table),
        )
    assert refresh.store.read("waterfall", ["broken"]).count() == 3

    recovery_run_df = refresh.run(old_inputs.for_tenants(["broken"]), AS_OF)
    assert values(recovery_run_df, "run_no", "action", "built_in") == [(3, "kept", 1)]


def test_retry_after_log_append_failure_does_not_rebuild(spark, tmp_path, monkeypatch):
    inputs = make_inputs(spark, tmp_path / "in", {"t": {}})
    refresh = ReportRefresh(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(refresh.log, "append", None)
        refresh.run(inputs, AS_OF)
    assert values(refresh.run(inputs, AS_OF), "run_no", "action") == [(1, "built")]
    assert len(list((tmp_path / "out" / "runs").iterdir())) == 1


def test_refresh_scans_activity_once_and_matches_full_run_on_nulls_and_duplicates(
    spark, tmp_path
):
    rows_with_nulls = [
        make_upload("3", **{name: None})
        for name in ("emp_id", "o_id", "camp_ts", "is_deleted", "synced_ts")
    ]
    user_tests = [
        *TEST_RECORDS,
        *TEST_RECORDS,
        *rows_with_nulls,
        make_upload(None),
        make_upload("4", camp_ts=datetime(2025, 5, 2)),
    ]
    forms = [
        form("3|1"),
        form("3|1"),
        form("5|1", o_id=None),
        form(None, prescriptions=None),
    ]
    overrides_by_tenant = {
        "t": {"tests": user_tests, "forms": forms},
        "idle": {"tests": [], "forms": []},
    }
    inputs = make_inputs(spark, tmp_path / "in", overrides_by_tenant)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables = {name: inputs.read(name) for name in ACTIVITY_TABLES}
    instrumented_tables = {
        name: df.mapInArrow(count_rows, df.schema) for name, df in tables.items()
    }
    refresh = ReportRefresh(spark, str(tmp_path / "out"))
    refresh.run(inputs.with_tables(**instrumented_tables), AS_OF)
    assert rows_read.value == len(user_tests) + len(forms)

    baseline = FieldData(inputs, Period.month_to_date(AS_OF))
    fingerprints_df = refresh.store.current().select("tenant_id", "built_from")
    assert dict(fingerprints_df.collect()) == dict(
        compute_input_fingerprints(baseline, "parquet").collect()
    )
    slots_df = refresh.store.read("employee_doctor").select(
        "tenant_id", "emp_id", inline("doctors")
    )
    assert_same_rows(
        slots_df,
        baseline.doctor_metrics.filter("emp_id IS NOT NULL").select(*slots_df.columns),
    )


def test_day_partitioned_activity_is_not_materialized(spark, tmp_path):
    inputs = make_inputs(spark, tmp_path / "in", {"t": {}})
    partitioned_path = str(tmp_path / "by_day")
    inputs.read("rx").withColumn("day", to_date("camp_ts")).write.partitionBy(
        "day"
    ).parquet(partitioned_path)
    data = FieldData(
        inputs.with_tables(rx=Source(partitioned_path, day_column="day")),
        Period.month_to_date(AS_OF),
    )
    input_files = _materialize_valid_activity(data).inputs.read("rx").inputFiles()
    assert input_files == data.inputs.read("rx").inputFiles()


def test_period_and_file_format_change_only_the_settings_fingerprint(spark, tmp_path):
    inputs = make_inputs(spark, tmp_path, {"t": {}})
    run_configs = [(AS_OF, "parquet"), (date(2025, 6, 25), "parquet"), (AS_OF, "csv")]
    fingerprints = [
        compute_input_fingerprints(
            FieldData(inputs, Period.month_to_date(as_of)), file_format
        )
        .first()
        .built_from
        for as_of, file_format in run_configs
    ]
    assert (
        len({parts.pop("settings") for parts in fingerprints}) == 3
        and fingerprints[0] == fingerprints[1] == fingerprints[2]
    )


def test_superseded_upload_bodies_are_not_sorted(spark, tmp_path, monkeypatch):
    uploads = [
        make_stored_object(path, f"{path}{day}", day)
        for path in "ab"
        for day in range(1, 9)
    ]
    input_dir = write_inputs(
        tmp_path,
        roster_uploads=uploads,
        roster_files=[make_stored_object("a", "shown", 5)],
    )
    sorted_bodies = []

    def first_rows_spy(df, *args):
        if "body" in df.columns:
            sorted_bodies.extend(values(df, "body"))
        return first_rows(df, *args)

    monkeypatch.setattr("fieldtally.sources.inputs.first_rows", first_rows_spy)
    snapshot = Inputs.from_folder(spark, input_dir).as_known_on(date(2025, 6, 6))
    assert (
        values(snapshot.read("roster_files"), "body")
        == sorted_bodies
        == [("b5",), ("shown",)]
    )
