"""Tests for flat exports with per-tenant schemas and the data source that writes them."""

from __future__ import annotations

import csv
import json
import time
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from fieldtally import Inputs, run_reports
from fieldtally.jobs.handouts import export_flat_report, read_flat_report
from fieldtally.plans import activity
from fieldtally.plans.common import month_to_date
from fieldtally.sinks import tenant_files
from fieldtally.sinks.wide_tables import (
    nest_columns,
    read_table,
    flatten_list_columns,
    write_table,
    write_wide_tables,
)
from tests.support import (
    assert_same_rows,
    make_roster_document,
    make_employee,
    records,
    run_named_sql,
    tenant,
    make_upload,
    values,
    write_inputs,
)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_flatten_and_nest_round_trip(file_format):
    # The edge-case strings are synthetic test data.
    slots = [
        {"name": ' "a",\r\nb ', "rx": 1},
        {"name": None, "rx": -2},
        {"name": "", "rx": 2**62},
    ]
    employees = [
        ("007", ["2025-01-01", None], slots),
        ("", [None, "NULL"], []),
        ("é ", ["", "1"], slots[:1]),
    ]
    layout = {"file": "f", "titles": ["a,b", 'c "d"'], "slot_count": 3}
    batch = pa.RecordBatch.from_pylist(
        [layout | dict(zip(("id", "extra", "slots"), row)) for row in employees]
    )
    stream = pa.BufferOutputStream()
    write_table(flatten_list_columns(batch), stream, file_format)
    table = read_table(stream.getvalue(), file_format)
    assert table.column_names == [
        "id",
        *layout["titles"],
        *"name_1 rx_1 name_2 rx_2 name_3 rx_3".split(),
    ]

    fields = [
        ("id", pa.string()),
        ("extra", pa.map_(pa.string(), pa.string())),
        batch.schema.field("slots"),
    ]
    assert [
        tuple(row.values())
        for row in nest_columns(table, pa.schema(fields)).to_pylist()
    ] == [
        (
            emp_id,
            [pair for pair in zip(layout["titles"], extra) if pair[1] is not None],
            employee_slots,
        )
        for emp_id, extra, employee_slots in employees
    ]


def test_task_retry_is_idempotent_and_failed_job_leaves_no_output(spark, tmp_path):
    def make_flaky_df(fails_on: str):
        def inject_failure(batches):
            yield from batches
            if str(TaskContext.get().attemptNumber()) in fails_on:
                raise ConnectionError("lost on purpose")

        df = spark.range(15_002, numPartitions=1).selectExpr(
            "string(id DIV 15000) AS file",
            "array('t') AS titles",
            "IF(id < 15000, 1, 2001) AS slot_count",
            "array(struct(id)) AS slots",
        )
        return df.mapInArrow(inject_failure, df.schema)

    folder = tmp_path / write_wide_tables(
        make_flaky_df(fails_on="0"), str(tmp_path), "orc"
    )
    assert json.loads((folder / "_SUCCESS").read_text()) == {"files": 2, "rows": 15_002}
    assert sorted(path.name for path in folder.glob("?.*")) == ["0.orc", "1.parquet"]

    bad_path_df = make_flaky_df(fails_on="").withColumn(
        "file", expr("IF(file = '0', file, '0.orc/below a file')")
    )
    with pytest.raises(Exception, match="below a file|0.orc"):
        write_wide_tables(bad_path_df, str(tmp_path), "orc")
    assert list(tmp_path.iterdir()) == [folder]


def test_export_has_per_tenant_attribute_and_slot_columns(spark, tmp_path, monkeypatch):
    colliding_attributes = (
        '{"Car": 1, "car": true, "hq": "x", "Doctor_1": "y", "": "z", "extra_4_car": 2}'
    )
    roster = [
        make_employee(
            "007", 'A "B",\nC', "MR", extra='{"grade": 1, "team": "x", "grade": 2.50}'
        ),
        make_employee("7", None, "MR", extra='{"age": [1]}'),
        make_employee("8", "Third", "MR"),
        make_employee("1", "Other", "MR", tenant_id="u+/%", extra=colliding_attributes),
    ]
    tests = [
        make_upload("1", emp_id="007", doctor_id=doctor_id)
        for doctor_id in ("D9", None, "D10")
    ]
    tenants = [tenant("t"), tenant("u+/%")]
    folder = write_inputs(
        tmp_path, tenant_config=tenants, roster=roster, user_tests=tests
    )
    monkeypatch.setattr(tenant_files, "CELLS_PER_FILE", 2 * 31)
    export_dir = export_flat_report(
        month_to_date(spark, folder), str(tmp_path / "flat"), "csv"
    )

    def read_csv(path: Path) -> list[dict]:
        with path.open(newline="") as file:
            return list(csv.DictReader(file))

    (active_row, inactive_row), (third_row,), (other_row,) = map(
        read_csv, sorted(Path(export_dir).glob("*/*.csv"))
    )
    assert list(active_row)[8:14] == [
        "hq",
        "age",
        "grade",
        "team",
        "total_camps",
        "doctor_1",
    ]
    assert (
        list(third_row) == list(active_row) and list(third_row)[-1] == "total_strips_3"
    )
    columns = (
        "mr_name",
        "age",
        "grade",
        "total_camps",
        "doctor_id_1",
        "doctor_id_2",
        "total_tests_3",
    )
    assert [active_row[name] for name in columns] == [
        'A "B",\nC',
        "",
        "2.50",
        "3",
        "D10",
        "D9",
        "1",
    ]
    assert [inactive_row[name] for name in columns] == ["", "[1]", "", "", "", "", ""]
    extra_columns = [
        "extra_1_",
        "Car",
        "extra_3_Doctor_1",
        "extra_4_car",
        "extra_5_extra_4_car",
        "extra_6_hq",
    ]
    assert list(other_row)[8:] == ["hq", *extra_columns, "total_camps"]
    reloaded_df = read_flat_report(spark, export_dir, "csv").filter(
        "tenant_id = 'u+/%'"
    )
    assert values(reloaded_df, "extra") == [
        (dict(zip(extra_columns, ["z", "1", "y", "true", "2", "x"])),)
    ]


def test_flat_export_round_trips_to_nested_report(spark, messy, tmp_path):
    actual_df = activity.employee_doctor_wide_export(spark, messy, output=str(tmp_path))
    expected = records(run_named_sql(messy, "employee_doctor_report"))
    assert_same_rows(
        actual_df,
        [{**row, "extra": {"level": "2"} if row["extra"] else {}} for row in expected],
    )
    widest_header = max(
        (pq.read_schema(path).names for path in tmp_path.rglob("*.parquet")), key=len
    )
    assert widest_header[widest_header.index("total_camps") + 1 :][48:55] == [
        *("doctor_9", "doctor_id_9", "doc_total_camps_9", "total_tests_9"),
        *("total_rx_9", "total_strips_9", "doctor_10"),
    ]


def test_publishing_employee_with_5000_doctors_takes_under_twice_as_long_as_10(
    spark, tmp_path
):
    def measure_publish_time(n_doctors: int) -> float:
        tests = [make_upload("1", doctor_id=f"{i:04d}") for i in range(n_doctors)]
        roster = [make_roster_document("t.json", [make_employee("e", "M", "MR")])]
        inputs = Inputs.from_folder(
            spark, write_inputs(tmp_path, roster_files=roster, user_tests=tests)
        )
        start = time.perf_counter()
        store = run_reports(inputs, str(tmp_path / str(n_doctors)), date(2025, 6, 24))
        elapsed = time.perf_counter() - start
        path = max(
            Path(store.root).glob("runs/*/employee_doctor/*/tenant_id=t/*.parquet")
        )
        assert len(pq.read_schema(path)) == 11 + 6 * n_doctors
        assert (
            pq.ParquetFile(path).read([f"doctor_id_{n_doctors}"])[0][0].as_py()
            == f"{n_doctors - 1:04d}"
        )
        return elapsed

    # Timings are noisy on a loaded machine, so allow up to three attempts.
    assert any(
        2 * measure_publish_time(10) > measure_publish_time(5000) for _ in range(3)
    )
