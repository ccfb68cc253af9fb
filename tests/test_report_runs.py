"""Tests for publishing and replacing reports, and resuming report runs."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from fieldtally import (
    PER_REP,
    POLICIES,
    FieldData,
    Inputs,
    Period,
    ReportStore,
    Source,
    run_reports,
)
from fieldtally.jobs.handouts import publish_sections
from fieldtally.jobs.report_run import prepare_run, run_reports_in_waves
from fieldtally.session import changed_settings
from fieldtally.sinks.report_catalog import MAX_CATALOG_FOLDERS_SETTING
from fieldtally.sinks.report_layout import REPORT_TABLES, published_schema
from fieldtally.sinks.row_tally import RowCountMismatchError
from fieldtally.sinks.tables import StoredTable
from fieldtally.sources.source import SchemaMismatchError
from tests.support import (
    assert_same_rows,
    make_roster_document,
    make_employee,
    records,
    run_named_sql,
    make_stored_object,
    tenant,
    make_upload,
    values,
    write_inputs,
)

AS_OF = date(2025, 6, 24)
TEAM = [
    make_employee("2", 'A "quoted",\nname ', "ABM", "A", "R/1", "S", state="", grade=3),
    make_employee("1", None, "MR", "A", "R/1", "S"),
    make_employee("3", "M", "MR", "", "", "S"),
]


def make_small_inputs(spark, folder: Path, **rosters) -> Inputs:
    """Build inputs from tenant_id=roster keywords. A roster of None produces a truncated document."""
    roster_files = [
        (
            make_stored_object(f"{tenant_id}.json", "{")
            if employees is None
            else make_roster_document(f"{tenant_id}.json", employees)
        )
        for tenant_id, employees in rosters.items()
    ]
    user_tests = [
        make_upload("1", tenant_id=tenant_id, emp_id=emp_id)
        for tenant_id in rosters
        for emp_id in "12"
    ]
    tables = {
        "tenant_config": list(map(tenant, rosters)),
        "roster_files": roster_files,
        "user_tests": user_tests,
    }
    return Inputs.from_folder(spark, write_inputs(folder, **tables))


@pytest.fixture(scope="module")
def published(spark, messy, tmp_path_factory) -> ReportStore:
    return run_reports(
        Inputs.from_folder(spark, messy), str(tmp_path_factory.mktemp("reports")), AS_OF
    )


@pytest.mark.parametrize(
    ("table", "statement"),
    [
        ("waterfall", "own_waterfalls"),
        ("rbm_summary", "rbm_summary"),
        ("off_role", "off_role_activity"),
    ],
)
def test_published_tables_match_reference_sql(published, messy, table, statement):
    expected = run_named_sql(messy, statement, employees="document_employees")
    columns = [
        name for name in expected.column_names if name not in PER_REP.unpublished
    ]
    assert_same_rows(published.read(table).select(*columns), expected.select(columns))


def test_ledger_row_counts_match_published_tables(published):
    count_columns = (
        "employees",
        "waterfall_rows",
        "rbm_rows",
        "off_role_rows",
        "section_rows",
    )
    ledger = records(published.current())
    for table, count_column in zip(REPORT_TABLES, count_columns, strict=True):
        actual_counts = Counter(
            tenant_id for (tenant_id,) in values(published.read(table), "tenant_id")
        )
        assert actual_counts == Counter(
            {entry["tenant_id"]: entry[count_column] for entry in ledger}
        )


def test_output_files_are_sorted_and_omit_unpublished_columns(published):
    folders = {path.parent for path in Path(published.root, "runs").rglob("*.parquet")}
    assert any("section_no=2" in folder.parts for folder in folders)
    policy_by_folder = dict(
        values(
            published.locations().join(published.current(), "tenant_id"),
            "folder",
            "policy",
        )
    )
    for folder in folders:
        arrow_tables = [
            pq.ParquetFile(path).read() for path in sorted(folder.glob("*.parquet"))
        ]
        columns = arrow_tables[0].column_names
        sort_column = "row_order" if "row_order" in columns else "roster_order"
        positions = [
            position
            for table in arrow_tables
            for position in table[sort_column].to_pylist()
        ]
        assert positions == sorted(positions)
        if sort_column == "row_order":
            policy = policy_by_folder[str(folder).partition("/section_no=")[0]]
            assert {"abm_name", "sm_name"} - set(columns) == set(
                POLICIES[policy].unpublished
            )


def test_failed_tenants_are_listed(published, messy):
    roster_statuses = run_named_sql(messy, "roster_document_validation").select(
        ["tenant_id", "status"]
    )
    expected_failures = [
        row for row in records(roster_statuses) if row["status"] != "ok"
    ]
    assert_same_rows(
        published.failures().select("tenant_id", "status"), expected_failures
    )


def test_single_tenant_run_matches_batch_run(spark, published, messy, tmp_path):
    tenant_id = (
        published.current().orderBy("sections", ascending=False).first().tenant_id
    )
    single_tenant_store = run_reports(
        Inputs.from_folder(spark, messy).for_tenants([tenant_id]), str(tmp_path), AS_OF
    )
    sections_df = published.read("sections")
    assert_same_rows(
        single_tenant_store.read("sections"),
        sections_df.filter(sections_df.tenant_id == tenant_id),
    )


def test_file_formats_round_trip_special_characters_and_log_table_sizes(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "fieldtally")
    inputs = make_small_inputs(
        spark, tmp_path / "in", **{"": TEAM, "a/b: ${c},[*]%20 é\\'": TEAM}
    )
    run = prepare_run(inputs, Period.month_to_date(AS_OF))
    report = run.report()
    extra_map = expr(
        "map_filter(map_from_arrays(titles, extra), (title, text) -> text IS NOT NULL)"
    )
    employee_doctor_df = report.tables["employee_doctor"]().withColumn(
        "extra", extra_map
    )
    expected_tables = {
        "employee_doctor": employee_doctor_df,
        "sections": report.tables["sections"](),
    }
    for file_format in ("csv", "json", "orc"):
        store = ReportStore(spark, str(tmp_path / file_format), file_format)
        store.publish(report, run.tenants, AS_OF)
        for table, expected_df in expected_tables.items():
            columns = list(published_schema(table, PER_REP.name))
            assert_same_rows(
                store.read(table).select(columns), expected_df.select(columns)
            )
    assert "per_rep, waterfall: 8 rows, 13 columns" in caplog.text


def test_distributed_read_bypasses_catalog_above_folder_limit(spark, tmp_path):
    special_chars_id = "a/b: ${c},[*]%20 é\\'"
    team = [*TEAM, make_employee("4", "R/1", "RBM", "", "R/1", "S")]
    inputs = make_small_inputs(
        spark,
        tmp_path / "in",
        **dict.fromkeys(["", special_chars_id, "spoilt", "sound"], team),
    )
    run = prepare_run(inputs, Period.month_to_date(AS_OF))
    report = run.report()
    direct_read_conf = {MAX_CATALOG_FOLDERS_SETTING: "1"}
    tables_by_format = {
        "csv": ["sections"],
        "json": ["sections"],
        "orc": ["waterfall"],
        "parquet": REPORT_TABLES,
    }
    for file_format, tables in tables_by_format.items():
        store = ReportStore(spark, str(tmp_path / "out put"), file_format)
        store.publish(report, run.tenants, AS_OF)
        catalog_table_count = spark.sql("SHOW TABLES").count()
        with changed_settings(spark, direct_read_conf):
            direct_reads = {table: store.read(table) for table in tables}
        assert spark.sql("SHOW TABLES").count() == catalog_table_count
        for table, direct_df in direct_reads.items():
            catalog_df = store.read(table)
            assert direct_df.dtypes == catalog_df.dtypes
            assert_same_rows(direct_df, catalog_df)

    for path in Path(store.root).glob("runs/*/sections/*/tenant_id=spoilt/*/*.parquet"):
        path.write_text("spoilt on purpose, to show that a filter does not open it")
    assert (
        direct_reads["sections"]
        .filter("tenant_id = 'sound'")
        .agg(F.sum("row_order"))
        .first()[0]
        > 0
    )


def test_rerun_replaces_whole_reports_and_preserves_other_tenants(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    earlier_as_of = date(2025, 6, 10)
    old_inputs = make_small_inputs(
        spark, tmp_path / "1", shrinks=TEAM, empties=TEAM, breaks=TEAM, absent=TEAM
    )
    assert (
        run_reports(old_inputs, output_dir, earlier_as_of)
        .read("sections")
        .select("tenant_id")
        .distinct()
        .count()
        == 4
    )
    new_inputs = make_small_inputs(
        spark, tmp_path / "2", shrinks=TEAM[2:], empties=[], breaks=None
    )
    store = run_reports(new_inputs, output_dir, AS_OF)

    assert set(values(store.read("sections", ["shrinks"]), "as_of")) == {(AS_OF,)}
    assert sorted(
        set(values(store.read("sections"), "tenant_id", "as_of", "section_label"))
    ) == [
        ("absent", earlier_as_of, " "),
        ("absent", earlier_as_of, "R-1"),
        ("breaks", earlier_as_of, " "),
        ("breaks", earlier_as_of, "R-1"),
        ("shrinks", AS_OF, " "),
    ]
    assert values(store.read("off_role"), "tenant_id") == [("absent",), ("breaks",)]
    assert values(store.failures(), "tenant_id", "status") == [("breaks", "unreadable")]

    stale_folders = [folder for (folder,) in values(store.superseded_folders())]
    assert Counter(Path(folder).name for folder in stale_folders) == {
        "tenant_id=shrinks": 4,
        "tenant_id=empties": 4,
    }
    active_files = [
        path for table in REPORT_TABLES for path in store.read(table).inputFiles()
    ]
    unreferenced_files = [
        path
        for path in Path(output_dir, "runs").rglob("*.parquet")
        if not any(str(path) in uri for uri in active_files)
    ]
    assert sorted(unreferenced_files) == sorted(
        path for folder in stale_folders for path in Path(folder).rglob("*.parquet")
    )
    for table in ("employee_doctor", "sections"):
        paths = store.read(table).filter("tenant_id = 'breaks'").inputFiles()
        assert paths and all("/tenant_id=breaks/" in path for path in paths)


def test_row_count_mismatch_prevents_publishing(spark, tmp_path):
    run = prepare_run(
        make_small_inputs(spark, tmp_path / "in", a=TEAM, b=TEAM),
        Period.month_to_date(AS_OF),
    )
    report = run.report()
    store = ReportStore(spark, str(tmp_path / "out"))
    faults = {
        "employee_doctor": (
            "4 rows were written, but 6 counted",
            lambda df: df.filter("emp_id != '3'"),
        ),
        "waterfall": ("other tenants", lambda df: df.withColumn("tenant_id", lit("a"))),
    }
    for table, (expected_error, inject_fault) in faults.items():
        corrupted_df = inject_fault(report.tables[table]())
        with pytest.raises(RowCountMismatchError, match=f"{table}: .*{expected_error}"):
            store.publish(
                replace(report, tables={table: lambda: corrupted_df}),
                run.tenants,
                AS_OF,
            )
    assert store.ledger().isEmpty() and store.superseded_folders().count() == 2


def test_schema_mismatch_and_sections_only_publish_leave_reports_unchanged(
    spark, messy, published
):
    inputs = Inputs.from_folder(spark, messy)
    paths_before = sorted(Path(published.root).glob("*/*"))
    with pytest.raises(SchemaMismatchError, match="status_code is missing"):
        run_reports(
            inputs.with_tables(user_tests=Source(f"{messy}/rx.parquet")),
            published.root,
            AS_OF,
        )
    with pytest.raises(ValueError, match="holds whole reports"):
        publish_sections(FieldData(inputs, Period.month_to_date(AS_OF)), published.root)
    assert sorted(Path(published.root).glob("*/*")) == paths_before


def test_output_matches_across_single_tenant_batch_and_resumed_runs(spark, tmp_path):
    shared_login_uploads = [
        make_upload("1", tenant_id="wide", emp_id="1", doctor_id=f"{n:03d}")
        for n in range(300)
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        tenant_config=[
            tenant(tenant_id, roster_path="team.json")
            for tenant_id in ("narrow", "wide")
        ],
        roster_files=[
            make_roster_document(
                "team.json", [*TEAM, make_employee("4", "R/1", "RBM", "", "R/1", "S")]
            )
        ],
        user_tests=[
            *shared_login_uploads,
            make_upload("1", tenant_id="narrow", emp_id="2"),
        ],
    )
    inputs = Inputs.from_folder(spark, input_dir)

    def read_output_files(store: ReportStore) -> dict[tuple, list]:
        return {
            (location.tenant_id, location.table_name, location.row_count): [
                row
                for path in sorted(Path(location.folder).rglob("*.parquet"))
                for row in pq.ParquetFile(path).read().to_pylist()
            ]
            for location in store.locations().collect()
        }

    batch_output = read_output_files(
        run_reports(inputs, str(tmp_path / "batch"), AS_OF)
    )
    assert all(len(rows) == row_count for (*_, row_count), rows in batch_output.items())
    assert [
        row["doctor_id_300"] for row in batch_output["wide", "employee_doctor", 4]
    ] == [None, "299", None, None]
    narrow_row = batch_output["narrow", "employee_doctor", 4][0]
    assert (
        list(narrow_row)[-2:] == ["total_strips_1", "roster_order"]
        and narrow_row["grade"] == "3"
    )

    first_wave_output = read_output_files(
        run_reports_in_waves(
            inputs, str(tmp_path / "waves"), AS_OF, job="daily", waves=2, stop_after=1
        )
    )
    assert len(first_wave_output) == 5 and first_wave_output == {
        key: rows for key, rows in batch_output.items() if key[0] == "narrow"
    }
    assert (
        read_output_files(
            run_reports_in_waves(
                inputs, str(tmp_path / "waves"), AS_OF, job="daily", waves=1
            )
        )
        == batch_output
    )


def test_run_resumes_after_ledger_append_failure(spark, tmp_path, monkeypatch):
    inputs = make_small_inputs(spark, tmp_path / "in", a=TEAM, b=None, c=TEAM)

    def run_job(**options) -> ReportStore:
        return run_reports_in_waves(
            inputs, str(tmp_path / "out"), AS_OF, job="daily", waves=2, **options
        )

    def raise_connection_error(*args, **kwargs) -> None:
        raise ConnectionError

    store = run_job(stop_after=1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StoredTable, "append", raise_connection_error)
        run_job()
    assert set(values(store.read("waterfall"), "tenant_id")) == {("a",)}

    run_job()
    run_job()
    assert values(store.ledger(), "tenant_id", "status", "attempt") == [
        ("a", "published", 1),
        ("b", "unreadable", 1),
        ("c", "published", 2),
    ]
    assert values(store.read("waterfall").groupBy("tenant_id").count()) == [
        ("a", 4),
        ("c", 4),
    ]
    assert len(list(Path(store.root).glob("runs/*/waterfall/*/tenant_id=a"))) == 1
    assert store.superseded_folders().count() == 1
