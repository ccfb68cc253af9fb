"""Tests for the command-line interface."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from fieldtally import ReportStore
from fieldtally.cli import main
from fieldtally.jobs.live_metrics import LiveMetrics
from fieldtally.jobs.month_close import corrections_table
from fieldtally.jobs.roster_history import RosterHistory
from fieldtally.session import changed_settings
from fieldtally.sources.source import SchemaMismatchError
from fieldtally.streaming.daily_activity import DailyActivity
from tests.support import (
    make_roster_document,
    make_employee,
    tenant,
    make_upload,
    values,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner for three small tenants and restore the session settings on teardown."""
    employees = [make_employee("e", "M", "MR", "A", "R", "S")]
    folder = write_inputs(
        tmp_path / "in",
        tenant_config=[
            tenant("t", tenant_name="Acme, Inc."),
            tenant("lost"),
            tenant("other", roster_path="t.json"),
        ],
        roster=employees,
        roster_files=[make_roster_document("t.json", employees)],
        user_tests=[make_upload("1"), make_upload("2", day=30)],
    )
    time_zone_key = "spark.sql.session.timeZone"
    with changed_settings(spark, {time_zone_key: spark.conf.get(time_zone_key)}):
        yield lambda *args: main(
            [*map(str, args), "--data", folder, "--as-of", "2025-06-24"]
        )


def test_report_from_extract_for_selected_tenants(spark, run, tmp_path, capsys):
    extract_dir = tmp_path / "extract"
    reports_dir = tmp_path / "reports"
    run("extract", "--output", extract_dir)
    tenant_args = ("--tenant", "t", "--tenant", "lost")
    run(
        "report",
        "--output",
        reports_dir,
        "--from-extract",
        extract_dir,
        "--format",
        "csv",
        *tenant_args,
    )
    reps_df = (
        ReportStore(spark, str(reports_dir))
        .read("waterfall")
        .filter("designation = 'mr'")
    )
    assert values(reps_df, "tenant_id", "total_camps") == [("t", 1)]
    assert "missing" in capsys.readouterr().out

    main(["locate", "--output", str(reports_dir), "--tenant", "t"])
    locations = list(csv.DictReader(capsys.readouterr().out.splitlines()))
    assert [row["table_name"] for row in locations] == [
        "employee_doctor",
        "sections",
        "waterfall",
    ]
    assert all(
        row["tenant_name"] == "Acme, Inc." and any(Path(row["folder"]).rglob("*.csv"))
        for row in locations
    )


def test_report_from_bookings_then_refresh(spark, run, tmp_path, capsys):
    bookings_dir = tmp_path / "bookings"
    reports_dir = tmp_path / "reports"
    run("extract-bookings", "--output", bookings_dir, "--buckets", 2)
    run(
        "report",
        "--output",
        reports_dir,
        "--from-bookings",
        bookings_dir,
        "--tenant",
        "t",
    )
    assert values(
        ReportStore(spark, str(reports_dir)).current(), "tenant_id", "rep_camps"
    ) == [("t", 1)]

    source = {
        "location": str(tmp_path / "in" / "user_tests.parquet"),
        "time_index": str(tmp_path / "index"),
    }
    (sources_path := tmp_path / "sources.json").write_text(
        json.dumps({"user_tests": source})
    )
    run("index-files", "--sources", sources_path)
    capsys.readouterr()
    run("refresh", "--output", reports_dir, "--sources", sources_path)
    log_rows = csv.DictReader(capsys.readouterr().out.splitlines())
    actions = {row["tenant_id"]: row["action"] for row in log_rows}
    assert actions == {"lost": "failed", "other": "built", "t": "built"}


def test_every_failed_tenant_is_printed(run, tmp_path, capsys):
    failed_ids = [f"lost-{i:02d}" for i in range(60)]
    write_inputs(tmp_path / "in", tenant_config=list(map(tenant, failed_ids)))
    run("report", "--output", tmp_path / "reports")
    assert [
        row["tenant_id"] for row in csv.DictReader(capsys.readouterr().out.splitlines())
    ] == failed_ids


@pytest.mark.parametrize(
    "words",
    [
        "report",
        "sections",
        "flat-report",
        "history --first-month 2025-06 --last-month 2025-06",
    ],
)
def test_missing_source_column_prevents_publishing(run, tmp_path, words):
    sources_path = tmp_path / "sources.json"
    sources_path.write_text(
        json.dumps({"user_tests": {"location": str(tmp_path / "in" / "rx.parquet")}})
    )
    with pytest.raises(SchemaMismatchError, match="status_code is missing"):
        run(*words.split(), "--output", tmp_path / "reports", "--sources", sources_path)
    assert not (tmp_path / "reports").exists()


def test_queries_and_listings_are_printed_or_written(spark, run, tmp_path, capsys):
    run("list-rosters")
    assert "t.json" in capsys.readouterr().out
    run("query", "employee_totals", "--output", tmp_path / "totals")
    assert values(spark.read.parquet(str(tmp_path / "totals"))) == [("t", "e", 1, 1, 1)]
    run("query", "approx_monthly_reach", "--side-output", tmp_path / "sketches")
    assert any((tmp_path / "sketches").rglob("*.parquet"))


def test_update_metrics_covers_full_month(spark, run, tmp_path):
    run("update-metrics", "--output", tmp_path / "metrics", "--load", "first")
    assert values(
        LiveMetrics(spark, str(tmp_path / "metrics")).read(), "total_tests"
    ) == [(2,)]


def test_stream_reads_location_from_sources_file(spark, run, tmp_path):
    source = {
        "location": str(tmp_path / "in"),
        "options": {"pathGlobFilter": "user_tests*"},
    }
    sources_path = tmp_path / "sources.json"
    sources_path.write_text(json.dumps({"user_tests": source}))
    run(
        "stream",
        "daily-activity",
        "--output",
        tmp_path / "daily",
        "--sources",
        sources_path,
    )
    assert values(DailyActivity(spark, str(tmp_path / "daily")).read(), "tests") == [
        (1,),
        (1,),
    ]


@pytest.mark.parametrize(
    "words",
    [
        "sections",
        "flat-report",
        "history --first-month 2025-05 --last-month 2025-06",
        "month-end-history --first-month 2025-06 --last-month 2025-06",
        "load-rosters",
        "sync-roster",
        "upsert-tests --load first",
    ],
)
def test_command_writes_parquet_output(run, tmp_path, words):
    run(*words.split(), "--output", tmp_path / "out")
    assert any((tmp_path / "out").rglob("*.parquet"))


def test_input_arguments_are_required():
    with pytest.raises(SystemExit):
        main(["list-rosters"])


def test_hand_over_then_filter_catalogue_by_tenant(run, tmp_path, capsys):
    output_dir = tmp_path / "delivered"
    run("hand-over", "--output", output_dir)
    assert "lost,,missing" in capsys.readouterr().out
    main(["catalogue", "--output", str(output_dir), "--tenant", "t"])
    catalogue_rows = list(csv.DictReader(capsys.readouterr().out.splitlines()))
    assert {row["report_name"] for row in catalogue_rows} == {
        "Acme, Inc._employee_doctor_report"
    }
    assert all(
        (output_dir / row["location"].partition("#")[0]).is_file()
        for row in catalogue_rows
    )


def test_close_and_roster_history(spark, run, tmp_path):
    run(
        "close",
        "--output",
        tmp_path / "closed",
        "--first-month",
        "2025-06",
        "--last-month",
        "2025-06",
    )
    corrections_df = corrections_table(spark, str(tmp_path / "closed")).read()
    assert values(corrections_df, "emp_id", "reported_camps", "final_camps") == [
        ("e", 1, 2)
    ]
    run("roster-history", "--output", tmp_path / "history")
    versions_df = RosterHistory(spark, str(tmp_path / "history")).versions.read()
    assert values(versions_df, "tenant_id", "emp_id") == [("other", "e"), ("t", "e")]
