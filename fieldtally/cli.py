"""Run the field-activity reports, and the jobs around them, from the command line."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from fieldtally.field_data import FieldData
from fieldtally.jobs.booking_extract import BookingExtract
from fieldtally.jobs.extract import ActivityExtract
from fieldtally.jobs.handouts import export_flat_report, publish_sections
from fieldtally.jobs.handover import Handover
from fieldtally.jobs.history import MonthEndHistory, backfill_history
from fieldtally.jobs.latest_tests import LatestTests
from fieldtally.jobs.live_metrics import LiveMetrics
from fieldtally.jobs.month_close import close_months
from fieldtally.jobs.refresh import ReportRefresh
from fieldtally.jobs.report_run import run_reports, run_reports_in_waves
from fieldtally.jobs.roster_history import RosterHistory
from fieldtally.jobs.rosters import RosterSnapshot, SyncedRoster
from fieldtally.period import Period
from fieldtally.plans.catalog import NAMED_QUERIES
from fieldtally.policy import POLICIES
from fieldtally.session import build_session
from fieldtally.sinks.report_layout import FILE_FORMATS
from fieldtally.sinks.report_store import ReportStore
from fieldtally.sources.inputs import ACTIVITY_TABLES, Inputs
from fieldtally.sources.roster_documents import DOCUMENT_SUFFIX, list_documents
from fieldtally.streaming.camp_sessions import CampSessions
from fieldtally.streaming.daily_activity import DailyActivity
from fieldtally.streaming.doctor_metrics import DoctorMetricsStream
from fieldtally.streaming.ingest import DeviceUploads, RosterUploads
from fieldtally.streaming.manager_board import ManagerBoard
from fieldtally.streaming.quota_notices import QuotaNotices

Command = Callable[[FieldData, argparse.Namespace], None]

# Each streaming job with the input tables it reads as streams.
_STREAMS = {
    "test-ingest": (DeviceUploads, ["user_tests"]),
    "roster-uploads": (RosterUploads, ["roster_files"]),
    "daily-activity": (DailyActivity, ["user_tests"]),
    "quota-notices": (QuotaNotices, ["user_tests"]),
    "camp-sessions": (CampSessions, ["user_tests"]),
}
# These follow one period for the listed tenants.
_PERIOD_STREAMS = {
    "doctor-metrics": (DoctorMetricsStream, ACTIVITY_TABLES),
    "manager-board": (ManagerBoard, ["user_tests"]),
}


def report(data: FieldData, args: argparse.Namespace) -> None:
    """Publish the month-to-date reports and list the tenants whose roster failed."""
    inputs = data.inputs
    if args.only_policy:
        inputs = inputs.for_policy(POLICIES[args.only_policy])
    if args.from_extract:
        inputs = ActivityExtract(inputs.spark, args.from_extract).feed(
            inputs, data.period
        )
    options = {
        "policy": POLICIES.get(args.as_policy),
        "file_format": args.format,
        "stored_roster": args.stored_roster,
        "bookings": args.from_bookings
        and BookingExtract(inputs.spark, args.from_bookings),
    }
    if args.job:
        waves = {"job": args.job, "waves": args.waves, "stop_after": args.stop_after}
        store = run_reports_in_waves(
            inputs, args.output, args.as_of, **waves, **options
        )
    else:
        store = run_reports(inputs, args.output, args.as_of, **options)
    _print_csv(store.failures().orderBy("tenant_id"))


def refresh(data: FieldData, args: argparse.Namespace) -> None:
    """Rebuild only the reports whose inputs have changed, and list what was done with each tenant."""
    logged = ReportRefresh(data.inputs.spark, args.output, args.format).run(
        data.inputs, args.as_of
    )
    _print_csv(logged.orderBy("tenant_id"))


def locate(data: FieldData, args: argparse.Namespace) -> None:
    """List each tenant's name and the folders of its current report."""
    store = ReportStore(data.inputs.spark, args.output)
    if args.superseded:
        sys.stdout.writelines(
            f"{row.folder}\n" for row in store.superseded_folders().toLocalIterator()
        )
    else:
        _print_csv(store.locations(args.tenant).orderBy("tenant_id", "table_name"))


def hand_over(data: FieldData, args: argparse.Namespace) -> None:
    """Deliver each tenant's report as a workbook and list the tenants whose roster failed."""
    handover = Handover(data.inputs.spark, args.output)
    handover.deliver(data.inputs, args.as_of)
    _print_csv(handover.failures().orderBy("tenant_id"))


def catalogue(data: FieldData, args: argparse.Namespace) -> None:
    """List the name of each delivered report and where its sheets are."""
    sheets = Handover(data.inputs.spark, args.output).catalogue(args.tenant)
    _print_csv(sheets.orderBy("tenant_id", "sheet_no"))


def sections(data: FieldData, args: argparse.Namespace) -> None:
    """Publish only the extracts for regional managers."""
    publish_sections(data, args.output, args.format)


def flat_report(data: FieldData, args: argparse.Namespace) -> None:
    """Write each tenant's employees with their attributes and doctor slots flat, and print the folder."""
    print(export_flat_report(data, args.output, args.format))


def history(data: FieldData, args: argparse.Namespace) -> None:
    """Rebuild whole months of the waterfall history."""
    backfill_history(data.inputs, args.output, args.first_month, args.last_month)


def month_end_history(data: FieldData, args: argparse.Namespace) -> None:
    """Rebuild whole months with the roster of each one's last day, and list the unreadable uploads."""
    months = MonthEndHistory(data.inputs.spark, args.output)
    months.rebuild(data.inputs, args.first_month, args.last_month)
    _print_csv(months.ignored.read().orderBy("tenant_id", "object_path", "updated_ts"))


def close(data: FieldData, args: argparse.Namespace) -> None:
    """Write whose final figures differ from the last report of each month."""
    close_months(data.inputs, args.output, args.first_month, args.last_month)


def extract(data: FieldData, args: argparse.Namespace) -> None:
    """Copy the month's reportable activity into storage by day."""
    ActivityExtract(data.inputs.spark, args.output).refresh(data.inputs, data.period)


def extract_bookings(data: FieldData, args: argparse.Namespace) -> None:
    """Store the month's reportable activity in buckets by booking, which reports need not shuffle."""
    BookingExtract(data.inputs.spark, args.output).refresh(data, args.buckets)


def index_files(data: FieldData, args: argparse.Namespace) -> None:
    """Note which times the new files hold of each source that has a time_index."""
    indexed = [source for source in data.inputs.tables.values() if source.time_index]
    if not indexed:
        raise SystemExit("no table in --sources has a time_index")
    for source in indexed:
        source.update_index(data.inputs.spark)


def list_rosters(data: FieldData, args: argparse.Namespace) -> None:
    """List the documents in the roster store."""
    _write_or_print(
        list_documents(data.inputs.roster_store(), args.suffix), args.output
    )


def load_rosters(data: FieldData, args: argparse.Namespace) -> None:
    """Store the employees of the roster documents, and set unreadable documents aside."""
    RosterSnapshot(data.inputs.spark, args.output).load(data.roster_documents)


def sync_roster(data: FieldData, args: argparse.Namespace) -> None:
    """Merge the roster documents into a stored roster."""
    roster = SyncedRoster(data.inputs.spark, args.output)
    roster.start_from(data.inputs.read("roster"))
    roster.merge(data.roster_documents)


def roster_history(data: FieldData, args: argparse.Namespace) -> None:
    """Record what the roster documents change in a history with effective dates."""
    RosterHistory(data.inputs.spark, args.output).update(data)


def upsert_tests(data: FieldData, args: argparse.Namespace) -> None:
    """Apply the given tests, as one load, to the table of each test's current row."""
    LatestTests(data.inputs.spark, args.output).apply(
        args.load, data.inputs.read("user_tests")
    )


def update_metrics(data: FieldData, args: argparse.Namespace) -> None:
    """Apply the given activity, as one load, to the stored doctor metrics of the whole month."""
    LiveMetrics(data.inputs.spark, args.output).apply(
        args.load, _extend_to_month_end(data)
    )


def stream(data: FieldData, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in its input folders."""
    if args.name in _PERIOD_STREAMS:
        job_type, tables = _PERIOD_STREAMS[args.name]
        job = job_type(_extend_to_month_end(data), args.output)
    else:
        job_type, tables = _STREAMS[args.name]
        job = job_type(data.inputs.spark, args.output)
    job.start(
        *map(data.inputs.stream, tables), interval=args.interval
    ).awaitTermination()


def query(data: FieldData, args: argparse.Namespace) -> None:
    """Run a named query on the tables in the --data folder."""
    if not args.data or args.sources:
        raise SystemExit(
            "a named query reads its tables from --data, not from --sources"
        )
    run = NAMED_QUERIES[args.name]
    accepted = inspect.signature(run).parameters
    if args.side_output and "output" not in accepted:
        raise SystemExit(f"{args.name} keeps nothing beside its result")
    options = {"as_of": data.period.last_day, "output": args.side_output}
    given = {name: value for name, value in options.items() if name in accepted}
    _write_or_print(run(data.inputs.spark, args.data, **given), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, needs_output: bool = True, by_tenant: bool = False
    ) -> Callable[..., argparse.Action]:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command, tenant=None)
        sub.add_argument(
            "--data", help="folder with the input tables as <name>.parquet"
        )
        sub.add_argument(
            "--sources", help="JSON file that says where input tables live"
        )
        sub.add_argument("--output", required=needs_output, help="folder to write to")
        sub.add_argument(
            "--as-of", type=_moment, help="date or time to report up to (today)"
        )
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        if by_tenant:
            sub.add_argument(
                "--tenant", action="append", help="only this tenant; can be repeated"
            )
        return sub.add_argument

    option = add(report, by_tenant=True)
    option("--format", choices=FILE_FORMATS, default="parquet")
    option(
        "--only-policy",
        choices=POLICIES,
        help="only the tenants that follow this policy",
    )
    option(
        "--as-policy", choices=POLICIES, help="report every tenant under this policy"
    )
    option(
        "--stored-roster",
        action="store_true",
        help="use the roster table, not the documents",
    )
    option(
        "--from-extract", help="read activity from this output of the extract command"
    )
    option(
        "--from-bookings",
        help="read activity from this output of the extract-bookings command",
    )
    option("--job", help="publish in waves and keep the progress under this name")
    option("--waves", type=int, default=4, help="with --job: the number of waves")
    option("--stop-after", type=int, help="with --job: stop after this many waves")

    for command in (refresh, sections, flat_report):
        add(command, by_tenant=True)(
            "--format", choices=FILE_FORMATS, default="parquet"
        )
    add(locate, by_tenant=True)(
        "--superseded", action="store_true", help="list what can be removed instead"
    )

    add(hand_over, by_tenant=True)
    add(catalogue, by_tenant=True)

    for command in (history, month_end_history, close):
        option = add(command)
        option("--first-month", type=_month, required=True, metavar="YYYY-MM")
        option("--last-month", type=_month, required=True, metavar="YYYY-MM")

    add(extract)
    add(extract_bookings)(
        "--buckets", type=int, help="one for every 100 to 500 MB of tests"
    )
    add(index_files, needs_output=False)
    add(list_rosters, needs_output=False)("--suffix", default=DOCUMENT_SUFFIX)
    add(load_rosters)
    add(sync_roster)
    add(roster_history)
    for command in (upsert_tests, update_metrics):
        add(command)(
            "--load", required=True, help="name of the load; each is applied once"
        )

    option = add(stream)
    option("name", choices=[*_STREAMS, *_PERIOD_STREAMS])
    option(
        "--interval", help="keep running with a batch this often, such as '1 minute'"
    )

    option = add(query, needs_output=False)
    option("name", choices=sorted(NAMED_QUERIES), metavar="NAME")
    option(
        "--side-output",
        help="folder for what the query keeps, such as a model or workbooks",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if not (args.data or args.sources or args.command in (locate, catalogue)):
        parser.error("say where the input tables are with --data, --sources or both")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fieldtally").setLevel(logging.INFO)

    spark = build_session(args.master)
    inputs = Inputs.from_folder(spark, args.data) if args.data else Inputs(spark, {})
    if args.sources:
        inputs = inputs.with_settings(args.sources)
    if args.tenant:
        inputs = inputs.for_tenants(args.tenant)
    args.command(FieldData(inputs, Period.month_to_date(args.as_of)), args)


def _moment(text: str) -> date:
    return datetime.fromisoformat(text) if ":" in text else date.fromisoformat(text)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _extend_to_month_end(data: FieldData) -> FieldData:
    """State that outlives a run must take in the days still to come."""
    return FieldData(data.inputs, Period.whole_months(data.period.first_day))


def _print_csv(rows: DataFrame) -> None:
    """All rows as CSV, fetched one partition at a time."""
    out = csv.writer(sys.stdout, lineterminator="\n")
    out.writerow(rows.columns)
    out.writerows(rows.toLocalIterator())


def _write_or_print(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _print_csv(rows)
