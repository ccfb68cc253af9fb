"""Queries that replay historical data through each streaming job in arrival order and return its output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtally.plans.common import AS_OF, load_days, month_to_date, read_table
from fieldtally.sources.arrivals import quantile_boundaries
from fieldtally.sources.inputs import ACTIVITY_TABLES
from fieldtally.streaming.camp_sessions import CampSessions
from fieldtally.streaming.daily_activity import DailyActivity
from fieldtally.streaming.doctor_metrics import DoctorMetricsStream
from fieldtally.streaming.ingest import DeviceUploads, RosterUploads
from fieldtally.streaming.manager_board import ManagerBoard
from fieldtally.streaming.queries import replay
from fieldtally.streaming.quota_notices import QuotaNotices
from fieldtally.workspace import new_temp_path

_REPLAY_BATCHES = 3


def stream_test_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and deduplicate valid test records, and quarantine invalid uploads."""
    return _replay_stream(DeviceUploads, spark, folder)


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily counts of uploads, tests, employees and camps for each tenant."""
    return _replay_stream(DailyActivity, spark, folder)


def stream_quota_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Emit the date on which each employee reaches their monthly quota, and any later corrections."""
    return _replay_stream(QuotaNotices, spark, folder)


def stream_camp_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each employee's tests."""
    return _replay_stream(CampSessions, spark, folder)


def stream_roster_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each uploaded roster document into employee records."""
    return _replay_stream(RosterUploads, spark, folder, "roster_files", "updated_ts")


def stream_doctor_metrics(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Maintain month-to-date doctor metrics from the test and prescription streams."""
    data = month_to_date(spark, folder, as_of)
    job = DoctorMetricsStream(data, new_temp_path(spark, "stream"))
    tables = {name: data.inputs.read(name) for name in ACTIVITY_TABLES}
    replay(tables, "synced_ts", load_days(as_of)[: _REPLAY_BATCHES - 1], job.start)
    return job.read()


def stream_manager_execution(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Track each manager's month-to-date camp count against quota."""
    data = month_to_date(spark, folder, as_of)
    job = ManagerBoard(data, new_temp_path(spark, "stream"))
    tables = {"user_tests": data.inputs.read("user_tests")}
    replay(tables, "synced_ts", load_days(as_of)[: _REPLAY_BATCHES - 1], job.start)
    return job.read()


def _replay_stream(
    job_type: type,
    spark: SparkSession,
    folder: str,
    table: str = "user_tests",
    arrival_column: str = "synced_ts",
) -> DataFrame:
    job = job_type(spark, new_temp_path(spark, "stream"))
    df = read_table(spark, folder, table)
    replay(
        {table: df},
        arrival_column,
        quantile_boundaries(df, arrival_column, _REPLAY_BATCHES),
        job.start,
    )
    return job.read()
