"""Micro-batch tests for the streaming jobs: late data, duplicates and restarts."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldtally import Source
from fieldtally.plans.common import month_to_date
from fieldtally.schemas import INPUT_TABLES
from fieldtally.session import changed_settings
from fieldtally.sinks.clustering import bucket_pruning_filter
from fieldtally.streaming.camp_sessions import CampSessions
from fieldtally.streaming.daily_activity import DailyActivity
from fieldtally.streaming.doctor_metrics import DoctorMetricsStream
from fieldtally.streaming.ingest import DeviceUploads, RosterUploads
from fieldtally.streaming.manager_board import ManagerBoard
from fieldtally.streaming.quota_notices import QuotaNotices
from tests.support import (
    make_arrow_table,
    form,
    make_employee,
    make_stored_object,
    make_upload,
    values,
    write_inputs,
)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write one input file per non-empty table, then run the job until all available data is processed."""
    file_counter = count()

    def run(job, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    make_arrow_table(name, rows),
                    tmp_path / name / f"{next(file_counter)}.parquet",
                )
        streams = (
            Source(str(tmp_path / name)).stream(spark, INPUT_TABLES[name])
            for name in tables
        )
        job.start(*streams).awaitTermination()

    return run


@pytest.fixture
def deliver_and_die(deliver, monkeypatch):
    """Like `deliver`, but inject a failure immediately after the job writes the batch."""

    def raise_connection_error(load: str) -> None:
        raise ConnectionError

    def run(job, **tables: list[dict]) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ConnectionError"
        ):
            patch.setattr(job, "_follow_up", raise_connection_error)
            deliver(job, **tables)

    return run


def test_deduplicates_resent_records_regardless_of_lateness(spark, root, deliver):
    job = DeviceUploads(spark, root)
    deliver(
        job,
        user_tests=[
            make_upload("1"),
            make_upload("2", status_code=None),
            make_upload("3", camp_ts=None),
        ],
    )
    deliver(
        job,
        user_tests=[
            make_upload("1", synced_ts=datetime(2030, 1, 1)),
            make_upload("1", is_deleted=1),
        ],
    )
    assert values(job.read(), "test_id") == [("1",)]
    expected_reasons = [("1", "deleted"), ("2", "bad_status"), ("3", "no_date")]
    assert values(job.quarantine(), "test_id", "reason") == expected_reasons


def test_state_store_defaults_to_rocksdb_unless_configured(spark, root, deliver):
    def run_and_read_offset_log(job) -> str:
        deliver(job, user_tests=[make_upload("1")])
        return Path(job.root, "checkpoint", "offsets", "0").read_text()

    provider_key = "spark.sql.streaming.stateStore.providerClass"
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    assert "RocksDBStateStoreProvider" in run_and_read_offset_log(
        DailyActivity(spark, f"{root}/default")
    )
    assert spark.conf.get(provider_key, None) is None
    with changed_settings(spark, {provider_key: hdfs_provider}):
        assert hdfs_provider in run_and_read_offset_log(
            DailyActivity(spark, f"{root}/chosen")
        )


def test_unreadable_roster_is_quarantined_without_failing_stream(spark, root, deliver):
    job = RosterUploads(spark, root)
    # The documents in the first batch are intentionally malformed.
    deliver(
        job,
        roster_files=[
            make_stored_object("a.json", "[]"),
            make_stored_object("b.txt", "{"),
        ],
    )
    body = '{"01": {"mr_name": "Training"}, "2": {}, "01": {"mr_name": "M"}, "2": {"mr_name": "Training"}}'
    deliver(
        job,
        roster_files=[
            make_stored_object("c.json", body),
            make_stored_object("d.json", "{}"),
        ],
    )
    assert values(job.read(), "object_path", "emp_id", "mr_name") == [
        ("c.json", "01", "M")
    ]
    assert values(job.quarantine()) == [("a.json", "[]")]


def test_daily_counts_are_idempotent_on_batch_replay(
    spark, root, deliver, deliver_and_die
):
    job = DailyActivity(spark, root)
    deliver_and_die(
        job, user_tests=[make_upload("1"), make_upload("2", is_deleted=None)]
    )
    deliver(job, user_tests=[make_upload("1"), make_upload(None, emp_id=None)])
    assert values(job.read(), "uploads", "rejected", "tests", "employees", "camps") == [
        (4, 1, 1, 1, 2)
    ]


def test_recomputes_only_affected_days_without_state_store(spark, root, deliver):
    job = DailyActivity(spark, root)
    deliver(
        job,
        user_tests=[
            make_upload("1"),
            make_upload("2", day=3),
            make_upload("3", day=4, status_code=500),
        ],
    )
    deliver(
        job,
        user_tests=[
            make_upload("1", emp_id="f"),
            make_upload(None, emp_id=None, doctor_id=None, o_id=None),
        ],
    )
    assert values(job.read().drop("tenant_id")) == [
        (date(2025, 6, 2), 3, 0, 1, 2, 3),
        (date(2025, 6, 3), 1, 0, 1, 1, 1),
        (date(2025, 6, 4), 1, 1, 0, 0, 0),
    ]
    assert pq.read_table(next(Path(root, "days").glob("*batch-1"))).num_rows == 1
    assert not Path(root, "checkpoint", "state").exists()


def test_bucket_pruning_uses_single_range_for_widely_distributed_keys(spark):
    keys_df = spark.range(20_000).selectExpr("string(id) AS tenant_id")
    assert str(bucket_pruning_filter(keys_df, ["tenant_id"])).count("_bucket") == 2
    assert (
        str(bucket_pruning_filter(keys_df.limit(3), ["tenant_id"])).count("_bucket")
        == 6
    )


def test_late_camp_corrects_quota_notice(spark, root, deliver, deliver_and_die):
    job = QuotaNotices(spark, root)
    deliver(job, user_tests=[make_upload("1", day) for day in (5, 6, 6, 7)])
    deliver_and_die(job, user_tests=[make_upload("1", 9)])
    deliver(job, user_tests=[make_upload("1", 20), make_upload("2", 5)])
    deliver(job, user_tests=[make_upload("1", 7, doctor_id=None)])
    assert values(job.notices(), "load", "kind", "reached_day") == [
        ("batch-1", "reached", date(2025, 6, 9)),
        ("batch-3", "corrected", date(2025, 6, 7)),
    ]
    assert values(job.read(), "reached_day") == [(date(2025, 6, 7),)]


def test_late_event_merges_sessions_across_month_boundary(
    spark, root, deliver, deliver_and_die
):
    start_ts = datetime(2025, 5, 31, 22, 30)
    late_ts = datetime(2025, 5, 31, 23, 30)
    end_ts = datetime(2025, 6, 1, 0, 30)
    next_session_ts = datetime(2025, 6, 1, 1, 30, 0, 1)
    job = CampSessions(spark, root)
    deliver(
        job,
        user_tests=[
            make_upload("1", camp_ts=ts) for ts in (start_ts, end_ts, next_session_ts)
        ],
    )
    assert job.read().count() == 3
    deliver_and_die(
        job,
        user_tests=[
            make_upload("2", camp_ts=late_ts),
            make_upload("3", camp_ts=datetime(2025, 6, 1)),
        ],
    )
    deliver(job, user_tests=[])
    assert values(job.read(), "session_start", "session_end", "tests") == [
        (start_ts, end_ts, 2),
        (next_session_ts, next_session_ts, 1),
    ]


def test_readings_are_joined_once_and_late_event_updates_session_start(
    spark, root, deliver, capsys
):
    earlier_ts, initial_ts, later_ts = (
        datetime(2025, 6, 2, 10, minute) for minute in (5, 20, 40)
    )
    job = CampSessions(spark, root)
    deliver(
        job,
        user_tests=[
            make_upload("1", camp_ts=initial_ts, emp_id=emp_id) for emp_id in "ab"
        ],
    )
    late_events = [("1", initial_ts, "a"), ("2", later_ts, "a"), ("2", earlier_ts, "b")]
    deliver(
        job,
        user_tests=[
            make_upload(test_id, camp_ts=ts, emp_id=emp_id)
            for test_id, ts, emp_id in late_events
        ],
    )
    assert values(job.read().drop("tenant_id")) == [
        ("a", initial_ts, later_ts, 2),
        ("b", earlier_ts, initial_ts, 2),
    ]
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job._with_tests(job.read().drop("tests")).explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 1


def test_manager_board_totals_decrease_when_bookings_merge(
    spark, tmp_path, root, deliver, deliver_and_die
):
    roster = [
        make_employee("e", "M", "MR", "A"),
        make_employee("a", "A", "ABM", "A"),
        make_employee("b", None, "ABM", "B"),
    ]
    job = ManagerBoard(
        month_to_date(spark, write_inputs(tmp_path / "in", roster=roster)), root
    )
    deliver(
        job,
        user_tests=[
            make_upload("1", o_id="x"),
            make_upload("2", o_id="x"),
            make_upload("3", o_id="y"),
        ],
    )
    assert values(job.read(), "emp_id", "total_camps", "execution_percent") == [
        ("a", 2, 50),
        ("b", 0, 0),
    ]
    deliver_and_die(
        job, user_tests=[make_upload("3", o_id="y"), make_upload("4", o_id="y")]
    )
    deliver(job, user_tests=[])
    assert values(job.read(), "emp_id", "total_camps", "execution_percent") == [
        ("a", 1, 25),
        ("b", 0, 0),
    ]


def test_prescriptions_are_counted_regardless_of_arrival_order(
    spark, tmp_path, root, deliver, deliver_and_die
):
    job = DoctorMetricsStream(month_to_date(spark, write_inputs(tmp_path / "in")), root)
    deliver_and_die(job, user_tests=[], rx=[form("3|30")])
    deliver(job, user_tests=[make_upload("1")], rx=[])
    deliver(job, user_tests=[make_upload("1")], rx=[form("3|30")])
    assert values(job.read(), "total_tests", "total_rx", "total_strips") == [(1, 6, 60)]
