"""Tests for the test and prescription metrics, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

from fieldtally import FieldData, Inputs, Period
from fieldtally.plans import activity
from fieldtally.plans.common import month_to_date
from tests.support import form, tenant, make_upload, values, write_inputs

COUNT_COLUMNS = ("doc_total_camps", "total_tests", "total_rx", "total_strips")


def test_bookings_with_equal_counts_merge_only_when_tenant_tracks_product(
    spark, tmp_path
):
    tenants = ("with", "without")
    entries = {"a": "3|30", "b": "4|40"}
    folder = write_inputs(
        tmp_path,
        tenant_config=[tenant("with"), tenant("without", product_key=" ")],
        user_tests=[
            make_upload(o + n, o_id=o, tenant_id=t)
            for t in tenants
            for o in "ab"
            for n in "12"
        ],
        rx=[
            form(entry, o_id=o, tenant_id=t)
            for t in tenants
            for o, entry in entries.items()
        ],
    )
    assert values(
        activity.doctor_metrics(spark, folder), "tenant_id", *COUNT_COLUMNS
    ) == [
        ("with", 1, 2, 7, 70),
        ("without", 1, 2, 0, 0),
        ("without", 1, 2, 0, 0),
    ]


def test_shared_booking_credits_each_doctor_and_unmatched_rx_is_dropped(
    spark, tmp_path
):
    folder = write_inputs(
        tmp_path,
        registry=[{"tenant_id": "t"}] * 2,
        user_tests=[
            make_upload("1", doctor_id="a"),
            make_upload("2", doctor_id="b"),
            make_upload("3", doctor_id="c", o_id=None),
        ],
        rx=[form("5|1"), form("9|9", o_id="other"), form("9|9", o_id=None)],
    )
    data = month_to_date(spark, folder)
    assert values(data.doctor_metrics, "doctor_id", "total_rx") == [
        ("a", 5),
        ("b", 5),
        ("c", 0),
    ]
    assert values(data.employee_totals, "total_camps") == [(3,)]


def test_period_determines_which_days_count_as_camps(spark, tmp_path):
    timestamps = [
        datetime(2025, 5, 24, 9),
        datetime(2025, 6, 24),
        datetime(2025, 6, 24, 9),
    ]
    tests = [make_upload(str(i), camp_ts=ts) for i, ts in enumerate(timestamps)]
    inputs = Inputs.from_folder(spark, write_inputs(tmp_path, user_tests=tests))

    def count_camps_and_tests(period: Period) -> list[tuple]:
        return values(FieldData(inputs, period).visits, "total_camps", "total_tests")

    assert count_camps_and_tests(Period.month_to_date(date(2025, 6, 24))) == [(1, 1)]
    assert count_camps_and_tests(Period.month_to_date(datetime(2025, 6, 24, 23))) == [
        (1, 2)
    ]
    assert count_camps_and_tests(
        Period.whole_months(date(2025, 5, 1), date(2025, 6, 1))
    ) == [(2, 3)]
