"""Queries that ingest, validate and store the input data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtally.field_data import FieldData
from fieldtally.jobs.booking_extract import BookingExtract
from fieldtally.jobs.extract import ActivityExtract
from fieldtally.jobs.latest_tests import LatestTests
from fieldtally.jobs.live_metrics import LiveMetrics
from fieldtally.jobs.roster_history import RosterHistory
from fieldtally.jobs.rosters import RosterSnapshot, SyncedRoster
from fieldtally.operators.activity import distinct_camps
from fieldtally.operators.roster import clean_roster, diff_rosters
from fieldtally.operators.tenants import scope_to_tenants, tenant_settings
from fieldtally.plans.common import AS_OF, load_days, month_to_date, read_table
from fieldtally.sources.arrivals import format_date_range, split_date_ranges
from fieldtally.sources.inputs import Inputs
from fieldtally.sources.roster_documents import (
    DOCUMENT_SUFFIX,
    RosterDocuments,
    list_documents,
)
from fieldtally.workspace import new_temp_path


def tenant_config_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tenant config and normalize it into per-tenant report settings."""
    data = month_to_date(spark, folder)
    return tenant_settings(data.tenants, data.inputs.read("registry"))


def roster_file_listing(
    spark: SparkSession, folder: str, suffix: str = DOCUMENT_SUFFIX
) -> DataFrame:
    """List the objects in the roster store that can be configured as a tenant's roster."""
    return list_documents(Inputs.from_folder(spark, folder).roster_store(), suffix)


def roster_document_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the employees from each tenant's roster documents, quarantining unreadable documents."""
    snapshot = RosterSnapshot(spark, new_temp_path(spark, "rosters"))
    snapshot.load(month_to_date(spark, folder).roster_documents)
    return snapshot.employees.read()


def roster_load_in_pieces(
    spark: SparkSession, folder: str, piece_bytes: int = 8 << 10
) -> DataFrame:
    """Load the same employees as `roster_document_load`, splitting all but the smallest documents across tasks."""
    data = month_to_date(spark, folder)
    documents = RosterDocuments(data.tenants, data.inputs.roster_store(), piece_bytes)
    return documents.ordered_employees().drop("policy")


def roster_document_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each tenant's documents are present, readable and complete enough for reporting."""
    return month_to_date(spark, folder).roster_documents.validation()


def roster_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the attributes in each tenant's documents by JSON type."""
    return month_to_date(spark, folder).roster_documents.attribute_profile()


def roster_sync_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest documents into the stored roster and return the result."""
    data = month_to_date(spark, folder)
    roster = SyncedRoster(spark, new_temp_path(spark, "synced-roster"))
    roster.start_from(data.inputs.read("roster"))
    roster.merge(data.roster_documents)
    return roster.table.read().drop("region_list", "extra")


def roster_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the stored roster against the latest documents to find added, removed and updated employees."""
    data = month_to_date(spark, folder)
    documents = data.roster_documents
    stored_roster = scope_to_tenants(
        clean_roster(data.inputs.read("roster")), documents.readable_tenants()
    )
    return diff_rosters(stored_roster, documents.employees())


def roster_history_credit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the roster history in ``output`` and attribute each camp to the managers as of the camp date."""
    data = month_to_date(spark, folder)
    history = RosterHistory(spark, output or new_temp_path(spark, "roster-history"))
    history.update(data)
    return history.credit(
        distinct_camps(scope_to_tenants(data.inputs.read("user_tests"), data.tenants))
    )


def activity_extract(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Extract the month's reportable activity, partitioned by day, and return the manifest."""
    data = month_to_date(spark, folder, as_of)
    extract = ActivityExtract(spark, new_temp_path(spark, "extract"))
    extract.refresh(data.inputs, data.period)
    return extract.manifest()


def doctor_metrics_bucketed(
    spark: SparkSession, folder: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Write the month's activity to ``output``, bucketed by booking, and compute doctor metrics from it."""
    data = month_to_date(spark, folder, as_of)
    extract = BookingExtract(spark, output or new_temp_path(spark, "bookings"))
    extract.refresh(data)
    return extract.doctor_metrics(data.period)


def doctor_metrics_incremental(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Build doctor metrics incrementally, applying activity batches in arrival order."""
    data = month_to_date(spark, folder, as_of)
    metrics = LiveMetrics(spark, new_temp_path(spark, "live-metrics"))
    for date_range in split_date_ranges(load_days(as_of)):
        metrics.apply(
            format_date_range(date_range),
            FieldData(data.inputs.arrived_between(*date_range), data.period),
        )
    return metrics.read()


def latest_test_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert uploads in monthly batches into a table with one current row per test."""
    latest_tests = LatestTests(spark, new_temp_path(spark, "latest-tests"))
    latest_tests.catch_up(read_table(spark, folder, "user_tests"))
    return latest_tests.table.read()
