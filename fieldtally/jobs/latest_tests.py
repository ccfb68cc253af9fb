"""Maintain the latest record per test across retries, corrections and soft deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators.grouping import first_rows
from fieldtally.schemas import TEST, USER_TESTS, text_columns
from fieldtally.sinks.tables import KeyedTable, StoredTable
from fieldtally.sources.arrivals import (
    arrived_between,
    month_boundaries,
    format_date_range,
    split_date_ranges,
)
from fieldtally.workspace import run_concurrently

# The row that sorts highest on these columns is the latest. Columns after the first are tie-breakers.
_RECENCY_COLUMNS = (
    "synced_ts",
    "is_deleted",
    "status_code",
    "camp_ts",
    "emp_id",
    "doctor_id",
    "doctor_name",
    "o_id",
)
_NEWEST_FIRST = [f"{column} DESC NULLS LAST" for column in _RECENCY_COLUMNS]


class LatestTests:
    """Stores the latest record per test and quarantines rows without a test id.

    Precedence depends on a row's values rather than its load time, so loads can arrive out of
    order and are applied without reading the table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        schema = {**text_columns(*TEST), **USER_TESTS}
        self.table = KeyedTable(spark, f"{root}/tests", schema, TEST, _NEWEST_FIRST)
        self.quarantine = StoredTable(spark, f"{root}/quarantine", USER_TESTS)

    def apply(self, load_id: str, tests: DataFrame) -> None:
        """Upsert one load. Reapplying a load is a no-op."""
        latest_records = first_rows(
            tests.filter("test_id IS NOT NULL"), TEST, _NEWEST_FIRST
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.table.merge(latest_records, load=load_id),
                lambda: self.quarantine.append(
                    tests.filter("test_id IS NULL"), load_id
                ),
            ],
        )

    def catch_up(self, tests: DataFrame) -> None:
        """Backfill a static history with one load per arrival month, undated rows first."""
        for date_range in split_date_ranges(month_boundaries(tests, "synced_ts")):
            self.apply(
                format_date_range(date_range),
                tests.filter(arrived_between("synced_ts", *date_range)),
            )
