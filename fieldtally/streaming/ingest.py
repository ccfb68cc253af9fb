"""Streaming ingestion of uploads, with a quarantine for invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from fieldtally.operators.activity import is_live, is_successful, valid_tests
from fieldtally.operators.joins import union_by_name
from fieldtally.operators.roster import clean_roster
from fieldtally.schemas import (
    EMPLOYEE_ATTRIBUTES,
    USER_TESTS,
    VISIT,
    Schema,
    to_ddl,
    text_columns,
)
from fieldtally.sources.roster_documents import (
    is_document,
    explode_documents,
    with_employee_columns,
)
from fieldtally.streaming.queries import start_file_sink

_TEST_RECORD_KEY = (*VISIT, "test_id", "camp_ts")
_ROSTER_ENTRY_COLUMNS = ("object_path", "emp_id", *EMPLOYEE_ATTRIBUTES)


class _LandingSink:
    """Writes accepted and quarantined rows as two partitions of one sink, so they commit atomically."""

    schema: Schema

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _start(self, df: DataFrame, interval: str | None) -> StreamingQuery:
        return start_file_sink(
            df.select(*self.schema, "accepted"), self.root, "accepted", interval
        )

    def _read(self, accepted: bool) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**self.schema, "accepted": "boolean"}))
        return reader.parquet(f"{self.root}/rows").filter(col("accepted") == accepted)


class DeviceUploads(_LandingSink):
    """Ingests each valid test record exactly once, even if it is resent or arrives late."""

    schema = {**USER_TESTS, "reason": "string"}

    def start(self, tests: DataFrame, interval: str | None = None) -> StreamingQuery:
        rejection_reason = (
            when(~is_successful().eqNullSafe(True), "bad_status")
            .when(~is_live().eqNullSafe(True), "deleted")
            .when(isnull("camp_ts"), "no_date")
        )
        valid_df = valid_tests(tests).select(*_TEST_RECORD_KEY).dropDuplicates()
        rejected_df = tests.withColumn("reason", rejection_reason).filter(
            "reason IS NOT NULL"
        )
        output_df = union_by_name(valid_df, rejected_df).withColumn(
            "accepted", isnull("reason")
        )
        return self._start(output_df, interval)

    def read(self) -> DataFrame:
        """Return the accepted records."""
        return self._read(accepted=True).select(*_TEST_RECORD_KEY)

    def quarantine(self) -> DataFrame:
        """Return the rejected rows as received, with the rejection ``reason``."""
        return self._read(accepted=False).select(*self.schema)


class RosterUploads(_LandingSink):
    """Parses each uploaded roster document into employee entries."""

    schema = text_columns(*_ROSTER_ENTRY_COLUMNS, "body")

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        entries = with_employee_columns(explode_documents(files.filter(is_document())))
        output_df = clean_roster(entries).filter(
            "emp_id IS NOT NULL OR NOT is_readable"
        )
        return self._start(
            output_df.withColumnRenamed("is_readable", "accepted"), interval
        )

    def read(self) -> DataFrame:
        """Return the entries of all successfully parsed documents."""
        return self._read(accepted=True).select(*_ROSTER_ENTRY_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the documents that could not be parsed."""
        return self._read(accepted=False).select("object_path", "body")
