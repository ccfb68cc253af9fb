"""Published reports and the ledger that maps each tenant to the run containing its current report.

A run writes its data files first and its ledger entries last. The ledger write atomically commits
all five tables for the run's tenants, so each report is fully replaced: removed sections do not
carry over from the previous run, and files from a failed run are never read. The ledger is written
only if the written row counts match the counts it records.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_keys,
    split,
)

from fieldtally.filesystem import subfolders
from fieldtally.functions.measures import sums
from fieldtally.functions.roles import policy_setting
from fieldtally.operators.grouping import first_rows
from fieldtally.operators.joins import skew_safe_join, semi_join, union_by_name
from fieldtally.operators.report import COUNTS, Report
from fieldtally.schemas import count_columns, text_columns
from fieldtally.sinks.flat_report import write_flat_report
from fieldtally.sinks.report_catalog import read_current
from fieldtally.sinks.report_layout import (
    FILE_FORMATS,
    FLAT_TABLE,
    LAYOUTS,
    published_schema,
    table_folders,
)
from fieldtally.sinks.row_tally import RowCountTracker
from fieldtally.sinks.tables import StoredTable, empty_table
from fieldtally.sinks.tenant_files import write_tenant_files
from fieldtally.sources.roster_documents import OK
from fieldtally.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

PUBLISHED = "published"

LEDGER_SCHEMA = {
    **text_columns("tenant_id", "tenant_name", "status", "policy"),
    "as_of": "date",
    "job": "string",
    "attempt": "int",
    **text_columns("run", "file_format"),
    "writes": "map<string, string>",
    "built_from": "map<string, string>",
    **count_columns(*COUNTS),
}


class ReportStore:
    """Report storage under a root path. ``file_format`` applies to new runs only."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if file_format not in FILE_FORMATS:
            raise ValueError(f"file format must be one of {', '.join(FILE_FORMATS)}")
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self._ledger = StoredTable(spark, f"{root}/ledger", LEDGER_SCHEMA)

    def publish(
        self,
        report: Report,
        tenants: DataFrame,
        as_of: date,
        job: str = "",
        attempt: int = 1,
    ) -> None:
        """Replace the reports of the ``tenants`` whose ``status`` is ok.

        Other tenants are recorded in the ledger with their status and keep their existing report.
        Raises ValueError if the report omits tables already in the store, since publishing would
        hide them, and `RowCountMismatchError` if the written rows do not match the expected counts.
        Nothing is committed in either case.
        """
        self._refuse_to_hide_tables(report)
        run_id = f"{self._ledger.next_version():010d}-{uuid.uuid4().hex[:8]}"
        trackers = {table: RowCountTracker(table) for table in report.tables}

        def compute_expected_counts() -> tuple[DataFrame, Row]:
            count_exprs = {
                name: expr(f"IF(status = '{OK}', coalesce({name}, 0), 0)")
                for name in COUNTS
            }
            counts_df = materialize(
                tenants.join(report.counts(), "tenant_id", "left").withColumns(
                    count_exprs
                )
            )
            agg_exprs = (
                tracker.expected(LAYOUTS[table].row_count)
                for table, tracker in trackers.items()
            )
            return counts_df, counts_df.agg(*agg_exprs).first()

        write_jobs = (
            partial(self._write_table, report, run_id, tracker)
            for tracker in trackers.values()
        )
        (counts_df, expected), *folders = run_concurrently(
            self.spark, [compute_expected_counts, *write_jobs]
        )
        for table, tracker in trackers.items():
            tracker.confirm(*expected[table])
        entries = counts_df.withColumns(
            {
                "status": expr(f"IF(status = '{OK}', '{PUBLISHED}', status)"),
                "as_of": lit(as_of),
                "job": lit(job),
                "attempt": lit(attempt),
                "run": lit(run_id),
                "file_format": lit(self.file_format),
                "writes": map_from_arrays(lit(list(trackers)), lit(folders)),
            }
        )
        self._ledger.append(
            union_by_name(empty_table(self.spark, LEDGER_SCHEMA), entries), load=run_id
        )
        if log.isEnabledFor(logging.INFO):
            self._log_sizes(run_id)

    def ledger(self) -> DataFrame:
        """Return one entry per tenant and run, with its status and report size."""
        return self._ledger.read()

    def current(self) -> DataFrame:
        """Return the ledger entry for each tenant's current report."""
        return _get_latest_entries(self._published())

    def failures(self) -> DataFrame:
        """Return the tenants whose roster was missing or unreadable in their latest run."""
        failed_df = _get_latest_entries(self.ledger()).filter(
            col("status") != PUBLISHED
        )
        return failed_df.select("tenant_id", "tenant_name", "status", "as_of")

    def locations(self, tenant_ids: Collection[str] | None = None) -> DataFrame:
        """Return the folder of each non-empty table in the current reports, optionally filtered by tenant."""
        folders = table_folders(self.current(), self.root)
        if tenant_ids is not None:
            folders = folders.filter(col("tenant_id").isin(list(tenant_ids)))
        return folders.select(
            "tenant_id", "tenant_name", "as_of", "table_name", "row_count", "folder"
        )

    def sizes(self) -> DataFrame:
        """Return the ``row_count`` and ``column_count`` of each non-empty table in the current reports."""
        tables = table_folders(self.current(), self.root)
        return tables.select("tenant_id", "table_name", "row_count", "column_count")

    def read(self, table: str, tenant_ids: Collection[str] | None = None) -> DataFrame:
        """Read a current report table with ``policy`` and ``as_of``, optionally filtered by tenant.

        Filters on ``tenant_id``, ``section_no``, ``policy`` or ``as_of`` prune the folders scanned.
        Columns that a policy lacks are null. The flat report is returned in nested form because its
        columns vary by tenant. A small result is backed by a catalog table and is not a snapshot: once
        a later run is read in the same catalog, it reflects that run. Results that span many folders
        are read directly by tasks instead.
        """
        return read_current(self._published(), self.root, table, tenant_ids)

    def superseded_folders(self) -> DataFrame:
        """Return each ``folder`` with no current report. These are safe to delete while no run is active.

        Includes unreferenced runs and, within the remaining runs, folders of tenants with a newer report.
        """
        current_df = self.current()
        runs_path = f"{self.root}/runs/"
        run_ids = explode(lit(subfolders(self.spark, runs_path)).cast("array<string>"))
        unused_runs = (
            self.spark.range(1)
            .select(run_ids.alias("run"))
            .subtract(current_df.select("run").distinct())
        )
        superseded_df = skew_safe_join(
            self._published(), current_df, ["tenant_id", "run"], "left_anti"
        )
        return union_by_name(
            unused_runs.select(concat(lit(runs_path), "run").alias("folder")),
            table_folders(
                semi_join(superseded_df, current_df, ["run"]), self.root
            ).select("folder"),
        )

    def _published(self) -> DataFrame:
        return self.ledger().filter(col("status") == PUBLISHED)

    def _refuse_to_hide_tables(self, report: Report) -> None:
        missing = [table for table in LAYOUTS if table not in report.tables]
        if (
            missing
            and self.ledger()
            .filter(arrays_overlap(map_keys("writes"), lit(missing)))
            .first()
        ):
            raise ValueError(
                f"{self.root} holds whole reports; give single tables a folder of their own"
            )

    def _write_table(
        self, report: Report, run_id: str, tracker: RowCountTracker
    ) -> str:
        """Stage the tracker's table without exposing it to readers, and return its folder name."""
        table = tracker.table
        layout = LAYOUTS[tracker.table]
        df = report.tables[tracker.table]()
        target = f"{self.root}/runs/{run_id}/{table}", self.file_format
        if table == FLAT_TABLE:
            return write_flat_report(df, *target, layout.order, tally=tracker)
        columns = [
            name
            for name in published_schema(table)
            if name not in ("tenant_id", *layout.subfolders)
        ]
        if "policy" in df.columns:
            unpublished = policy_setting(lambda policy: " ".join(policy.unpublished))
            columns.append(split(unpublished, " ").alias("left_out"))
        return write_tenant_files(
            df, *target, columns, layout.order, layout.subfolders, tally=tracker
        )

    def _log_sizes(self, run_id: str) -> None:
        tables = table_folders(self._ledger.read_load(run_id), self.root).groupBy(
            "policy", "table_name"
        )
        for size in sorted(
            tables.agg(*sums("row_count"), F.max("column_count")).collect()
        ):
            log.info("run %s, %s, %s: %d rows, %d columns at most", run_id, *size)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return first_rows(entries, ["tenant_id"], ["run DESC"])
