"""Jobs that load the roster documents into stored employee tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldtally.functions.regions import join_regions
from fieldtally.operators.roster import clean_roster, join_rosters
from fieldtally.operators.tenants import scope_to_tenants
from fieldtally.schemas import EMPLOYEE, EMPLOYEE_ATTRIBUTES, ROSTER, text_columns
from fieldtally.sinks.tables import KeyedTable, StoredTable
from fieldtally.sources.roster_documents import RosterDocuments
from fieldtally.workspace import materialize, run_concurrently

_VALUE_COLUMNS = [name for name in ROSTER if name not in EMPLOYEE]


class RosterSnapshot:
    """Stores the employees from the latest documents, with a separate table of unreadable documents."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        schema = {
            **text_columns(*EMPLOYEE),
            "roster_order": "bigint",
            **text_columns(*_VALUE_COLUMNS),
        }
        self.employees = StoredTable(spark, f"{root}/employees", schema)
        self.unreadable = StoredTable(
            spark,
            f"{root}/unreadable",
            text_columns("tenant_id", "object_path", "body"),
        )

    def load(self, documents: RosterDocuments) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self.employees.replace(documents.ordered_employees()),
                lambda: self.unreadable.replace(documents.unreadable()),
            ],
        )


class SyncedRoster:
    """A stored roster kept in sync with the documents, recording the ``last_action`` on each row."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(
            spark, root, {**ROSTER, "last_action": "string"}, EMPLOYEE
        )

    def start_from(self, roster: DataFrame) -> None:
        """Seed the table from a raw roster if the table does not exist yet."""
        if not self.table.exists():
            values = {
                "region_list": join_regions(col("region_list")),
                "last_action": lit("kept"),
            }
            self.table.replace(clean_roster(roster).withColumns(values))

    def merge(self, documents: RosterDocuments) -> None:
        """Upsert new and changed employees and delete removed ones, writing only the rows that differ.

        Tenants whose documents are missing or unreadable are left unchanged.
        """
        existing = scope_to_tenants(self.table.read(), documents.readable_tenants())
        joined = join_rosters(existing, documents.employees(), _VALUE_COLUMNS)
        changes = materialize(joined.filter("NOT old <=> new"))
        attributes_match = " AND ".join(
            f"old.{name} <=> new.{name}" for name in EMPLOYEE_ATTRIBUTES
        )
        upserts = changes.filter("new IS NOT NULL").selectExpr(
            *EMPLOYEE,
            "new.*",
            f"CASE WHEN old IS NULL THEN 'inserted' WHEN {attributes_match} THEN 'kept' "
            "ELSE 'updated' END AS last_action",
        )
        self.table.merge(upserts, deletes=changes.filter("new IS NULL"))
