"""The set of input tables that a job runs on."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldtally.operators.grouping import first_rows
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.operators.tenants import applied_policy
from fieldtally.period import Period
from fieldtally.policy import DEFAULT_POLICY, Policy
from fieldtally.schemas import INPUT_TABLES
from fieldtally.sources.arrivals import arrived_between
from fieldtally.sources.object_store import FolderStore, ObjectStore, TableStore
from fieldtally.sources.source import OBJECT_STORE, Source
from fieldtally.workspace import materialize_as_table, run_concurrently

ACTIVITY_TABLES = ("user_tests", "rx")
# Tables required to build a waterfall from the stored roster.
WATERFALL_TABLES = ("tenant_config", "registry", "roster", "user_tests")
_TENANT_TABLES = tuple(
    name for name, schema in INPUT_TABLES.items() if "tenant_id" in schema
)

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Inputs:
    """Input tables by name, each a `Source` or an existing DataFrame.

    Sources are opened lazily by `read`, so a job needs only the tables it uses. Filter methods
    return new instances.
    """

    spark: SparkSession
    tables: Mapping[str, Source | DataFrame]
    steps: tuple[tuple[Collection[str], Step], ...] = ()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Create inputs from tables stored as ``<folder>/<name>.parquet``."""
        return cls(
            spark, {name: Source(f"{folder}/{name}.parquet") for name in INPUT_TABLES}
        )

    def with_settings(self, settings_file: str) -> Inputs:
        """Override tables using a JSON file that maps table names to `Source` fields."""
        settings = json.loads(Path(settings_file).read_text(encoding="utf-8"))
        return self.with_tables(
            **{name: Source(**fields) for name, fields in settings.items()}
        )

    def with_tables(self, **tables: Source | DataFrame) -> Inputs:
        unknown_tables = sorted(set(tables) - set(INPUT_TABLES))
        if unknown_tables:
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")
        return replace(self, tables={**self.tables, **tables})

    def read(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a table with its declared schema. See `Source.read` for the ``period`` hint."""
        table = self._table(name)
        if isinstance(table, Source):
            table = table.read(self.spark, INPUT_TABLES[name], period)
        return self._narrowed(name, table)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of files arriving in its source folder."""
        table = self._table(name)
        if isinstance(table, Source):
            table = table.stream(self.spark, INPUT_TABLES[name])
        return self._narrowed(name, table)

    def check(self, *names: str) -> None:
        """Raise `SchemaMismatchError` unless these sources have the required columns and types.

        Jobs that overwrite their output call this first: a missing column would be read as null, and an
        empty result would overwrite valid data.
        """
        sources = {
            name: table
            for name in names
            if isinstance(table := self._table(name), Source)
        }
        checks = [
            partial(source.check, self.spark, INPUT_TABLES[name])
            for name, source in sources.items()
        ]
        run_concurrently(self.spark, checks)

    def roster_store(self) -> ObjectStore:
        """Return ``roster_files`` as a store that can be listed without reading object contents."""
        source = self._table("roster_files")
        if isinstance(source, Source) and source.format == OBJECT_STORE:
            return FolderStore(self.spark, source.location)
        return TableStore(self.read("roster_files"))

    def roster_versions(self) -> DataFrame:
        """Return all object versions. ``is_current`` flags those now in the store, which take precedence in ties."""
        return union_by_name(
            self.read("roster_uploads").withColumn("is_current", lit(False)),
            self.read("roster_files").withColumn("is_current", lit(True)),
        )

    def for_tenants(self, tenant_ids: Collection[str]) -> Inputs:
        """Filter to the given tenants. Unlike a join, the predicate is pushed down to files and databases."""
        tenant_filter = col("tenant_id").isin(list(tenant_ids))
        return self._then(_TENANT_TABLES, lambda df: df.filter(tenant_filter))

    def only_tenants(self, tenants_df: DataFrame) -> Inputs:
        """Restrict ``tenant_config`` to the tenants in ``tenants_df``."""
        ids_df = tenants_df.select("tenant_id")
        return self._then(
            ["tenant_config"],
            lambda df: skew_safe_join(df, ids_df, ["tenant_id"], "left_semi"),
        )

    def without_tenants(self, tenants_df: DataFrame) -> Inputs:
        """Exclude the tenants in ``tenants_df`` from ``tenant_config``."""
        return self._then(
            ["tenant_config"], lambda df: df.join(tenants_df, "tenant_id", "left_anti")
        )

    def for_policy(self, policy: Policy) -> Inputs:
        """Filter to the tenants that use this policy."""
        # Spark can only use this filter to prune other tables if it is a simple comparison.
        policy_col = (
            applied_policy() if policy.name == DEFAULT_POLICY.name else col("policy")
        )
        matches_policy = policy_col == policy.name
        return self._then(["tenant_config"], lambda df: df.filter(matches_policy))

    def under_policy(self, policy: Policy) -> Inputs:
        """Override every tenant's policy with the given one."""
        policy_name = lit(policy.name)
        return self._then(
            ["tenant_config"], lambda df: df.withColumn("policy", policy_name)
        )

    def arrived_between(self, start: date | None, end: date | None) -> Inputs:
        """Filter to activity uploaded in ``[start, end)``. A bound of None is open-ended."""
        arrival_filter = arrived_between("synced_ts", start, end)
        return self._then(ACTIVITY_TABLES, lambda df: df.filter(arrival_filter))

    def as_known_on(self, as_of_date: date | None) -> Inputs:
        """Return a snapshot of the activity and latest object versions uploaded before ``as_of_date``.

        With no date, all rows are considered, so a deleted object still keeps its last uploaded version.
        """
        versions_df = self.roster_versions().filter(
            arrived_between("updated_ts", None, as_of_date)
        )
        version_key = ("object_path", "updated_ts", "is_current")
        order_by = ["updated_ts DESC", "is_current DESC"]
        # Deduplicate on the key columns first to avoid sorting the bodies of superseded versions.
        keys_df = materialize_as_table(
            first_rows(versions_df.select(*version_key), ["object_path"], order_by)
        )
        latest_df = first_rows(
            skew_safe_join(versions_df, keys_df, version_key, "left_semi"),
            ["object_path"],
            order_by,
        )
        snapshot_df = materialize_as_table(latest_df.drop("is_current"))
        return self.arrived_between(None, as_of_date).with_tables(
            roster_files=snapshot_df
        )

    def _table(self, name: str) -> Source | DataFrame:
        if name not in self.tables:
            raise ValueError(f"no location is given for the input table {name}")
        return self.tables[name]

    def _narrowed(self, name: str, df: DataFrame) -> DataFrame:
        for table_names, step in self.steps:
            if name in table_names:
                df = step(df)
        return df

    def _then(self, table_names: Collection[str], step: Step) -> Inputs:
        return replace(self, steps=(*self.steps, (table_names, step)))
