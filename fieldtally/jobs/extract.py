"""An extract of reportable activity that keeps reporting load off the operational database."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from fieldtally.field_data import FieldData
from fieldtally.functions.dates import camp_day
from fieldtally.operators.activity import valid_rx, valid_tests
from fieldtally.operators.joins import union_by_name
from fieldtally.operators.tenants import scope_to_tenants
from fieldtally.period import Period
from fieldtally.schemas import INPUT_TABLES
from fieldtally.sinks.tables import DatePartitionedTable
from fieldtally.sources.inputs import ACTIVITY_TABLES, Inputs
from fieldtally.workspace import run_concurrently

_VALIDITY_FILTERS = {"user_tests": valid_tests, "rx": valid_rx}
# The sort keys after tenant_id only serve to split a large tenant's daily data across multiple files.
_SORT_ORDER = {
    "user_tests": ("tenant_id", "emp_id", "o_id", "test_id"),
    "rx": ("tenant_id", "o_id", "camp_ts", "synced_ts"),
}


def get_valid_rows(data: FieldData, table_name: str) -> DataFrame:
    """Return an activity table's valid rows for the period, across all tenants."""
    return _VALIDITY_FILTERS[table_name](
        data.inputs.read(table_name, data.period), data.period
    )


def get_reportable_rows(data: FieldData, table_name: str) -> DataFrame:
    """Return the period's valid activity rows for registered tenants, keeping all columns."""
    return scope_to_tenants(get_valid_rows(data, table_name), data.registered_tenants)


class ActivityExtract:
    """Tests and prescription forms, partitioned by day and sorted by tenant within each partition.

    Day filters prune partitions and tenant filters skip row groups. This avoids the small files
    problem that partitioning by both tenant and day would cause.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {
            name: DatePartitionedTable(
                spark,
                f"{root}/{name}",
                {**INPUT_TABLES[name], "camp_day": "date"},
                "camp_day",
                _SORT_ORDER[name],
            )
            for name in ACTIVITY_TABLES
        }

    def refresh(self, inputs: Inputs, period: Period) -> None:
        """Overwrite the period's daily partitions with the current source data."""
        inputs.check("tenant_config", "registry", *ACTIVITY_TABLES)
        data = FieldData(inputs, period)

        def refresh_table(name: str) -> None:
            reportable_df = get_reportable_rows(data, name)
            self.tables[name].replace_period(
                reportable_df.withColumn("camp_day", camp_day()), period
            )

        run_concurrently(
            self.spark, [partial(refresh_table, name) for name in ACTIVITY_TABLES]
        )

    def manifest(self) -> DataFrame:
        """Count the extract's rows and distinct bookings per source table, tenant and day."""
        activity_df = union_by_name(
            *(
                table.read().selectExpr(f"'{name}' AS source_table", "*")
                for name, table in self.tables.items()
            )
        )
        return activity_df.groupBy("source_table", "tenant_id", "camp_day").agg(
            count("*").alias("row_count"), count_distinct("o_id").alias("bookings")
        )

    def feed(self, inputs: Inputs, period: Period) -> Inputs:
        """Return ``inputs`` with its activity tables replaced by the extract's partitions for the period."""
        period_dfs = {
            name: table.read().filter(period.touches())
            for name, table in self.tables.items()
        }
        return inputs.with_tables(
            **{name: df.drop("camp_day") for name, df in period_dfs.items()}
        )
