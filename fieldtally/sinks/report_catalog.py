"""Read the current reports through catalog tables with one partition per folder.

The ledger is the source of truth for current folders, and the catalog is synced from it. The query plan
has one scan per file format regardless of the number of tenants and runs, and partition pruning selects
the folders. All partition metadata passes through the driver, so reads that span many folders fall back
to `scan_reports`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from fieldtally.operators.grouping import first_rows
from fieldtally.operators.joins import union_by_name
from fieldtally.sinks.catalog import ExternalPartitionedTable
from fieldtally.sinks.flat_report import parse_flat_report
from fieldtally.sinks.report_layout import (
    FLAT_TABLE,
    LAYOUTS,
    leaf_folders,
    published_schema,
    table_folders,
)
from fieldtally.sinks.report_scan import scan_reports
from fieldtally.sinks.tables import empty_table

# Reads that span more folders than this limit bypass the catalog.
MAX_CATALOG_FOLDERS_SETTING = "spark.fieldtally.maxCatalogFolders"
DEFAULT_MAX_CATALOG_FOLDERS = 500

_LEDGER_COLUMNS = {"policy": "string", "as_of": "date"}
# These CSV options preserve embedded newlines and distinguish nulls from empty strings.
_READ_OPTIONS = {
    "csv": {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "\0"}
}
# Schema of Spark's binaryFile data source.
_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp_ltz",
    "length": "bigint",
    "content": "binary",
}


def read_current(
    published_df: DataFrame,
    root: str,
    table: str,
    tenant_ids: Collection[str] | None = None,
) -> DataFrame:
    """Read a table from each tenant's latest published run in the ledger, optionally limited to ``tenant_ids``.

    Only the selected tenants' folders are registered in the catalog, so reading a few tenants from a
    large store is cheap.
    """
    spark = published_df.sparkSession
    schema = {**published_schema(table), **_LEDGER_COLUMNS}
    tenant_filter = (
        lit(True) if tenant_ids is None else col("tenant_id").isin(list(tenant_ids))
    )
    latest_df = first_rows(
        published_df.filter(tenant_filter), ["tenant_id"], ["run DESC"]
    )
    folder_count, cell_count = _get_table_size(latest_df, table)
    if folder_count > int(
        spark.conf.get(MAX_CATALOG_FOLDERS_SETTING, str(DEFAULT_MAX_CATALOG_FOLDERS))
    ):
        return scan_reports(latest_df, root, table, cell_count).select(*schema)

    # Only CSV resolves columns by position, so it needs a separate catalog table for each policy.
    ledger_df = published_df.withColumn(
        "columns_of", F.expr("IF(file_format = 'csv', policy, '')")
    )
    format_groups = (
        ledger_df.groupBy("file_format", "columns_of")
        .agg(
            F.min("run").alias("first_run"),
            F.max("run").alias("last_run"),
            F.expr("bool_or(tenant_id = '') AS has_empty_id"),
        )
        .collect()
    )
    watermark = (
        max((group.last_run for group in format_groups), default=None)
        if tenant_ids is None
        else None
    )
    dfs = (
        _read_kind(ledger_df.filter(tenant_filter), root, table, group, watermark)
        for group in format_groups
    )
    return (
        union_by_name(empty_table(spark, schema), *dfs)
        .filter(tenant_filter)
        .select(*schema)
    )


def _get_table_size(ledger_df: DataFrame, table: str) -> Row:
    """Return the table's total folder and cell counts across the given ledger entries."""
    folder_count_expr = "sections" if LAYOUTS[table].subfolders else "1"
    folders_df = table_folders(ledger_df, "").filter(col("table_name") == table)
    sum_exprs = (
        f"coalesce(sum({expr}), 0)"
        for expr in (folder_count_expr, "row_count * column_count")
    )
    return folders_df.selectExpr(*sum_exprs).first()


def _read_kind(
    ledger_df: DataFrame, root: str, table: str, group: Row, watermark: str | None
) -> DataFrame:
    schema = {
        **published_schema(table, group.columns_of),
        **_LEDGER_COLUMNS,
        "run": "string",
    }
    partition_schema = {
        name: schema[name]
        for name in ("tenant_id", *LAYOUTS[table].subfolders, *_LEDGER_COLUMNS, "run")
    }
    # The first run's name distinguishes this store from an earlier one at the same root.
    location = f"{root}/catalog/{group.first_run}/{group.file_format}/{table}{group.columns_of}"
    if table == FLAT_TABLE:
        catalog_table = ExternalPartitionedTable(
            ledger_df.sparkSession,
            location,
            _BINARY_FILE_SCHEMA,
            partition_schema,
            "binaryFile",
            {},
        )
    else:
        options = _READ_OPTIONS.get(group.file_format, {})
        catalog_table = ExternalPartitionedTable(
            ledger_df.sparkSession,
            location,
            schema,
            partition_schema,
            group.file_format,
            options,
        )

    def get_changes_since(run: str) -> tuple[DataFrame, DataFrame]:
        runs_df = ledger_df.selectExpr(
            "*", "lead(run) OVER (PARTITION BY tenant_id ORDER BY run) AS next_run"
        )
        is_in_group = (col("file_format") == group.file_format) & (
            col("columns_of") == group.columns_of
        )
        folders_df = leaf_folders(runs_df.filter(is_in_group), root, table)
        is_new = isnull("next_run") & (col("run") > run)
        return folders_df.filter(col("next_run") > run), folders_df.filter(is_new)

    catalog_table.catch_up(watermark, get_changes_since)
    # Empty partition values are read as null. Tenant IDs are never null, so restore the empty string.
    df = (
        catalog_table.read().fillna("", "tenant_id")
        if group.has_empty_id
        else catalog_table.read()
    )
    return (
        parse_flat_report(df, group.file_format, roster_order="bigint")
        if table == FLAT_TABLE
        else df
    )
