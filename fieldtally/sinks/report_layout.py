"""Folder layout, schemas and file formats of published reports.

::

    <root>/runs/<run>/<table>/<write>/tenant_id=<id>/
    <root>/runs/<run>/sections/<write>/tenant_id=<id>/section_no=<n>/
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit

from fieldtally.operators.employee_report import OFF_ROLE_SCHEMA
from fieldtally.operators.waterfall import WATERFALL_SCHEMA
from fieldtally.policy import POLICIES
from fieldtally.schemas import Schema
from fieldtally.sinks.flat_report import NESTED_SCHEMA
from fieldtally.sinks.tenant_files import TENANT_FOLDER

FLAT_TABLE = "employee_doctor"
FILE_FORMATS = ("parquet", "orc", "json", "csv")


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a report table. ``row_count`` names the ledger column that holds its row count."""

    row_count: str
    order: str = "row_order"
    subfolders: tuple[str, ...] = ()


LAYOUTS = {
    FLAT_TABLE: TableLayout("employees", "roster_order"),
    "waterfall": TableLayout("waterfall_rows"),
    "rbm_summary": TableLayout("rbm_rows"),
    "off_role": TableLayout("off_role_rows", "roster_order"),
    "sections": TableLayout("section_rows", subfolders=("section_no",)),
}
REPORT_TABLES = tuple(LAYOUTS)


def published_schema(table: str, policy_name: str | None = None) -> Schema:
    """Return a published table's read schema. If no policy is given, include the columns of all policies."""
    if table == FLAT_TABLE:
        return {"tenant_id": "string", **NESTED_SCHEMA, "roster_order": "bigint"}
    if table == "off_role":
        return OFF_ROLE_SCHEMA
    excluded_columns = POLICIES[policy_name].unpublished if policy_name else ()
    schema = {
        name: dtype
        for name, dtype in WATERFALL_SCHEMA.items()
        if name not in excluded_columns
    }
    if table == "sections":
        return {**schema, "section_no": "bigint", "section_label": "string"}
    return schema


def table_folders(ledger_df: DataFrame, root: str) -> DataFrame:
    """Unpivot each ledger entry into one row per non-empty table, with its ``table_name``, size and ``folder``.

    ``column_count`` includes the partition columns encoded in folder names.
    """

    def build_column_count_expr(table: str) -> str:
        if table == FLAT_TABLE:
            return f"flat_columns + {len(published_schema(table)) - len(NESTED_SCHEMA)}"
        cases = " ".join(
            f"WHEN '{name}' THEN {len(published_schema(table, name))}L"
            for name in POLICIES
        )
        return f"CASE policy {cases} END"

    stack_args = (
        f"'{table}', {layout.row_count}, {build_column_count_expr(table)}"
        for table, layout in LAYOUTS.items()
    )
    unpivot_expr = f"stack({len(LAYOUTS)}, {', '.join(stack_args)}) AS (table_name, row_count, column_count)"
    path_segments = ("run", "table_name", "writes[table_name]", TENANT_FOLDER)
    folder = concat_ws("/", lit(f"{root}/runs"), *map(expr, path_segments))
    is_written = "row_count > 0 AND map_contains_key(writes, table_name)"
    return (
        ledger_df.selectExpr("*", unpivot_expr)
        .filter(is_written)
        .withColumn("folder", folder)
    )


def leaf_folders(ledger_df: DataFrame, root: str, table: str) -> DataFrame:
    """Return `table_folders` for one table, expanded to the leaf partition folders that contain data files."""
    folders_df = table_folders(ledger_df, root).filter(col("table_name") == table)
    if "section_no" not in LAYOUTS[table].subfolders:
        return folders_df
    sections_df = folders_df.withColumn(
        "section_no", expr("explode(sequence(1, sections))")
    )
    return sections_df.withColumn(
        "folder", expr("folder || '/section_no=' || section_no")
    )
