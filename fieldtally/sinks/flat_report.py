"""Read and write the employee report as flat files. Each tenant has its own folder and only the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer

from fieldtally.operators.employee_report import (
    FLAT_COLUMN_COUNT,
    BASE_COLUMNS,
    SLOT_FIELDS,
    SLOT_SCHEMA,
)
from fieldtally.schemas import to_ddl, text_columns
from fieldtally.sinks.row_tally import RowCountTracker
from fieldtally.sinks.tenant_files import write_tenant_files
from fieldtally.sinks.wide_tables import parse_file_rows

# Common schema for all flat files, with extra attributes keyed by column header and doctor slots as an array.
NESTED_SCHEMA = {
    **text_columns(*BASE_COLUMNS),
    "extra": "map<string, string>",
    "total_camps": "bigint",
    "doctors": f"array<struct<{to_ddl(SLOT_SCHEMA)}>>",
}
STORED_SLOTS_TYPE = f"array<struct<{to_ddl({SLOT_FIELDS[name]: dtype for name, dtype in SLOT_SCHEMA.items()})}>>"


def write_flat_report(
    df: DataFrame,
    root: str,
    file_format: str,
    *trailing_columns: str,
    tally: RowCountTracker | None = None,
) -> str:
    """Write `build_flat_rows` output to a new folder under ``root`` and return the folder name.

    Rows are sorted by ``roster_order``, and ``trailing_columns`` follow the doctor slots.
    Large reports are split across multiple files, each with the full header.
    """
    columns = (
        *BASE_COLUMNS,
        "extra",
        "total_camps",
        col("doctors").cast(STORED_SLOTS_TYPE),
        *trailing_columns,
    )
    projection = ("titles", "slot_count", *columns)
    options = {"width": FLAT_COLUMN_COUNT, "tally": tally}
    return write_tenant_files(
        df, root, file_format, projection, "roster_order", **options
    )


def parse_flat_report(
    files_df: DataFrame, file_format: str, **trailing_schema: str
) -> DataFrame:
    """Parse and explode each file's ``content`` into rows with `NESTED_SCHEMA` plus ``trailing_schema``.

    This lets reports with different column counts be read as one table. Filters on the other input
    columns still prune files.
    """
    rows = parse_file_rows(
        "content",
        file_format,
        {**NESTED_SCHEMA, "doctors": STORED_SLOTS_TYPE, **trailing_schema},
    )
    nested_df = files_df.select(*files_df.drop("content").columns, inline_outer(rows))
    return nested_df.withColumn(
        "doctors", col("doctors").cast(NESTED_SCHEMA["doctors"])
    )
