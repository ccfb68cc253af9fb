"""Publish individual report tables between full runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldtally.field_data import FieldData
from fieldtally.operators.employee_report import (
    build_flat_rows,
    with_default_roster_order,
)
from fieldtally.operators.metrics import attach_totals, total_by_employee
from fieldtally.operators.report import build_sections
from fieldtally.policy import POLICIES
from fieldtally.sinks.flat_report import parse_flat_report, write_flat_report
from fieldtally.sinks.report_store import ReportStore
from fieldtally.sinks.tenant_files import tenant_id_from_path
from fieldtally.sources.inputs import WATERFALL_TABLES
from fieldtally.sources.roster_documents import OK
from fieldtally.workspace import materialize


def publish_sections(
    data: FieldData, output_path: str, file_format: str = "parquet"
) -> ReportStore:
    """Replace each tenant's extracts with one per waterfall region, using the tenant's own policy.

    Raises ValueError if ``output_path`` contains full reports, as this would hide their other tables.
    """
    data.inputs.check(*WATERFALL_TABLES)
    store = ReportStore(data.inputs.spark, output_path, file_format)
    store.publish(
        build_sections(data.nodes, list(POLICIES.values())),
        data.tenants.withColumn("status", lit(OK)),
        data.period.last_day,
    )
    return store


def export_flat_report(
    data: FieldData, output_path: str, file_format: str = "parquet"
) -> str:
    """Write each tenant's flat employee report to a new folder under ``output_path`` and return its path.

    Rows are sorted by employee ID. Each tenant's files have its own roster attributes as columns,
    and only as many doctor slots as it uses.
    """
    data.inputs.check(*WATERFALL_TABLES, "rx")
    metrics_df = materialize(data.doctor_metrics)
    staff_df = materialize(
        attach_totals(
            with_default_roster_order(data.employees), total_by_employee(metrics_df)
        )
    )
    flat_df, _ = build_flat_rows(staff_df, metrics_df)
    return f"{output_path}/{write_flat_report(flat_df, output_path, file_format)}"


def read_flat_report(
    spark: SparkSession, export_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all tenants' exported rows into one DataFrame, nesting the tenant-specific columns."""
    files_df = spark.read.load(export_path, "binaryFile", recursiveFileLookup="true")
    return parse_flat_report(
        files_df.select(tenant_id_from_path("path"), "content"), file_format
    )
