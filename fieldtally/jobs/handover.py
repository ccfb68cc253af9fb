"""Export each tenant's current report as a workbook at a fixed path, with a catalogue of all sheets.

::

    <root>/reports/<tenant id>-<digest of the id>/<tenant name>_employee_doctor_report.xlsx
    <root>/catalogue/
    <root>/failures/

All sheets of a report share one file, so overwriting it leaves no stale sheets. Very large reports
overflow into ``... (2).xlsx`` and so on, each holding the next chunk of the roster, the waterfall
and the sections. See `SheetLimits` for how other size limits are handled.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    isnull,
    left,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    substring,
    when,
)

from fieldtally.functions.text import null_if_blank
from fieldtally.jobs.report_run import prepare_run
from fieldtally.operators.joins import skew_safe_join, semi_join, union_by_name
from fieldtally.operators.report import Report
from fieldtally.operators.report_sheets import (
    CAMP_COLUMNS,
    build_sheet_headers,
    build_sheet_rows,
)
from fieldtally.operators.sheet_limits import SheetLimits
from fieldtally.period import Period
from fieldtally.schemas import count_columns, text_columns
from fieldtally.sinks.tables import StoredTable
from fieldtally.sinks.workbooks import summarize_workbooks, write_workbooks
from fieldtally.sources.inputs import Inputs
from fieldtally.sources.roster_documents import OK
from fieldtally.workspace import materialize

CATALOGUE_SCHEMA = {
    "tenant_id": "string",
    "sheet_no": "bigint",
    **text_columns("report_name", "sheet_name"),
    **count_columns("row_count", "camps"),
    "location": "string",
    "as_of": "date",
    "workbooks": "array<string>",
}
_FAILURE_SCHEMA = {
    **text_columns("tenant_id", "tenant_name", "status"),
    "as_of": "date",
}

_REPORT_SUFFIX = "_employee_doctor_report"
_SHEET_KEYS = ["tenant_id", "sheet_no"]
_INVALID_FILE_NAME_PATTERN = r'[\x00-\x1f\x7f/\\:*?"<>|#%]|\A\.'
# Leaves room for the suffixes within the 255-byte file name limit.
_MAX_FILE_NAME_BYTES = 200


class Handover:
    """Manages the reports delivered under a root directory. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, root: str, limits: SheetLimits = SheetLimits()
    ):
        self.spark = spark
        self.root = root
        self.limits = limits
        self._catalogue = StoredTable(spark, f"{root}/catalogue", CATALOGUE_SCHEMA)
        self._failures = StoredTable(spark, f"{root}/failures", _FAILURE_SCHEMA)

    def deliver(self, inputs: Inputs, as_of: date | None = None) -> None:
        """Overwrite the month-to-date report of every tenant in ``inputs``, each under its own policy.

        Raises `SchemaMismatchError` before writing anything if a source is missing a column. A tenant
        with a missing or unreadable roster keeps its previous report and is listed by `failures`.
        Obsolete workbooks, e.g. after a tenant is renamed, are overwritten with a withdrawal notice.
        The catalogue is written last, so an interrupted delivery should be rerun.
        """
        period = Period.month_to_date(as_of)
        run = prepare_run(inputs, period)
        tenants = _with_report_names(run.tenants).withColumn(
            "as_of", lit(period.last_day)
        )
        ready_tenants = tenants.filter(col("status") == OK)
        headers, rows = self._lay_out(run.report(), ready_tenants)

        previous_sheets = semi_join(self.catalogue(), ready_tenants, ["tenant_id"])
        previous_workbooks = previous_sheets.selectExpr(
            "explode(workbooks) AS workbook"
        ).distinct()
        obsolete_workbooks = previous_workbooks.join(headers, "workbook", "left_anti")
        output_rows = self.limits.fit(
            union_by_name(headers, _notices(obsolete_workbooks)), rows
        )
        written = write_workbooks(output_rows, self.root)

        sheets = _build_sheet_catalogue(
            headers, summarize_workbooks(written, self.root, CAMP_COLUMNS)
        )
        _replace_tenants(self._failures, tenants, tenants.filter(col("status") != OK))
        _replace_tenants(
            self._catalogue,
            ready_tenants,
            skew_safe_join(sheets, ready_tenants, ["tenant_id"]),
        )

    def catalogue(self, tenant_ids: Collection[str] | None = None) -> DataFrame:
        """Return one row per sheet, with counts from the delivered files, optionally filtered by tenant.

        ``location`` is where the sheet starts, as ``<path relative to the root>#<tab>``. ``workbooks``
        lists all the files that it spans.
        """
        sheets = self._catalogue.read()
        return (
            sheets
            if tenant_ids is None
            else sheets.filter(col("tenant_id").isin(list(tenant_ids)))
        )

    def failures(self) -> DataFrame:
        """Return the tenants whose roster was missing or unreadable at their latest delivery."""
        return self._failures.read()

    def _lay_out(self, report: Report, tenants: DataFrame) -> list[DataFrame]:
        """Return the report's headers and rows, each tagged with its target ``workbook_id``.

        Only headers carry the ``workbook`` path, which avoids joining the rows to the tenants.
        """
        rows, volumes = self.limits.into_volumes(build_sheet_rows(report))
        sheets = (
            build_sheet_headers(report, tenants)
            .join(volumes, _SHEET_KEYS, "left")
            .fillna(1, "volume")
        )
        with_stems = skew_safe_join(
            sheets, tenants.select("tenant_id", "stem"), ["tenant_id"]
        )
        workbook_path = expr(
            "stem || IF(volume = 1, '', ' (' || volume || ')') || '.xlsx'"
        )
        headers = materialize(
            with_stems.withColumns({"workbook": workbook_path, "place": lit(0)}).drop(
                "stem"
            )
        )
        workbook_id = expr("volume || '/' || tenant_id")
        return [df.withColumn("workbook_id", workbook_id) for df in (headers, rows)]


def _with_report_names(tenants: DataFrame) -> DataFrame:
    """Add ``report_name`` and ``stem``, a file path prefix that is unique per tenant."""
    name = when(isnull(null_if_blank("tenant_name")), col("tenant_id")).otherwise(
        col("tenant_name")
    )
    digest = substring(sha2("tenant_id", 256), 1, 16)
    stem = format_string(
        f"reports/%s-%s/%s{_REPORT_SUFFIX}",
        _sanitize_file_name(col("tenant_id")),
        digest,
        _sanitize_file_name(name),
    )
    return tenants.withColumns(
        {"report_name": concat(name, lit(_REPORT_SUFFIX)), "stem": stem}
    )


def _sanitize_file_name(text: Column) -> Column:
    lengths = sequence(lit(1), lit(_MAX_FILE_NAME_BYTES))
    valid_lengths = F.filter(
        lengths, lambda length: octet_length(left(text, length)) <= _MAX_FILE_NAME_BYTES
    )
    return regexp_replace(
        left(text, size(valid_lengths)), _INVALID_FILE_NAME_PATTERN, "_"
    )


def _notices(workbooks: DataFrame) -> DataFrame:
    notice = "array('This file is no longer part of the report. The catalogue lists those that are.')"
    return workbooks.selectExpr(
        "workbook",
        "1L AS sheet_no",
        "0L AS place",
        "'Withdrawn' AS sheet_name",
        f"{notice} AS cells",
    ).withColumn("workbook_id", col("workbook"))


def _build_sheet_catalogue(headers: DataFrame, sheet_stats: DataFrame) -> DataFrame:
    return (
        headers.join(sheet_stats, ["workbook", "sheet_no"])
        .groupBy(*_SHEET_KEYS, "sheet_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total").alias("camps"),
            expr("min_by(workbook || '#' || tab, volume) AS location"),
            expr(
                "sort_array(collect_list(struct(volume, workbook))).workbook AS workbooks"
            ),
        )
    )


def _replace_tenants(
    table: StoredTable, tenants: DataFrame, new_rows: DataFrame
) -> None:
    unaffected_rows = table.read().join(
        tenants.select("tenant_id"), "tenant_id", "left_anti"
    )
    table.replace(union_by_name(unaffected_rows, new_rows.select(*table.schema)))
