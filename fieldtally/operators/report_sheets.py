"""Convert a report to numbered sheets. Cells are string arrays, so all sheets share one schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from fieldtally.functions.roles import policy_setting
from fieldtally.operators.employee_report import (
    OFF_ROLE_SCHEMA,
    BASE_COLUMNS,
    SLOT_FIELDS,
    SLOT_SCHEMA,
)
from fieldtally.operators.joins import union_by_name
from fieldtally.operators.report import Report
from fieldtally.operators.waterfall import WATERFALL_SCHEMA
from fieldtally.policy import POLICIES
from fieldtally.schemas import Schema

EMPLOYEES, WATERFALL, SUMMARY, OFF_ROLE = range(1, 5)
CAMP_COLUMNS = ("total_camps", "overall_total_camps")

_SECTION_SHEET = f"section_no + {OFF_ROLE}"
# Omitted from sheets because the workbook and its row order already imply them.
_IMPLICIT_COLUMNS = ("tenant_id", "row_order", "roster_order")
_OFF_ROLE_COLUMNS = {
    name: dtype
    for name, dtype in OFF_ROLE_SCHEMA.items()
    if name not in _IMPLICIT_COLUMNS
}


def build_sheet_rows(report: Report) -> DataFrame:
    """Return each report row with its ``sheet_no``, ``cells`` and 1-based sort key ``place``."""

    def build_sheet(
        table_name: str, sheet_no: int | str, order_col: str, cells: Column
    ) -> DataFrame:
        position_cols = (
            expr(f"bigint({sheet_no}) AS sheet_no"),
            col(order_col).alias("place"),
        )
        return report.tables[table_name]().select(
            "tenant_id", *position_cols, cells.alias("cells")
        )

    slot_cells = ", ".join(f"string(doctor.{field})" for field in SLOT_FIELDS)
    doctor_cells = f"flatten(transform(doctors, doctor -> array({slot_cells})))"
    employee_cells = expr(
        f"concat(array({', '.join(BASE_COLUMNS)}), extra, array(string(total_camps)), {doctor_cells})"
    )
    return union_by_name(
        build_sheet("employee_doctor", EMPLOYEES, "roster_order", employee_cells),
        build_sheet("waterfall", WATERFALL, "row_order", _select_by_policy(_cells)),
        build_sheet("rbm_summary", SUMMARY, "row_order", _select_by_policy(_cells)),
        build_sheet("off_role", OFF_ROLE, "roster_order", _cells(_OFF_ROLE_COLUMNS)),
        build_sheet("sections", _SECTION_SHEET, "row_order", _select_by_policy(_cells)),
    )


def build_sheet_headers(report: Report, tenants: DataFrame) -> DataFrame:
    """Return one header row per sheet, including empty sheets, for each tenant with employees.

    Each row has ``sheet_no``, ``sheet_name``, the column titles in ``cells`` and an ``is_number``
    flag per column.
    """
    fixed_sheets = report.shapes().selectExpr(
        "*", f"explode(sequence({EMPLOYEES}L, {OFF_ROLE}L)) AS sheet_no"
    )
    section_sheets = report.sections().selectExpr(
        "tenant_id", f"{_SECTION_SHEET} AS sheet_no", "section_label"
    )
    sheets = union_by_name(fixed_sheets, section_sheets).join(
        tenants.select("tenant_id", "policy"), "tenant_id"
    )

    sheet_no = col("sheet_no")
    sheet_name = (
        when(sheet_no == EMPLOYEES, "Sheet1")
        .when(sheet_no == WATERFALL, "Waterfall Summary")
        .when(sheet_no == SUMMARY, "RBM Summary")
        .when(
            sheet_no == OFF_ROLE,
            policy_setting(lambda policy: f"Non {policy.worker_role.upper()} Tests"),
        )
        .otherwise(col("section_label"))
    )
    header = (
        when(sheet_no == EMPLOYEES, _employee_header())
        .when(sheet_no == OFF_ROLE, _header(_OFF_ROLE_COLUMNS))
        .otherwise(_select_by_policy(_header))
    )
    with_headers = sheets.withColumns({"sheet_name": sheet_name, "header": header})
    return with_headers.select("tenant_id", "sheet_no", "sheet_name", "header.*")


def _cells(schema: Schema) -> Column:
    return expr(f"array({', '.join(f'string({name})' for name in schema)})")


def _header(schema: Schema) -> Column:
    numeric_flags = tuple(dtype == "bigint" for dtype in schema.values())
    return expr(
        f"struct(array{tuple(schema)} AS cells, array{numeric_flags} AS is_number)"
    )


def _employee_header() -> Column:
    """Build the flat report's header from a tenant's ``titles`` and ``slot_count``."""

    def repeat_per_slot(exprs: list[str]) -> str:
        return f"flatten(transform(array_repeat(0, slot_count), (unused, n) -> array({', '.join(exprs)})))"

    slot_titles = repeat_per_slot(
        [f"'{prefix}_' || (n + 1)" for prefix in SLOT_FIELDS.values()]
    )
    numeric_flags = repeat_per_slot(
        [str(dtype == "bigint") for dtype in SLOT_SCHEMA.values()]
    )
    n_text_columns = f"{len(BASE_COLUMNS)} + size(titles)"
    return struct(
        expr(
            f"concat(array{BASE_COLUMNS}, titles, array('total_camps'), {slot_titles}) AS cells"
        ),
        expr(
            f"concat(array_repeat(false, {n_text_columns}), array(true), {numeric_flags}) AS is_number"
        ),
    )


def _select_by_policy(build_column: Callable[[Schema], Column]) -> Column:
    """Apply ``build_column`` to the waterfall schema published by the row's ``policy``."""
    cases = []
    for policy in POLICIES.values():
        hidden_columns = (*_IMPLICIT_COLUMNS, *policy.unpublished)
        published_schema = {
            name: dtype
            for name, dtype in WATERFALL_SCHEMA.items()
            if name not in hidden_columns
        }
        cases.append(when(col("policy") == policy.name, build_column(published_schema)))
    return coalesce(*cases)
