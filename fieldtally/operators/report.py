"""Build the five report tables for multiple tenants at once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from fieldtally.operators import employee_report
from fieldtally.operators.hierarchy import to_nodes
from fieldtally.operators.joins import union_by_name
from fieldtally.operators.metrics import attach_totals, total_by_employee
from fieldtally.operators.sections import list_sections, split_into_sections
from fieldtally.operators.waterfall import Waterfall
from fieldtally.policy import Policy
from fieldtally.workspace import materialize, memoize

COUNTS = (
    "employees",
    "metric_rows",
    "waterfall_rows",
    "rbm_rows",
    "off_role_rows",
    "sections",
    "section_rows",
    "rep_camps",
    "flat_columns",
)


@dataclass(frozen=True)
class Report:
    """Report tables and metadata for all tenants in a run.

    Tables and counts are computed lazily, so the employee-level tables can be written while the
    hierarchy is still being built.

    Attributes:
        tables: ``employee_doctor``, ``waterfall``, ``rbm_summary``, ``off_role`` and ``sections``.
            ``employee_doctor`` stores tenant-specific columns as arrays; see `build_flat_rows`.
        counts: The `COUNTS` columns for each tenant with at least one row.
        sections: The number and label of each section; see `list_sections`.
        shapes: Each tenant's ``employee_doctor`` column layout, if the report includes that table.
    """

    tables: Mapping[str, Callable[[], DataFrame]]
    counts: Callable[[], DataFrame]
    sections: Callable[[], DataFrame]
    shapes: Callable[[], DataFrame] | None = None


def build_report(
    employees: DataFrame, metrics: DataFrame, policies: Sequence[Policy]
) -> Report:
    """Build the report for each tenant in ``employees``, according to its ``policy`` column.

    ``metrics`` is read several times and should be materialized.
    """
    employee_totals = materialize(
        attach_totals(employees, total_by_employee(metrics)).drop("region_list")
    )
    get_flat_report = memoize(
        lambda: employee_report.build_flat_rows(employee_totals, metrics)
    )
    off_role = employee_report.off_role_employees(employee_totals)
    get_hierarchy = memoize(
        lambda: Waterfall(to_nodes(employee_totals), policies).ordered_with_summary()
    )
    get_sections = memoize(lambda: list_sections(get_hierarchy()[0]))

    def compute_counts() -> DataFrame:
        waterfall, rbm_summary = get_hierarchy()
        is_off_role = when(employee_report.is_off_role(), 1)
        return _sum_counts_by_tenant(
            employee_totals.select(
                "tenant_id",
                lit(1).alias("employees"),
                is_off_role.alias("off_role_rows"),
            ),
            get_flat_report()[1].selectExpr(
                "tenant_id", f"{employee_report.FLAT_COLUMN_COUNT} AS flat_columns"
            ),
            metrics.selectExpr("tenant_id", "1 AS metric_rows"),
            rbm_summary.selectExpr("tenant_id", "1 AS rbm_rows"),
            *_hierarchy_counts(waterfall, get_sections()),
        )

    tables = {
        "employee_doctor": lambda: get_flat_report()[0],
        "waterfall": lambda: get_hierarchy()[0],
        "rbm_summary": lambda: get_hierarchy()[1],
        "off_role": lambda: off_role,
        "sections": lambda: split_into_sections(get_hierarchy()[0], get_sections()),
    }
    return Report(tables, compute_counts, get_sections, lambda: get_flat_report()[1])


def build_sections(nodes: DataFrame, policies: Sequence[Policy]) -> Report:
    """Build a report containing only the ``sections`` table."""
    nodes = materialize(nodes)
    get_waterfall = memoize(lambda: materialize(Waterfall(nodes, policies).ordered()))
    get_sections = memoize(lambda: list_sections(get_waterfall()))
    tables = {"sections": lambda: split_into_sections(get_waterfall(), get_sections())}

    def compute_counts() -> DataFrame:
        return _sum_counts_by_tenant(
            *_hierarchy_counts(get_waterfall(), get_sections())
        )

    return Report(tables, compute_counts, get_sections)


def _hierarchy_counts(waterfall: DataFrame, sections: DataFrame) -> list[DataFrame]:
    return [
        waterfall.selectExpr(
            "tenant_id",
            "1 AS waterfall_rows",
            "int(designation != 'sm') AS section_rows",
            "IF(designation = 'mr', total_camps, 0) AS rep_camps",
        ),
        sections.selectExpr("tenant_id", "1 AS sections"),
    ]


def _sum_counts_by_tenant(*count_dfs: DataFrame) -> DataFrame:
    combined = union_by_name(*count_dfs)
    sum_exprs = (
        expr(f"sum({name if name in combined.columns else 0}) AS {name}")
        for name in COUNTS
    )
    return combined.groupBy("tenant_id").agg(*sum_exprs)
