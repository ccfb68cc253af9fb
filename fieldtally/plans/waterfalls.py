"""Queries for each policy's waterfall report and the tables derived from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldtally.operators.layout import column_widths, style_rows
from fieldtally.operators.sections import list_sections, split_into_sections
from fieldtally.operators.waterfall import WATERFALL_SCHEMA, Waterfall
from fieldtally.plans.common import AS_OF, month_to_date
from fieldtally.policy import (
    AREA_WORKER,
    PER_AREA,
    PER_REP,
    PER_REP_RECONCILED,
    POLICIES,
    Policy,
)
from fieldtally.workspace import materialize

_VISIBLE_COLUMNS = [
    name
    for name in WATERFALL_SCHEMA
    if name not in ("tenant_id", "row_order", "is_synthetic")
]


def waterfall_per_rep(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a four-level waterfall with per-rep quotas, including rows for vacant positions."""
    return _build_waterfall(spark, folder, as_of, PER_REP)


def waterfall_reconciled(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a four-level waterfall with a placeholder manager, rolling up all manager totals from reps."""
    return _build_waterfall(spark, folder, as_of, PER_REP_RECONCILED)


def waterfall_per_area(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a four-level waterfall with a quota per area (even if vacant), adding rows for missing managers."""
    return _build_waterfall(spark, folder, as_of, PER_AREA)


def waterfall_area_worker(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a three-level waterfall in which area managers run camps, adding rows for missing managers."""
    return _build_waterfall(spark, folder, as_of, AREA_WORKER)


def rbm_summary(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the regional manager rows, using each tenant's configured policy."""
    nodes = materialize(month_to_date(spark, folder, as_of).nodes)
    return Waterfall(nodes).regional_summary().select(*WATERFALL_SCHEMA)


def section_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return a section number and a unique, worksheet-safe label for each region in the per-rep waterfall."""
    waterfall_df = Waterfall.under(
        PER_REP, month_to_date(spark, folder).org_chart
    ).ordered()
    return list_sections(
        materialize(
            waterfall_df.select("tenant_id", "row_order", "designation", "rbm_name")
        )
    )


def waterfall_row_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fill colour and font weight of each waterfall row, using its tenant's policy."""
    waterfall_df = Waterfall(
        materialize(month_to_date(spark, folder).org_chart)
    ).ordered()
    return style_rows(waterfall_df).select(
        "tenant_id", "row_order", "name", "designation", "fill", "bold"
    )


def report_column_widths(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute display widths for the visible columns of each tenant's per-rep waterfall."""
    waterfall_df = Waterfall.under(
        PER_REP, month_to_date(spark, folder, as_of).nodes
    ).rows()
    return column_widths(
        waterfall_df,
        [name for name in _VISIBLE_COLUMNS if name not in PER_REP.unpublished],
    )


def section_column_widths(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute column display widths for each regional section, using its tenant's policy."""
    waterfall_df = materialize(
        Waterfall(materialize(month_to_date(spark, folder, as_of).nodes)).ordered()
    )
    sections_df = split_into_sections(waterfall_df, list_sections(waterfall_df))
    widths_df = column_widths(
        sections_df,
        _VISIBLE_COLUMNS,
        ["tenant_id", "policy", "section_no", "section_label"],
    )
    for name, policy in POLICIES.items():
        is_published = ~col("column_name").isin(*policy.unpublished)
        widths_df = widths_df.filter((col("policy") != name) | is_published)
    return widths_df.drop("policy")


def _build_waterfall(
    spark: SparkSession, folder: str, as_of: date, policy: Policy
) -> DataFrame:
    nodes = month_to_date(spark, folder, as_of).nodes
    return Waterfall.under(policy, nodes).ordered().select(*WATERFALL_SCHEMA)
