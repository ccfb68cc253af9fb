"""Data quality checks for a reporting hierarchy linked by display names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    isnotnull,
    min_by,
    posexplode,
    sort_array,
)

from fieldtally.functions.paths import vacancy_label
from fieldtally.functions.roles import MANAGER_ROLES, has_role
from fieldtally.functions.text import normalize_name
from fieldtally.operators.graphs import find_ancestors
from fieldtally.operators.grouping import first_rows
from fieldtally.operators.hierarchy import (
    BLOCK,
    MANAGER,
    SENIORITY,
    find_missing_managers,
    truncate_path,
    explode_block_levels,
)
from fieldtally.operators.joins import skew_safe_join, semi_join, union_by_name
from fieldtally.operators.similarity import find_fuzzy_matches
from fieldtally.schemas import EMPLOYEE, PATH
from fieldtally.workspace import materialize


def find_duplicate_manager_names(nodes: DataFrame) -> DataFrame:
    """Find names shared by multiple managers in the same role, with their ids and branch count."""
    branch = expr(
        "CASE designation WHEN 'abm' THEN array(sm_name, rbm_name) "
        "WHEN 'rbm' THEN array(sm_name) ELSE array() END"
    )
    return (
        nodes.filter(has_role(*MANAGER_ROLES) & (col("name") != ""))
        .groupBy(*MANAGER)
        .agg(
            count("*").alias("holders"),
            count_distinct(branch).alias("branches"),
            sort_array(collect_list("emp_id")).alias("emp_ids"),
        )
        .filter("holders > 1")
    )


def find_unreconciled_managers(waterfall: DataFrame) -> DataFrame:
    """Find managers in a per-rep waterfall whose totals differ from the sum of the reps listed under them."""
    displayed_manager = expr(f"IF(is_orphan, {vacancy_label('rbm_name')}, abm_name)")
    rep_totals = (
        explode_block_levels(
            waterfall.filter(has_role("mr")).withColumn("abm_name", displayed_manager)
        )
        .groupBy(*BLOCK)
        .agg(
            F.sum("total_camps").alias("shown_camps"),
            F.sum("expected_camps").alias("shown_expected"),
        )
    )
    managers = waterfall.filter(~has_role("mr")).withColumn(
        "block_level", col("designation")
    )
    return (
        skew_safe_join(truncate_path(managers), rep_totals, BLOCK)
        .fillna(0, ["shown_camps", "shown_expected"])
        .filter("total_camps != shown_camps OR expected_camps != shown_expected")
        .select(
            "tenant_id",
            "row_order",
            "name",
            "designation",
            "is_synthetic",
            "total_camps",
            "shown_camps",
            "expected_camps",
            "shown_expected",
        )
    )


def suggest_managers(nodes: DataFrame) -> DataFrame:
    """Return each missing manager with the best fuzzy name match in the same role on the roster, if any."""
    blocking_keys = ["tenant_id", "designation"]
    normalized_name = normalize_name("name").alias("text")
    missing_managers = materialize(
        find_missing_managers(nodes).select(*MANAGER, normalized_name)
    )
    managers = nodes.filter(has_role(*MANAGER_ROLES) & isnotnull("name"))
    known_managers = materialize(
        first_rows(
            managers.select(*MANAGER, "emp_id", normalized_name),
            [*blocking_keys, "text"],
            ["emp_id"],
        )
    )
    matches = find_fuzzy_matches(
        missing_managers.select(*blocking_keys, "text").distinct(),
        known_managers,
        blocking_keys,
    )
    candidates = known_managers.selectExpr(
        *blocking_keys,
        "text AS match",
        "emp_id AS suggested_emp_id",
        "name AS suggested_name",
    )
    best_matches = first_rows(
        skew_safe_join(matches, candidates, [*blocking_keys, "match"]),
        [*blocking_keys, "text"],
        ["distance", "suggested_emp_id"],
    )
    return skew_safe_join(
        missing_managers, best_matches, [*blocking_keys, "text"]
    ).select(*MANAGER, "suggested_emp_id", "suggested_name", "distance")


def resolve_direct_managers(nodes: DataFrame) -> DataFrame:
    """Resolve each node's manager (``boss``) from the lowest-level name in its path that matches another employee."""
    name_lookup = (
        nodes.filter("name != ''")
        .groupBy("tenant_id", col("name").alias("boss_name"))
        .agg(expr(f"min_by(emp_id, {SENIORITY}) AS boss"))
    )
    exploded_paths = nodes.select(
        *EMPLOYEE, "name", posexplode(array(*PATH)).alias("level", "boss_name")
    )
    candidates = exploded_paths.filter("boss_name != '' AND NOT boss_name <=> name")
    return (
        skew_safe_join(candidates, name_lookup, ["tenant_id", "boss_name"], "inner")
        .groupBy(*EMPLOYEE)
        .agg(min_by("boss", "level").alias("boss"))
    )


def build_reporting_chains(nodes: DataFrame) -> DataFrame:
    """Return each employee's ancestors, the distance to each, and whether the employee is in a cycle.

    Only managers are traversed. Other employees inherit their direct manager's chain in a single join.
    """
    edges = materialize(resolve_direct_managers(nodes))
    manager_edges = semi_join(
        edges.toDF("tenant_id", "node", "parent"),
        edges.selectExpr("tenant_id", "boss AS node"),
        ["tenant_id", "node"],
    )
    ancestors = find_ancestors(manager_edges).withColumnRenamed("node", "boss")
    chains = union_by_name(
        edges.selectExpr(*EMPLOYEE, "boss AS ancestor_id", "1 AS distance"),
        skew_safe_join(
            edges, ancestors.filter("ancestor != boss"), ["tenant_id", "boss"], "inner"
        ).selectExpr(*EMPLOYEE, "ancestor AS ancestor_id", "distance + 1 AS distance"),
    )
    cycle_nodes = ancestors.filter("ancestor = boss").selectExpr(
        "tenant_id", "boss AS emp_id", "true AS on_loop"
    )
    return skew_safe_join(
        chains.filter("ancestor_id != emp_id"), cycle_nodes, EMPLOYEE
    ).fillna({"on_loop": False})
