"""Operators for the management hierarchy, where employees reference managers by display name.

Functions that take `GroupOperations` are steps for `apply_per_tenant`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldtally.functions.paths import is_vacancy, name_at_level, vacancy_label
from fieldtally.functions.roles import MANAGER_ROLES, ROLE_RANK, title_to_role
from fieldtally.operators.grouping import GroupOperations, first_rows
from fieldtally.schemas import EMPLOYEE, PATH, PLACE, ZONE

MANAGER = ("tenant_id", "designation", "name")
BLOCK = ("tenant_id", "block_level", "sm_name", "rbm_name", "abm_name")

# Sort key: highest role, then smallest id. Placeholder ids are empty, but real ids can be too.
SENIORITY = f"struct(-{ROLE_RANK} AS rank, emp_id, is_synthetic)"

# Identifies a manager's own position or, for a rep, the area position they report to.
_POSITION_KEY = (
    *ZONE,
    "IF(designation = 'sm', NULL, rbm_name)",
    "IF(designation IN ('rbm', 'sm'), NULL, abm_name)",
)


def to_nodes(employees: DataFrame) -> DataFrame:
    """Convert each employee to a node with a role, a reporting path and ``own_camps``.

    ``own_camps`` comes from ``total_camps``. Callers that only need the hierarchy's structure can
    omit that column, in which case it defaults to 0.
    """
    camps_expr = (
        "coalesce(total_camps, 0)" if "total_camps" in employees.columns else "0L"
    )
    return employees.withColumn(
        "designation", title_to_role("mr_designation")
    ).selectExpr(
        *EMPLOYEE,
        "mr_name AS name",
        "designation",
        *PATH,
        *PLACE,
        "policy",
        "false AS is_synthetic",
        f"{camps_expr} AS own_camps",
    )


def repair_links(nodes: DataFrame, groups: GroupOperations) -> DataFrame:
    """Replace references to a manager from outside their branch with a vacancy label.

    Areas are repaired first, so an area's vacancy label uses the original region name.
    ``abm_repaired`` and ``rbm_repaired`` flag the changed references.
    """
    areas_repaired = _mark_mismatched_links_vacant(
        nodes, groups, "abm", "rbm", anchor="name = abm_name"
    )
    renamed = areas_repaired.withColumn(
        "name", expr("IF(strays AND designation = 'abm', abm_name, name)")
    )
    anchor = "name = rbm_name AND designation = 'rbm'"
    return _mark_mismatched_links_vacant(renamed, groups, "rbm", "sm", anchor).drop(
        "strays"
    )


def seat_managers(
    nodes: DataFrame, groups: GroupOperations, heed_labels: bool = True
) -> DataFrame:
    """Add ``holds_post`` for managers, and ``is_orphan`` for reps whose area position is unfilled.

    If several managers share a position, it is assigned to the smallest id. With ``heed_labels``,
    areas and regions named with a vacancy label stay unfilled.
    """
    if heed_labels:
        is_eligible = f"designation = 'sm' OR NOT {is_vacancy(name_at_level())}"
    else:
        is_eligible = "designation != 'mr'"
    with_holder = groups.aggregate(
        nodes, _POSITION_KEY, holder=f"min(IF({is_eligible}, {SENIORITY}, NULL))"
    )
    return with_holder.selectExpr(
        "* EXCEPT (holder)",
        f"holder <=> {SENIORITY} AS holds_post",
        "designation = 'mr' AND holder IS NULL AS is_orphan",
    )


def explain_orphans(flagged_nodes: DataFrame) -> DataFrame:
    """Return the reps without an area manager, with a ``reason`` for each."""
    reason_expr = f"""
        CASE WHEN abm_repaired THEN 'relabelled'
             WHEN {is_vacancy("abm_name")} THEN 'declared_vacant'
             WHEN abm_name = '' THEN 'no_name'
             ELSE 'no_manager' END AS reason
    """
    return flagged_nodes.filter("is_orphan").selectExpr(
        *EMPLOYEE, "name", *PATH, reason_expr
    )


def named_managers(nodes: DataFrame) -> DataFrame:
    """Count references (``named_by``) and matching managers (``holders``) per role and name.

    Empty and unreferenced names are excluded.
    """
    reference_exprs = ", ".join(
        f"'{role}', {role}_name, false" for role in MANAGER_ROLES
    )
    return (
        nodes.selectExpr(
            "tenant_id",
            f"stack({len(MANAGER_ROLES) + 1}, {reference_exprs}, designation, name, true)"
            " AS (designation, name, is_holder)",
        )
        .filter("name != '' AND designation != 'mr'")
        .groupBy(*MANAGER)
        .agg(
            expr("count_if(NOT is_holder) AS named_by"),
            expr("count_if(is_holder) AS holders"),
        )
        .filter("named_by > 0")
    )


def find_missing_managers(nodes: DataFrame) -> DataFrame:
    """Return the `named_managers` rows that match no employee by role and name."""
    return named_managers(nodes).filter("holders = 0").drop("holders")


def flag_placeholders(missing_managers: DataFrame) -> DataFrame:
    """Add ``gets_placeholder`` to the output of `find_missing_managers`."""
    most_senior = _most_senior(missing_managers).selectExpr(
        *MANAGER, "true AS gets_placeholder"
    )
    return missing_managers.join(most_senior, list(MANAGER), "left").fillna(
        {"gets_placeholder": False}
    )


def build_placeholders(nodes: DataFrame) -> DataFrame:
    """Build a placeholder node for each tenant's most senior missing manager.

    The placeholder has its own name at every level of its path, so `repair_links` may treat it as
    the root of a branch and relabel the real employees who report to it.
    """
    return _most_senior(find_missing_managers(nodes)).selectExpr(
        *MANAGER,
        *(f"name AS {level}" for level in PATH),
        *(f"'' AS {column}" for column in ("emp_id", *PLACE)),
        "true AS is_synthetic",
        "0L AS own_camps",
    )


def explode_block_levels(nodes: DataFrame) -> DataFrame:
    """Explode each node into three rows, one each for its team, region and zone."""
    return truncate_path(
        nodes.selectExpr("*", f"explode(array{MANAGER_ROLES}) AS block_level")
    )


def truncate_path(df: DataFrame) -> DataFrame:
    """Set the path columns below ``block_level`` to null."""
    return df.withColumns(
        {
            "rbm_name": expr("IF(block_level = 'sm', NULL, rbm_name)"),
            "abm_name": expr("IF(block_level = 'abm', abm_name, NULL)"),
        }
    )


def summarize_block_headcounts(nodes: DataFrame) -> DataFrame:
    """Compute headcounts for each team, region and zone, and flag whether its manager is present."""
    matches_block_name = f"name <=> {name_at_level('block_level')}"
    return (
        explode_block_levels(nodes)
        .groupBy(*BLOCK)
        .agg(
            expr("count(*) AS members"),
            expr("count_if(designation = 'mr') AS reps"),
            expr("count_if(designation = block_level) AS managers"),
            expr(
                f"bool_or(designation = block_level AND {matches_block_name}) AS has_named_manager"
            ),
        )
    )


def _mark_mismatched_links_vacant(
    nodes: DataFrame, groups: GroupOperations, role: str, parent_role: str, anchor: str
) -> DataFrame:
    """Mark a manager reference vacant where the node's parent differs from the anchor node's.

    Mismatched nodes are flagged in ``strays``.
    """
    name_col = f"{role}_name"
    parent_col = f"{parent_role}_name"
    with_expected_parent = groups.aggregate(
        nodes,
        ["tenant_id", name_col],
        home=f"min_by({parent_col}, IF({anchor}, {SENIORITY}, NULL))",
    )
    repaired_name = f"IF({parent_col} != home, {vacancy_label(parent_col)}, {name_col})"
    return with_expected_parent.withColumns(
        {
            "strays": expr(f"{parent_col} != home"),
            f"{role}_repaired": expr(f"{repaired_name} != {name_col}"),
            name_col: expr(repaired_name),
        }
    ).drop("home")


def _most_senior(missing_managers: DataFrame) -> DataFrame:
    return first_rows(missing_managers, ["tenant_id"], [f"{ROLE_RANK} DESC", "name"])
