"""Steps for `apply_per_tenant` that add synthetic waterfall rows for positions missing from the roster.

The last row of each team, region or zone is exploded to emit that group's synthetic row. Unlike a
union with an aggregated copy of the rows, this preserves the existing partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtally.functions.measures import MEASURES
from fieldtally.functions.paths import is_vacancy, name_at_level, vacancy_label
from fieldtally.functions.roles import MANAGER_ROLES
from fieldtally.operators.grouping import GroupOperations
from fieldtally.schemas import PATH, PLACE, REGION, TEAM, ZONE

# Values of ``origin``: an original hierarchy row, or one of the two kinds of synthetic row.
NODE = "node"
VACANCY = "vacancy"
BACKFILL = "backfill"

_ROW_COLUMNS = (
    *("emp_id", "name", "designation", *PATH, *PLACE, *MEASURES),
    *("is_synthetic", "is_orphan", "is_shown", "origin"),
)
# Uniquely identifies a row within a zone.
_ROW_KEY = "struct(rbm_name, abm_name, designation, emp_id, is_synthetic)"
_MAX_ROW_KEY = f"max({_ROW_KEY})"


def flag_shown_rows(rows: DataFrame, worker_role: str) -> DataFrame:
    """Add ``is_shown``: true for every worker and for the manager assigned to each position."""
    return rows.selectExpr(
        "*",
        f"designation = '{worker_role}' OR holds_post AS is_shown",
        f"'{NODE}' AS origin",
    )


def add_vacancies(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    """Add a vacant area to each region with orphans, and a manager row to each region labelled vacant.

    The area row sums the orphans. The manager row sums the region's area managers, including
    hidden ones, and therefore excludes the orphans.
    """
    with_region_totals = groups.aggregate(
        rows,
        REGION,
        last_of_region=_MAX_ROW_KEY,
        **_conditional_sums("orphans", "is_orphan"),
        **_conditional_sums("areas", "designation = 'abm'"),
    )
    is_last_in_region = f"{_ROW_KEY} = last_of_region"
    label = vacancy_label("rbm_name")
    return _emit_rows(
        with_region_totals,
        {
            f"{is_last_in_region} AND orphans_total_camps IS NOT NULL": _build_synthetic_row(
                VACANCY, "abm", name=label, abm_name=label, **_coalesce_sums("orphans")
            ),
            f"{is_last_in_region} AND {is_vacancy('rbm_name')}": _build_synthetic_row(
                VACANCY, "rbm", abm_name="rbm_name", **_coalesce_sums("areas")
            ),
        },
    )


def backfill_level_by_level(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    """Return the shown rows, backfilling missing managers bottom-up in zones with no top manager.

    A manager whose name differs from their path's name for that level is dropped and treated as
    missing. An area is backfilled only if its regional manager is also missing, and positions with
    an empty name are skipped. A backfilled region sums the areas with the same region name in its
    own zone and all preceding zones.
    """
    is_valid = f"designation = 'mr' OR name <=> {name_at_level()}"
    rows = rows.filter("is_shown").selectExpr(
        "*", f"IF({is_valid}, designation, 'dropped') AS role"
    )
    # Aggregating from the finest grain to the coarsest lets all three share one sort.
    rows = groups.aggregate(
        rows,
        TEAM,
        has_abm="bool_or(role = 'abm')",
        last_of_team=_MAX_ROW_KEY,
        abm_camps="sum(IF(role = 'mr', total_camps, 0))",
    )
    rows = groups.aggregate(
        rows, REGION, has_rbm="bool_or(role = 'rbm')", last_of_region=_MAX_ROW_KEY
    )
    rows = groups.aggregate(
        rows, ZONE, has_sm="bool_or(role = 'sm')", last_of_zone=_MAX_ROW_KEY
    )
    rows = rows.selectExpr(
        "*",
        f"{_ROW_KEY} = last_of_team AND abm_name != ''"
        " AND NOT (has_abm OR has_rbm OR has_sm) AS adds_abm",
        f"{_ROW_KEY} = last_of_region AND rbm_name != '' AND NOT (has_rbm OR has_sm) AS adds_rbm",
        f"{_ROW_KEY} = last_of_zone AND sm_name != '' AND NOT has_sm AS adds_sm",
    )

    def camps_expr(role: str) -> str:
        return f"IF(role = '{role}', total_camps, 0) + IF(adds_{role}, {role}_camps, 0)"

    rows = groups.accumulate(
        rows,
        ["tenant_id", "rbm_name"],
        ["sm_name", _ROW_KEY],
        camps_expr("abm"),
        "rbm_camps",
    )
    rows = groups.aggregate(rows, ZONE, sm_camps=f"sum({camps_expr('rbm')})")
    synthetic_rows = {
        f"adds_{role}": _build_synthetic_row(
            BACKFILL, role, total_camps=f"{role}_camps", expected_camps="0L"
        )
        for role in MANAGER_ROLES
    }
    return _emit_rows(rows, synthetic_rows, keep="role != 'dropped'")


def backfill_above_areas(rows: DataFrame, groups: GroupOperations) -> DataFrame:
    """Backfill regional and top managers in three-level zones with no top manager.

    A backfilled region sums the areas with the same region name across all zones. A backfilled top
    manager sums the zone's shown regional managers, falling back to its areas if there are none.
    Positions with an empty name are skipped.
    """
    is_area = "designation = 'abm'"
    rows = groups.aggregate(
        rows, ["tenant_id", "rbm_name"], **_conditional_sums("named_areas", is_area)
    )
    rows = groups.aggregate(
        rows,
        REGION,
        has_rbm="bool_or(designation = 'rbm')",
        last_of_region=_MAX_ROW_KEY,
    )
    rows = groups.aggregate(
        rows,
        ZONE,
        has_sm="bool_or(designation = 'sm')",
        last_of_zone=_MAX_ROW_KEY,
        **_conditional_sums("regions", "designation = 'rbm' AND is_shown"),
        **_conditional_sums("areas", is_area),
    )
    adds_rbm = (
        f"{_ROW_KEY} = last_of_region AND rbm_name != '' AND NOT (has_rbm OR has_sm)"
    )
    adds_sm = f"{_ROW_KEY} = last_of_zone AND sm_name != '' AND NOT has_sm"
    return _emit_rows(
        rows,
        {
            adds_rbm: _build_synthetic_row(
                BACKFILL, "rbm", **_coalesce_sums("named_areas")
            ),
            adds_sm: _build_synthetic_row(
                BACKFILL, "sm", **_coalesce_sums("regions", "areas")
            ),
        },
    )


def _conditional_sums(prefix: str, condition: str) -> dict[str, str]:
    """Build expressions that sum each measure over rows matching ``condition``; null if none match."""
    return {
        f"{prefix}_{measure}": f"sum(IF({condition}, {measure}, NULL))"
        for measure in MEASURES
    }


def _coalesce_sums(*prefixes: str) -> dict[str, str]:
    """Build expressions for each measure's first non-null `_conditional_sums` result, defaulting to 0."""
    return {
        measure: f"coalesce({', '.join(f'{prefix}_{measure}' for prefix in prefixes)}, 0)"
        for measure in MEASURES
    }


def _build_synthetic_row(origin: str, role: str, **overrides: str) -> dict[str, str]:
    """Build column expressions for a ``role`` row above the source row, with lower path levels blank."""
    lower_levels = (
        f"{lower_role}_name"
        for lower_role in MANAGER_ROLES[: MANAGER_ROLES.index(role)]
    )
    return {
        **dict.fromkeys(("emp_id", *PLACE, *lower_levels), "''"),
        "name": f"{role}_name",
        "designation": f"'{role}'",
        "is_synthetic": "true",
        "is_orphan": "false",
        "is_shown": "true",
        "origin": f"'{origin}'",
        **overrides,
    }


def _emit_rows(
    rows: DataFrame, synthetic_rows: dict[str, dict[str, str]], keep: str = "true"
) -> DataFrame:
    """Emit each input row if it matches ``keep``, plus each synthetic row whose condition it matches."""

    def build_conditional_struct(condition: str, overrides: dict[str, str]) -> str:
        fields = ", ".join(
            f"{overrides.get(column, column)} AS {column}" for column in _ROW_COLUMNS
        )
        return f"IF({condition}, struct({fields}), NULL)"

    structs = ", ".join(
        build_conditional_struct(*item) for item in {keep: {}, **synthetic_rows}.items()
    )
    return rows.selectExpr("tenant_id", f"inline(array({structs}))").filter(
        "origin IS NOT NULL"
    )
