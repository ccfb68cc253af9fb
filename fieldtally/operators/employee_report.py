"""Employee-level reports: per-doctor metrics and off-role activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, expr, sort_array

from fieldtally.functions.json_text import (
    apply,
    parse_json_members,
    deduplicate_members_keep_last,
)
from fieldtally.functions.roles import policy_setting, title_matches_role
from fieldtally.operators.grouping import (
    GroupOperations,
    apply_per_key,
    apply_per_tenant,
)
from fieldtally.operators.joins import skew_safe_join
from fieldtally.schemas import (
    EMPLOYEE,
    EMPLOYEE_ATTRIBUTES,
    count_columns,
    text_columns,
)
from fieldtally.workspace import materialize

# The six fields of a doctor slot in output order, mapped to their column name prefixes.
SLOT_FIELDS = {
    "doctor_name": "doctor",
    "doctor_id": "doctor_id",
    "doc_total_camps": "doc_total_camps",
    "total_tests": "total_tests",
    "total_rx": "total_rx",
    "total_strips": "total_strips",
}
SLOT_SCHEMA = {
    **count_columns(*SLOT_FIELDS),
    **text_columns("doctor_name", "doctor_id"),
}

# Leading columns of the flat report, followed by the tenant's custom attributes, total camps and slots.
BASE_COLUMNS = ("emp_id", *EMPLOYEE_ATTRIBUTES)
FLAT_COLUMN_COUNT = (
    f"{len(BASE_COLUMNS)} + size(titles) + 1 + {len(SLOT_FIELDS)} * slot_count"
)
_RESERVED_COLUMN_PATTERN = "|".join(
    [*BASE_COLUMNS, "", "tenant_id", "total_camps", "roster_order", "extra_[0-9]+_.*"]
    + [f"{prefix}_[0-9]+" for prefix in SLOT_FIELDS.values()]
)

OFF_ROLE_SCHEMA = {
    **text_columns(*EMPLOYEE, "mr_name", "mr_designation", "hq"),
    **count_columns("overall_total_tests", "overall_total_camps", "roster_order"),
}

_SLOT_ORDER = (
    "doctor_id IS NULL",
    "doctor_id",
    "doctor_name IS NULL",
    "doctor_name",
    "doc_total_camps",
    "total_tests",
)
_ROSTER_COLUMNS = (*EMPLOYEE, *EMPLOYEE_ATTRIBUTES, "extra")


def assign_doctor_slots(metrics: DataFrame) -> DataFrame:
    """Number the doctor rows of each non-null employee from 1, ordered by doctor and then by counts.

    ``metrics`` is read twice and should be materialized.
    """

    def add_row_numbers(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.number(df, EMPLOYEE, _SLOT_ORDER, "doctor_index")

    slots = apply_per_key(
        metrics.filter("emp_id IS NOT NULL"), EMPLOYEE, add_row_numbers
    )
    return slots.select(*EMPLOYEE, "doctor_index", *SLOT_FIELDS)


def nest_doctors(
    employees: DataFrame, metrics: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return total camps and an array of doctor slots per employee, including those with no activity."""
    slot = expr(
        f"struct(struct({', '.join(_SLOT_ORDER)}), struct({', '.join(SLOT_FIELDS)}) AS fields)"
    )
    activity = (
        metrics.filter("emp_id IS NOT NULL")
        .groupBy(*EMPLOYEE)
        .agg(
            F.sum("doc_total_camps").alias("total_camps"),
            sort_array(collect_list(slot)).alias("slots"),
        )
    )
    return (
        employees.select(*_ROSTER_COLUMNS, *extra_cols)
        .join(activity, list(EMPLOYEE), "left")
        .selectExpr(
            *_ROSTER_COLUMNS,
            "total_camps",
            "coalesce(slots.fields, array()) AS doctors",
            *extra_cols,
        )
    )


def with_default_roster_order(employees: DataFrame) -> DataFrame:
    """Assign ``roster_order`` by employee ID within each tenant, for rosters with no explicit order."""

    def add_row_numbers(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.number(df, ["tenant_id"], ["emp_id"], "roster_order")

    return apply_per_tenant(employees.drop("roster_order"), add_row_numbers)


def build_flat_rows(
    employee_totals: DataFrame, metrics: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the flat report rows, with tenant-specific columns as arrays, and each tenant's layout.

    A layout holds the tenant's maximum ``slot_count`` per employee and the ``titles`` of all its
    employees' custom attributes, sorted by name. A name that could collide with another column
    becomes ``extra_<number>_<name>``. Each row includes its layout and one string per title in ``extra``.

    ``employee_totals`` is read twice and should be materialized.
    """
    members = deduplicate_members_keep_last(parse_json_members("extra"))
    attributes = apply(
        members, "members -> map_from_arrays(members.name, members.value)"
    )
    parsed = employee_totals.withColumn("extra", attributes)
    titles = rf"""transform(names, (name, place) -> IF(
        lower(name) RLIKE r'(?s)\A({_RESERVED_COLUMN_PATTERN})\z' OR array_position(lowered, lower(name)) <= place,
        format_string('extra_%d_%s', place + 1, name),
        name))"""
    layouts = materialize(
        parsed.selectExpr(
            "tenant_id", "slots", "explode_outer(map_keys(extra)) AS name"
        )
        .groupBy("tenant_id")
        .agg(
            F.max("slots").alias("slots"),
            sort_array(collect_set("name")).alias("names"),
        )
        .withColumn("lowered", expr("transform(names, name -> lower(name))"))
        .selectExpr(
            "tenant_id",
            "int(coalesce(slots, 0)) AS slot_count",
            "names",
            f"{titles} AS titles",
        )
    )
    attribute_values = expr("transform(names, name -> extra[name])")
    nested = nest_doctors(parsed, metrics, "roster_order")
    rows = skew_safe_join(nested, layouts, ["tenant_id"]).withColumn(
        "extra", attribute_values
    )
    return rows.drop("names"), layouts.drop("names")


def is_off_role() -> Column:
    """Return the filter predicate used by `off_role_employees`."""
    is_worker = title_matches_role(
        "mr_designation", policy_setting(lambda policy: policy.worker_role)
    )
    return expr("total_tests > 0 OR total_camps > 0") & ~is_worker


def off_role_employees(employee_totals: DataFrame) -> DataFrame:
    """Return employees who logged activity but whose title does not match their policy's worker role."""
    column_renames = {
        "total_tests": "overall_total_tests",
        "total_camps": "overall_total_camps",
    }
    return (
        employee_totals.filter(is_off_role())
        .withColumnsRenamed(column_renames)
        .select(*OFF_ROLE_SCHEMA)
    )
