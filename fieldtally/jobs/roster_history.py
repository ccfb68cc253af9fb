"""An effective-dated roster (SCD Type 2), so that transfers do not reattribute past camps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    to_date,
)

from fieldtally.field_data import FieldData
from fieldtally.functions.dates import report_month
from fieldtally.functions.measures import sum_or_zero
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.operators.roster import clean_roster, join_rosters
from fieldtally.operators.tenants import scope_to_tenants
from fieldtally.schemas import EMPLOYEE, EMPLOYEE_ATTRIBUTES, text_columns
from fieldtally.sinks.tables import KeyedTable
from fieldtally.sources.roster_documents import match_tenant_documents
from fieldtally.workspace import materialize

VERSION_SCHEMA = {
    **text_columns(*EMPLOYEE, *EMPLOYEE_ATTRIBUTES),
    "first_day": "date",
    "last_day": "date",
}
_MANAGER_COLUMNS = ("sm_name", "rbm_name", "abm_name")


class RosterHistory:
    """Stores one row per employee version, effective from ``first_day`` through ``last_day``.

    A null ``first_day`` means an unbounded start, and a null ``last_day`` marks the current version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = KeyedTable(
            spark, root, VERSION_SCHEMA, (*EMPLOYEE, "first_day")
        )

    def update(self, data: FieldData) -> None:
        """Merge the roster documents into the history, seeding it from the stored roster if it is new.

        A tenant's documents take effect on their latest upload date, or on the last day of ``data``'s
        period if upload times are missing, but never before an already recorded change. For changes
        on the same day, the last write wins. Tenants with a missing or unreadable roster are skipped.
        """
        is_initial_load = not self.versions.exists()
        data.inputs.check(
            "tenant_config", "roster_files", *["roster"] if is_initial_load else []
        )
        null_dates = dict.fromkeys(("first_day", "last_day"), expr("date(NULL)"))
        if is_initial_load:
            self.versions.replace(
                clean_roster(data.inputs.read("roster")).withColumns(null_dates)
            )

        versions = self.versions.read()
        effective_dates = materialize(_get_effective_dates(data, versions))
        joined = join_rosters(
            versions.filter("last_day IS NULL"),
            data.roster_documents.employees().withColumns(null_dates),
            (*EMPLOYEE_ATTRIBUTES, "first_day"),
        )
        attributes_match = " AND ".join(
            f"old.{name} <=> new.{name}" for name in EMPLOYEE_ATTRIBUTES
        )
        diff = joined.filter(f"old IS NULL OR new IS NULL OR NOT ({attributes_match})")
        changes = materialize(scope_to_tenants(diff, effective_dates, "switch_day"))
        if changes.isEmpty():
            return
        expired = changes.filter("old IS NOT NULL").selectExpr(
            *EMPLOYEE, "old.*", "switch_day - 1 AS last_day"
        )
        inserts = changes.filter("new IS NOT NULL").selectExpr(
            *EMPLOYEE,
            *(f"new.{name}" for name in EMPLOYEE_ATTRIBUTES),
            "switch_day AS first_day",
        )
        has_valid_range = expr("first_day IS NULL OR first_day <= last_day")
        self.versions.merge(
            union_by_name(expired.filter(has_valid_range), inserts),
            expired.filter(~has_valid_range),
        )

    def credit(self, camps: DataFrame) -> DataFrame:
        """Count camps by tenant, month and the employee's managers as of the camp date.

        All three manager names are null for an employee who was on no roster that day. ``moved_camps``
        counts camps that the current roster would attribute differently. An employee has at most one
        version per day and camps are pre-aggregated by day, so neither side of the join has a hot key.
        """
        version = struct(
            "first_day", "last_day", struct(*_MANAGER_COLUMNS).alias("path")
        )
        employee_versions = (
            self.versions.read()
            .groupBy(*EMPLOYEE)
            .agg(collect_list(version).alias("versions"))
        )
        daily_camps = camps.groupBy(*EMPLOYEE, "camp_day").agg(
            count("*").alias("camps")
        )
        is_effective = "(camp_day BETWEEN one.first_day AND one.last_day) IS NOT FALSE"
        attributed = daily_camps.join(
            employee_versions, list(EMPLOYEE), "left"
        ).withColumns(
            {
                "path": expr(f"get(filter(versions, one -> {is_effective}), 0).path"),
                "current_path": expr(
                    "get(filter(versions, one -> one.last_day IS NULL), 0).path"
                ),
            }
        )
        has_moved = expr("NOT path <=> current_path AS has_moved")
        return (
            attributed.select(
                *EMPLOYEE, report_month("camp_day"), "path.*", "camps", has_moved
            )
            .groupBy("tenant_id", "report_month", *_MANAGER_COLUMNS)
            .agg(
                F.sum("camps").alias("camps"),
                count_distinct("emp_id").alias("employees"),
                sum_or_zero("camps", "has_moved").alias("moved_camps"),
            )
        )


def _get_effective_dates(data: FieldData, versions: DataFrame) -> DataFrame:
    """Return the effective date (``switch_day``) for each tenant whose documents are readable."""
    documents = match_tenant_documents(data.tenants, data.inputs.roster_store().listing)
    upload_date = coalesce(to_date("updated_ts"), lit(data.period.last_day))
    candidate_dates = union_by_name(
        documents.select("tenant_id", upload_date.alias("day")),
        versions.selectExpr("tenant_id", "greatest(first_day, last_day + 1) AS day"),
    )
    latest_dates = candidate_dates.groupBy("tenant_id").agg(
        F.max("day").alias("switch_day")
    )
    return skew_safe_join(
        latest_dates,
        data.roster_documents.readable_tenants(),
        ["tenant_id"],
        "left_semi",
    )
