"""Data quality checks for uploaded tests and prescriptions that the report excludes, misses or double-counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    struct,
    to_date,
    when,
)

from fieldtally.functions.json_text import find_first_member, parse_json_members
from fieldtally.functions.prescriptions import SEPARATOR, parse_entry_counts
from fieldtally.functions.text import normalize_employee_id
from fieldtally.operators.activity import (
    day_of_month_bitmask,
    is_live,
    is_successful,
    summarize_rx,
    summarize_visits,
    valid_tests_by_day,
)
from fieldtally.operators.joins import skew_safe_join
from fieldtally.operators.metrics import merge_visits
from fieldtally.operators.roster import is_training
from fieldtally.operators.tenants import scope_to_tenants
from fieldtally.period import Period
from fieldtally.schemas import BOOKING, CAMP, EMPLOYEE, RX, TEST
from fieldtally.workspace import materialize

# Validation failures for forms that were, or may have been, intended to report the product.
INVALID_FORM_STATUSES = ("malformed", "not_text", "no_separator", "bad_number")
VALIDATED_FORM_SCHEMA = {**RX, "verdict": "string"}

# A camp is an outlier if it exceeds the upper quartile by more than this many interquartile ranges.
OUTLIER_IQR_MULTIPLIER = 3


def build_rejection_funnel(
    tests: DataFrame, settings: DataFrame, period: Period
) -> DataFrame:
    """Count rows and distinct tests per tenant and outcome: the first rejection reason, or ``counted``."""
    outcome = (
        when(isnull("is_registered"), "unconfigured")
        .when(~col("is_registered"), "unregistered")
        .when(isnull("camp_ts"), "no_date")
        .when(~period.touches(to_date("camp_ts")), "out_of_period")
        .when(~period.contains("camp_ts"), "last_day_cutoff")
        .when(~is_successful().eqNullSafe(True), "bad_status")
        .when(~is_live().eqNullSafe(True), "deleted")
        .otherwise("counted")
    )
    return (
        skew_safe_join(
            tests, settings.select("tenant_id", "is_registered"), ["tenant_id"]
        )
        .groupBy("tenant_id", outcome.alias("outcome"))
        .agg(count("*").alias("row_count"), count_distinct("test_id").alias("tests"))
    )


def validate_forms(rx: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return non-deleted forms of tenants that track a product, with the entry's status in ``verdict``."""
    forms = scope_to_tenants(
        rx.filter(is_live()), tenants.filter("product_key IS NOT NULL"), "product_key"
    )
    parsed = (
        forms.withColumn("members", parse_json_members("prescriptions"))
        .withColumn("member", find_first_member(col("members"), "product_key"))
        .withColumns(parse_entry_counts("member.value"))
    )
    status_sql = f"""
        CASE WHEN prescriptions IS NULL OR prescriptions = '' THEN 'no_document'
             WHEN members IS NULL THEN 'malformed'
             WHEN member IS NULL THEN 'key_absent'
             WHEN member.kind != 'string' THEN 'not_text'
             WHEN NOT contains(member.value, '{SEPARATOR}') THEN 'no_separator'
             WHEN rx_count IS NULL OR strips IS NULL THEN 'bad_number'
             ELSE 'ok' END AS verdict
    """
    return parsed.selectExpr(*RX, status_sql)


def audit_forms(rx: DataFrame, tenants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the invalid forms from `validate_forms`, and each tenant's form count and share by status.

    Forms are parsed once. All except the invalid ones are aggregated to counts before materialization.
    """
    invalid_form_struct = when(
        col("verdict").isin(*INVALID_FORM_STATUSES), struct(*RX)
    ).alias("form")
    validated = materialize(
        validate_forms(rx, tenants)
        .groupBy("tenant_id", "verdict", invalid_form_struct)
        .count()
    )
    invalid = validated.filter("form IS NOT NULL").selectExpr(
        "form.*", "verdict", "explode(sequence(1, count))"
    )
    counts = validated.groupBy("tenant_id", "verdict").agg(
        F.sum("count").alias("row_count")
    )
    tenant_total = F.sum("row_count").over(Window.partitionBy("tenant_id"))
    return invalid.select(*VALIDATED_FORM_SCHEMA), counts.withColumn(
        "share", col("row_count") / tenant_total
    )


def find_misattributed_bookings(visits: DataFrame, entries: DataFrame) -> DataFrame:
    """Find bookings whose Rx match zero or multiple visits, with the resulting under- or overcount."""
    visit_counts = (
        visits.filter("o_id IS NOT NULL")
        .groupBy(*BOOKING)
        .agg(count("*").alias("claims"))
    )
    bookings = summarize_rx(entries).join(visit_counts, list(BOOKING), "left").fillna(0)
    return bookings.filter("claims != 1").selectExpr(
        *BOOKING,
        "IF(claims = 0, 'lost', 'shared') AS finding",
        "claims",
        "total_rx",
        "total_strips",
        "total_rx * (claims - 1) AS excess_rx",
    )


def find_camp_count_mismatches(counted_tests: DataFrame) -> DataFrame:
    """Find employees whose reported camps, booked camp days and field days differ within a single month."""
    visits = summarize_visits(
        counted_tests.filter("emp_id IS NOT NULL"),
        True,
        day_of_month_bitmask().alias("days"),
    )
    merged_visits = merge_visits(
        visits, F.sum("total_camps").alias("booked"), bit_or("days").alias("days")
    )
    counts = merged_visits.groupBy(*EMPLOYEE).agg(
        F.sum("doc_total_camps").alias("reported_camps"),
        F.sum("booked").alias("booked_camps"),
        bit_count(bit_or("days")).cast("long").alias("field_days"),
    )
    return counts.filter("booked_camps != reported_camps OR booked_camps != field_days")


def find_unreported_activity(totals: DataFrame, roster: DataFrame) -> DataFrame:
    """Return totals for unknown ids and training accounts, suggesting a likely match for unknown ids."""
    accounts = roster.select(*EMPLOYEE, is_training().alias("is_training"))
    normalized_id = normalize_employee_id("emp_id").alias("folded_id")
    suggestions = (
        accounts.filter("NOT is_training")
        .groupBy("tenant_id", normalized_id)
        .agg(F.min("emp_id").alias("suggestion"))
    )
    unreported = totals.join(accounts, list(EMPLOYEE), "left").filter(
        "is_training IS NOT FALSE"
    )
    return skew_safe_join(
        unreported.select("*", normalized_id), suggestions, ["tenant_id", "folded_id"]
    ).selectExpr(
        *EMPLOYEE,
        "IF(is_training, 'training', 'unknown_id') AS reason",
        "total_camps",
        "total_tests",
        "IF(is_training, NULL, suggestion) AS suggested_emp_id",
    )


def find_conflicting_tests(tests: DataFrame) -> DataFrame:
    """Find valid tests recorded under more than one employee, doctor, booking or day.

    Duplicate test ids are rare, so a count on the key columns finds them before records are compared.
    """
    records = (
        valid_tests_by_day(tests).filter("test_id IS NOT NULL").select("test_id", *CAMP)
    )
    duplicate_keys = records.groupBy(*TEST).count().filter("count > 1")
    return (
        skew_safe_join(records, duplicate_keys, TEST, "left_semi")
        .distinct()
        .groupBy(*TEST)
        .agg(
            count("*").alias("filings"),
            count_distinct("emp_id").alias("employees"),
            F.min("camp_day").alias("first_day"),
            F.max("camp_day").alias("last_day"),
        )
        .filter("filings > 1")
    )


def find_oversized_camps(tests: DataFrame) -> DataFrame:
    """Find camps whose test count is a high outlier for their tenant, using the IQR rule.

    Exact quartiles are computed from a histogram of camp sizes to avoid sorting each tenant's camps.
    """
    camps = materialize(
        valid_tests_by_day(tests)
        .groupBy(*CAMP)
        .agg(count_distinct("test_id").alias("tests"))
    )
    tenant_window = Window.partitionBy("tenant_id")
    histogram = camps.groupBy("tenant_id", "tests").agg(
        F.sum(count("*")).over(tenant_window.orderBy("tests")).alias("up_to_here"),
        F.sum(count("*")).over(tenant_window).alias("camps"),
    )
    quartiles = histogram.groupBy("tenant_id").agg(
        expr("min(IF(4 * up_to_here >= camps, tests, NULL)) AS lower_quartile"),
        expr("min(IF(4 * up_to_here >= 3 * camps, tests, NULL)) AS upper_quartile"),
    )
    return skew_safe_join(camps, quartiles, ["tenant_id"], "inner").filter(
        f"tests > upper_quartile + {OUTLIER_IQR_MULTIPLIER} * greatest(upper_quartile - lower_quartile, 1)"
    )
