"""Month-end close: reconcile each employee's final metrics against the month's last report.

That report cuts off at midnight at the start of the last day and excludes data uploaded after the
month ended. Final metrics can also be lower, e.g. when a late-arriving test makes two bookings merge.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, inline, struct

from fieldtally.field_data import FieldData
from fieldtally.functions.dates import report_month
from fieldtally.functions.measures import sum_or_zero
from fieldtally.operators.activity import (
    day_of_month_bitmask,
    product_entries,
    summarize_rx,
)
from fieldtally.operators.metrics import attribute_prescriptions
from fieldtally.period import Period
from fieldtally.schemas import VISIT, count_columns
from fieldtally.sinks.tables import DatePartitionedTable
from fieldtally.sources.inputs import ACTIVITY_TABLES, Inputs
from fieldtally.workspace import materialize

_METRIC_VERSIONS = ("reported", "final")
# Maps each output metric to the doctor metrics column that it sums.
_METRIC_COLUMNS = {
    "camps": "doc_total_camps",
    "tests": "total_tests",
    "rx": "total_rx",
    "strips": "total_strips",
}
_WAS_REPORTED_SQL = """
    camp_ts <= CAST(last_day(date(camp_ts)) AS TIMESTAMP_NTZ)
    AND (synced_ts IS NULL OR date(synced_ts) <= last_day(date(camp_ts)))
"""

CORRECTION_SCHEMA = {
    "tenant_id": "string",
    "report_month": "date",
    "emp_id": "string",
    **count_columns(
        *(
            f"{version}_{metric}"
            for metric in _METRIC_COLUMNS
            for version in _METRIC_VERSIONS
        )
    ),
}


def corrections_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, root, CORRECTION_SCHEMA, "report_month", ["tenant_id", "emp_id"]
    )


def close_months(
    inputs: Inputs, output: str, first_month: date, last_month: date
) -> DatePartitionedTable:
    """Overwrite the corrections for the given months, leaving other months unchanged."""
    inputs.check("tenant_config", "registry", *ACTIVITY_TABLES)
    period = Period.whole_months(first_month, last_month)
    table = corrections_table(inputs.spark, output)
    table.replace_period(
        materialize(compute_corrections(FieldData(inputs, period))), period
    )
    return table


def compute_corrections(data: FieldData) -> DataFrame:
    """Return the reported and final metrics for each employee and month where any of them differ.

    Both versions of all months are computed in one scan of the tests and one of the prescription
    forms. Metrics default to 0 for an employee who is missing from a version.
    """
    metrics = attribute_prescriptions(
        _with_composite_tenant_key(_aggregate_visits(data)), _aggregate_booking_rx(data)
    )
    totals = (
        sum_or_zero(column, f"reading = '{version}'").alias(f"{version}_{metric}")
        for metric, column in _METRIC_COLUMNS.items()
        for version in _METRIC_VERSIONS
    )
    return (
        metrics.select("tenant_id.*", "emp_id", *_METRIC_COLUMNS.values())
        .groupBy("tenant_id", "report_month", "emp_id")
        .agg(*totals)
        .filter(
            " OR ".join(
                f"reported_{metric} != final_{metric}" for metric in _METRIC_COLUMNS
            )
        )
    )


def _aggregate_visits(data: FieldData) -> DataFrame:
    """Count tests and camps per visit, month and version (``reading``), shuffling tests only once."""
    visit_keys = (*VISIT, "has_product", "report_month")
    tests = (
        data.counted_tests.filter("emp_id IS NOT NULL")
        .withColumn("report_month", report_month())
        .groupBy(*visit_keys, "test_id")
        .agg(
            day_of_month_bitmask(_WAS_REPORTED_SQL).alias("reported_days"),
            day_of_month_bitmask().alias("final_days"),
        )
    )
    version_aggs = [
        expr(
            f"struct('{version}' AS reading, "
            f"count_if(test_id IS NOT NULL AND {version}_days IS NOT NULL) AS total_tests, "
            f"bigint(bit_count(bit_or({version}_days))) AS total_camps)"
        )
        for version in _METRIC_VERSIONS
    ]
    visits = tests.groupBy(*visit_keys).agg(array(version_aggs).alias("readings"))
    return visits.select(*visit_keys, inline("readings")).filter("total_camps > 0")


def _aggregate_booking_rx(data: FieldData) -> DataFrame:
    forms = data.inputs.read("rx", data.period)
    versions = expr(
        f"IF({_WAS_REPORTED_SQL}, array{_METRIC_VERSIONS}, array('final')) AS readings"
    )
    entries = product_entries(forms, data.registered_tenants, data.period, versions)
    entries_by_version = entries.select(
        "*", report_month(), explode("readings").alias("reading")
    )
    return summarize_rx(_with_composite_tenant_key(entries_by_version))


def _with_composite_tenant_key(df: DataFrame) -> DataFrame:
    """Make ``tenant_id`` a composite key so that metrics are computed per tenant, month and version."""
    return df.withColumn("tenant_id", struct("tenant_id", "report_month", "reading"))
