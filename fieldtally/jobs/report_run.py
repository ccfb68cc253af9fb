"""Main batch job: build and publish every tenant's report from the tenant list, rosters and activity."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from fieldtally.field_data import FieldData
from fieldtally.jobs.booking_extract import BookingExtract
from fieldtally.operators.employee_report import with_default_roster_order
from fieldtally.operators.grouping import GroupOperations, apply_per_key
from fieldtally.operators.report import Report, build_report
from fieldtally.operators.tenants import scope_to_tenants
from fieldtally.period import Period
from fieldtally.policy import DEFAULT_POLICY, POLICIES, Policy
from fieldtally.sinks.report_store import ReportStore
from fieldtally.sources.inputs import ACTIVITY_TABLES, Inputs
from fieldtally.sources.roster_documents import OK
from fieldtally.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedRun:
    """Intermediate results of a report run, computed in a single pass over the inputs.

    Attributes:
        tenants: Every listed tenant with the ``status`` of its roster.
        employees: The employees of the tenants whose status is ok, with their ``policy``.
        metrics: The doctor metrics for the period.
        policies: The reporting policies used by these tenants.
        ready: The number of tenants whose status is ok.
        failed: The number of tenants with any other status.
    """

    tenants: DataFrame
    employees: DataFrame
    metrics: DataFrame
    policies: Sequence[Policy]
    ready: int
    failed: int

    @classmethod
    def of(
        cls, tenants: DataFrame, employees: DataFrame, metrics: DataFrame
    ) -> PreparedRun:
        is_ready = col("status") == OK
        ready_count, failed_count, policy_names = tenants.agg(
            count_if(is_ready),
            count_if(~is_ready),
            collect_set(when(is_ready, col("policy"))),
        ).first()
        if failed_count:
            log.warning(
                "%d tenants have a missing or unreadable roster and are listed as failures",
                failed_count,
            )
        policies = [POLICIES[name] for name in sorted(policy_names)]
        return cls(
            tenants,
            employees,
            metrics,
            policies or [DEFAULT_POLICY],
            ready_count,
            failed_count,
        )

    def report(self, tenants: DataFrame | None = None) -> Report:
        """Build the report for the given tenants, or for all tenants in the run by default."""
        employees, metrics = self.employees, self.metrics
        if tenants is not None:
            employees = scope_to_tenants(employees, tenants)
            metrics = materialize(scope_to_tenants(metrics, tenants))
        return build_report(employees, metrics, self.policies)


def load_rosters(data: FieldData) -> list[DataFrame]:
    """Return the tenants with their roster ``status``, and the employees parsed from the documents."""
    documents = data.roster_documents
    return run_concurrently(
        data.inputs.spark,
        [
            lambda: materialize(documents.status()),
            lambda: materialize(documents.ordered_employees().drop("region_list")),
        ],
    )


def prepare_run(
    inputs: Inputs,
    period: Period,
    policy: Policy | None = None,
    stored_roster: bool = False,
    bookings: BookingExtract | None = None,
) -> PreparedRun:
    """Load the rosters and aggregate the activity. See `run_reports` for the arguments."""
    activity_tables = () if bookings else ("registry", *ACTIVITY_TABLES)
    inputs.check(
        "tenant_config", "roster" if stored_roster else "roster_files", *activity_tables
    )
    data = FieldData(inputs.under_policy(policy) if policy else inputs, period)

    def get_rosters() -> list[DataFrame]:
        if stored_roster:
            return [
                data.tenants.withColumn("status", lit(OK)),
                with_default_roster_order(data.employees),
            ]
        return load_rosters(data)

    def compute_doctor_metrics() -> DataFrame:
        if bookings:
            return materialize(
                scope_to_tenants(bookings.doctor_metrics(period), data.tenants)
            )
        return materialize(data.doctor_metrics)

    (tenants, employees), metrics = run_concurrently(
        inputs.spark, [get_rosters, compute_doctor_metrics]
    )
    run = PreparedRun.of(tenants, employees, metrics)
    return replace(run, policies=[policy]) if policy else run


def run_reports(
    inputs: Inputs,
    output: str,
    as_of: date | None = None,
    *,
    policy: Policy | None = None,
    file_format: str = "parquet",
    stored_roster: bool = False,
    bookings: BookingExtract | None = None,
) -> ReportStore:
    """Publish the month-to-date report of every tenant in ``inputs``.

    A tenant with a missing or unreadable roster does not block the others: it keeps its previous
    report and is listed by `ReportStore.failures`. Tenants outside the run are unaffected. Raises
    `SchemaMismatchError` before writing anything if a source is missing a column.

    Args:
        inputs: The input tables. Filter them to run for one tenant or one policy's tenants.
        output: The root directory of the published reports.
        as_of: The cutoff date of the month-to-date period; defaults to today.
        policy: Override every tenant's own policy with this one.
        file_format: ``parquet``, ``orc``, ``json`` or ``csv``.
        stored_roster: Read employees from the stored roster instead of the roster documents.
        bookings: Read the activity from this extract, which must cover the period.
    """
    store = ReportStore(inputs.spark, output, file_format)
    period = Period.month_to_date(as_of)
    run = prepare_run(inputs, period, policy, stored_roster, bookings)
    store.publish(run.report(), run.tenants, period.last_day)
    return store


def run_reports_in_waves(
    inputs: Inputs,
    output: str,
    as_of: date | None = None,
    *,
    job: str,
    waves: int,
    stop_after: int | None = None,
    policy: Policy | None = None,
    file_format: str = "parquet",
    stored_roster: bool = False,
    bookings: BookingExtract | None = None,
) -> ReportStore:
    """Publish tenants in batches (waves), as a resumable `run_reports` for long-running jobs.

    Rerunning the same ``job`` for the same day processes only the tenants that the ledger does not
    yet show as published or failed, and their entries record the new attempt.

    Args:
        job: The name under which the ledger tracks this job's progress.
        waves: The number of equal-sized batches to split the pending tenants into.
        stop_after: Return after this many waves, e.g. to stay within a batch window.
    """
    if not job or waves < 1:
        raise ValueError("a run in waves needs a job name and at least one wave")
    store = ReportStore(inputs.spark, output, file_format)
    period = Period.month_to_date(as_of)
    processed = store.ledger().filter(
        (col("job") == job) & (col("as_of") == period.last_day)
    )
    attempt = (processed.agg(F.max("attempt")).first()[0] or 0) + 1

    run = prepare_run(
        inputs.without_tenants(processed), period, policy, stored_roster, bookings
    )
    if not run.ready and not run.failed:
        return store
    ready_count = max(run.ready, 1)
    waves = min(waves, ready_count)
    wave_assignments = apply_per_key(
        run.tenants, ["status"], _number_tenants
    ).selectExpr(
        "*", f"IF(status = '{OK}', (place - 1) * {waves} DIV {ready_count}, 0) AS wave"
    )
    for wave in range(waves)[:stop_after]:
        tenants = materialize(wave_assignments.filter(col("wave") == wave))
        store.publish(run.report(tenants), tenants, period.last_day, job, attempt)
        log.info(
            "job %s, attempt %d: published wave %d of %d", job, attempt, wave + 1, waves
        )
    return store


def _number_tenants(tenants: DataFrame, groups: GroupOperations) -> DataFrame:
    return groups.number(tenants, ["status"], ["tenant_id"], "place")
