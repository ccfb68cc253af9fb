"""Derived tables shared by reports and analyses."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fieldtally.operators import activity, hierarchy, metrics
from fieldtally.operators.grouping import apply_per_tenant
from fieldtally.operators.roster import clean_roster
from fieldtally.operators.tenants import (
    clean_tenant_config,
    registered_tenants,
    scope_to_tenants,
)
from fieldtally.period import Period
from fieldtally.sources.inputs import Inputs
from fieldtally.sources.roster_documents import RosterDocuments


class FieldData:
    """Lazily derived tables for one reporting period. Each reads only the inputs it needs."""

    def __init__(self, inputs: Inputs, period: Period):
        self.inputs = inputs
        self.period = period

    @cached_property
    def tenants(self) -> DataFrame:
        """The cleaned tenant configuration."""
        return clean_tenant_config(self.inputs.read("tenant_config"))

    @cached_property
    def registered_tenants(self) -> DataFrame:
        """The registered subset of `tenants`, whose activity is reportable."""
        return registered_tenants(self.tenants, self.inputs.read("registry"))

    @cached_property
    def counted_tests(self) -> DataFrame:
        """Valid tests in the period for registered tenants."""
        tests_df = self.inputs.read("user_tests", self.period)
        return activity.counted_tests(tests_df, self.registered_tenants, self.period)

    @cached_property
    def visits(self) -> DataFrame:
        """Tests and camps per employee, doctor and booking."""
        return activity.summarize_visits(
            self.counted_tests, self.period.within_one_month
        )

    @cached_property
    def product_entries(self) -> DataFrame:
        """Prescription forms in the period, with Rx and strip counts for the tenant's product."""
        rx_df = self.inputs.read("rx", self.period)
        return activity.product_entries(rx_df, self.registered_tenants, self.period)

    @cached_property
    def doctor_metrics(self) -> DataFrame:
        """Camps, tests, Rx and strips per employee and doctor."""
        booking_rx_df = activity.summarize_rx(self.product_entries)
        return metrics.attribute_prescriptions(self.visits, booking_rx_df).select(
            *metrics.METRIC_COLUMNS
        )

    @cached_property
    def employee_totals(self) -> DataFrame:
        """Per-employee totals of `doctor_metrics`, computed without reading prescriptions."""
        return metrics.total_by_employee(metrics.merge_visits(self.visits))

    @cached_property
    def employees(self) -> DataFrame:
        """The stored roster of the configured tenants, with their ``policy`` and a null ``roster_order``."""
        roster_df = scope_to_tenants(
            clean_roster(self.inputs.read("roster")), self.tenants, "policy"
        )
        return roster_df.withColumn("roster_order", expr("bigint(NULL)"))

    @cached_property
    def staff(self) -> DataFrame:
        """The `employees` joined with their `employee_totals`."""
        return metrics.attach_totals(self.employees, self.employee_totals)

    @cached_property
    def roster_documents(self) -> RosterDocuments:
        """The latest roster of each configured tenant, parsed eagerly on first access."""
        return RosterDocuments(self.tenants, self.inputs.roster_store())

    @cached_property
    def org_chart(self) -> DataFrame:
        """The `employees` as hierarchy nodes, without activity metrics."""
        return hierarchy.to_nodes(self.employees)

    @cached_property
    def repaired_org_chart(self) -> DataFrame:
        """The `org_chart` with its reporting lines repaired."""
        return apply_per_tenant(self.org_chart, hierarchy.repair_links)

    @cached_property
    def nodes(self) -> DataFrame:
        """The `employees` as hierarchy nodes with their individual camp counts."""
        return hierarchy.to_nodes(self.staff)
