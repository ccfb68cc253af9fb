"""The four rollup policies for aggregating a tenant's hierarchy."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """A hierarchy rollup policy. Use ``dataclasses.replace`` to override the quota.

    Attributes:
        name: Identifier that selects the rollup rules, as used in the tenant config.
        quota: Monthly camp target for each area under ``per_area``, otherwise for each worker.
        worker_role: The role expected to run camps.
        unpublished: Waterfall columns excluded from the tenant's report.
    """

    name: str
    quota: int
    worker_role: str = "mr"
    unpublished: tuple[str, ...] = ()


PER_REP = Policy("per_rep", quota=4, unpublished=("abm_name", "sm_name"))
PER_REP_RECONCILED = Policy("per_rep_reconciled", quota=2)
PER_AREA = Policy("per_area", quota=2, unpublished=("abm_name",))
AREA_WORKER = Policy("area_worker", quota=4, worker_role="abm")

DEFAULT_POLICY = PER_REP
POLICIES = {
    policy.name: policy
    for policy in (PER_REP, PER_REP_RECONCILED, PER_AREA, AREA_WORKER)
}
