"""Field-force activity reporting on Apache Spark."""

import sys

from pyspark import cloudpickle

from fieldtally.field_data import FieldData
from fieldtally.jobs.report_run import run_reports
from fieldtally.period import Period
from fieldtally.policy import (
    AREA_WORKER,
    PER_AREA,
    PER_REP,
    PER_REP_RECONCILED,
    POLICIES,
    Policy,
)
from fieldtally.session import build_session
from fieldtally.sinks.report_store import ReportStore
from fieldtally.sources.inputs import Inputs
from fieldtally.sources.source import Source

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "AREA_WORKER",
    "PER_AREA",
    "PER_REP",
    "PER_REP_RECONCILED",
    "POLICIES",
    "FieldData",
    "Inputs",
    "Period",
    "Policy",
    "ReportStore",
    "Source",
    "build_session",
    "run_reports",
]
