"""Refresh published reports incrementally, rebuilding only the tenants whose inputs have changed.

A report's inputs are fingerprinted, and the ledger stores the fingerprint in the same write that
makes the report current. Fingerprints are sums of row hashes, so the activity needs no sorting and
is grouped only by tenant. They are independent of row order, but change when any row is inserted,
updated, deleted or duplicated.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from fieldtally.field_data import FieldData
from fieldtally.jobs.extract import get_reportable_rows, get_valid_rows
from fieldtally.jobs.report_run import PreparedRun, load_rosters
from fieldtally.operators.joins import union_by_name
from fieldtally.operators.tenants import tenant_settings
from fieldtally.period import Period
from fieldtally.schemas import INPUT_TABLES, text_columns
from fieldtally.sinks.report_store import ReportStore
from fieldtally.sinks.tables import StoredTable
from fieldtally.sources.inputs import ACTIVITY_TABLES, Inputs
from fieldtally.sources.roster_documents import OK, match_tenant_documents
from fieldtally.sources.source import Source
from fieldtally.workspace import materialize, materialize_as_table

log = logging.getLogger(__name__)

BUILT, KEPT, FAILED = "built", "kept", "failed"
LOG_SCHEMA = {
    "run_no": "int",
    **text_columns("tenant_id", "action"),
    "built_in": "int",
    "changed": "array<string>",
    "as_of": "date",
}

_JOB_NAME = "refresh"
_HASHED_BYTES = 4 << 20
# The inputs in `built_from` whose fingerprints differ from the last build.
_CHANGED_INPUTS_SQL = """
    sort_array(filter(
        array_union(map_keys(built_from), map_keys(coalesce(last_built_from, map()))),
        part -> NOT built_from[part] <=> last_built_from[part]
    )) AS changed
"""


class ReportRefresh:
    """Refreshes the reports under a root directory and logs each run's action for every listed tenant.

    In the log, ``built_in`` is the run that built the tenant's current report, and ``changed``
    lists the inputs that differed from the previous build.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.store = ReportStore(spark, root, file_format)
        self.log = StoredTable(spark, f"{root}/refreshes", LOG_SCHEMA)

    def run(self, inputs: Inputs, as_of: date | None = None) -> DataFrame:
        """Refresh every tenant's month-to-date report and return this run's log entries.

        A tenant is *kept*, without parsing its documents, if its roster documents, reportable activity,
        settings, period and file format match those of its current report. It is marked *failed* if
        its roster is missing or unreadable, and retains any previous report. All others are *built*,
        including those whose current report came from a regular run. Input changes made during a run
        are detected by the next refresh, and an interrupted refresh is safe to retry.
        """
        inputs.check("tenant_config", "registry", "roster_files", *ACTIVITY_TABLES)
        data = _materialize_valid_activity(
            FieldData(inputs, Period.month_to_date(as_of))
        )
        run_no = (self.log.read().agg(F.max("run_no")).first()[0] or 0) + 1

        last_builds = self.store.current().selectExpr(
            "tenant_id", "built_from AS last_built_from"
        )
        fingerprints = compute_input_fingerprints(data, self.store.file_format).join(
            last_builds, "tenant_id", "left"
        )
        tenants = materialize_as_table(
            fingerprints.selectExpr("tenant_id", "built_from", _CHANGED_INPUTS_SQL)
        )
        stale_tenants = materialize_as_table(
            tenants.filter("size(changed) > 0").drop("changed")
        )
        if not stale_tenants.isEmpty():
            self._build(data.inputs, data.period, stale_tenants, run_no)

        refreshed = self.store.current().filter(col("job") == _JOB_NAME)
        builds = refreshed.selectExpr("tenant_id", "attempt AS built_in")
        action = f"CASE WHEN built_in = {run_no} THEN '{BUILT}' WHEN size(changed) = 0 THEN '{KEPT}' END"
        entries = tenants.join(builds, "tenant_id", "left").withColumns(
            {
                "run_no": lit(run_no),
                "action": coalesce(expr(action), lit(FAILED)),
                "as_of": lit(data.period.last_day),
            }
        )
        self.log.append(entries, load=str(run_no))
        run_log = self.log.read_load(str(run_no))
        if log.isEnabledFor(logging.INFO):
            log.info(
                "refresh %d: %s",
                run_no,
                dict(run_log.groupBy("action").count().collect()),
            )
        return run_log

    def _build(
        self, inputs: Inputs, period: Period, fingerprints: DataFrame, run_no: int
    ) -> None:
        tenants, employees = load_rosters(
            FieldData(inputs.only_tenants(fingerprints), period)
        )
        ready_data = FieldData(
            inputs.only_tenants(tenants.filter(col("status") == OK)), period
        )
        run = PreparedRun.of(tenants, employees, materialize(ready_data.doctor_metrics))
        self.store.publish(
            run.report(),
            tenants.join(fingerprints, "tenant_id"),
            period.last_day,
            _JOB_NAME,
            run_no,
        )


def compute_input_fingerprints(data: FieldData, file_format: str) -> DataFrame:
    """Return ``built_from`` for each listed tenant: a map from each non-empty input to its digest."""
    store = data.inputs.roster_store()
    documents = match_tenant_documents(data.tenants, store.listing)
    contents = union_by_name(documents, store.chunks(documents, _HASHED_BYTES))
    settings = tenant_settings(data.tenants, data.inputs.read("registry")).withColumn(
        "run", lit(f"{data.period.start} {data.period.end} {file_format}")
    )
    hashes = union_by_name(
        _hash_rows("settings", settings, settings.columns),
        _hash_rows(
            "roster_files", contents, ("object_path", "size_bytes", "start", "content")
        ),
        *(
            _hash_rows(name, get_reportable_rows(data, name), INPUT_TABLES[name])
            for name in ACTIVITY_TABLES
        ),
    )
    digests = hashes.groupBy("tenant_id", "part").agg(
        expr("md5(concat_ws(' ', count(*), sum(one), sum(other))) AS digest")
    )
    digest_map = expr(
        "map_from_entries(collect_list(struct(part, digest))) AS built_from"
    )
    return digests.groupBy("tenant_id").agg(digest_map)


def _materialize_valid_activity(data: FieldData) -> FieldData:
    """Return ``data`` with its valid activity materialized once for both fingerprinting and the build.

    Otherwise each step would scan the full history for a single month. Sources that can prune by
    date are skipped, as they are cheaper to reread than to copy.
    """
    materialized = {}
    for name in ACTIVITY_TABLES:
        source = data.inputs.tables[name]
        if not (
            isinstance(source, Source) and (source.day_column or source.time_index)
        ):
            materialized[name] = materialize_as_table(get_valid_rows(data, name))
    return FieldData(data.inputs.with_tables(**materialized), data.period)


def _hash_rows(input_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute two 64-bit hashes per row, cast to decimal so that their sums cannot overflow.

    Spark's hash ignores nulls, so a bitmask of the null columns is hashed as well.
    """
    null_mask = " + ".join(
        f"IF({name} IS NULL, {1 << index}, 0)" for index, name in enumerate(columns)
    )
    hash_args = ", ".join([null_mask, *columns])
    seeds = {"one": 1, "other": 2}
    hashes = (
        f"CAST(xxhash64({seed}, {hash_args}) AS decimal(28, 0)) AS {name}"
        for name, seed in seeds.items()
    )
    return df.selectExpr("tenant_id", f"'{input_name}' AS part", *hashes)
