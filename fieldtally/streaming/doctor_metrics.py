"""Month-to-date doctor metrics, updated from the test and prescription streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldtally.field_data import FieldData
from fieldtally.jobs.live_metrics import LiveMetrics
from fieldtally.operators.activity import counted_tests, product_entries
from fieldtally.operators.increments import distinct_observations
from fieldtally.streaming.queries import TableUpdater


class DoctorMetricsStream(TableUpdater):
    """Keeps `LiveMetrics` up to date. ``data`` supplies the period and the tenants.

    A stream-stream join would keep every row of both streams in state indefinitely. Instead, each
    stream adds to stored totals, so a prescription may arrive any time before or after its tests.
    """

    def __init__(self, data: FieldData, root: str):
        self.data = data
        self.root = root
        self._metrics = LiveMetrics(data.inputs.spark, root)

    def start(
        self, tests: DataFrame, rx: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        tenants = self.data.registered_tenants
        period = self.data.period
        observations = distinct_observations(counted_tests(tests, tenants, period))
        events = LiveMetrics.events(observations, product_entries(rx, tenants, period))
        return self._start(events, interval)

    def read(self) -> DataFrame:
        return self._metrics.read()

    def _has_begun(self, load_id: str) -> bool:
        return self._metrics.has_added(load_id)

    def _take_in(self, load_id: str, batch_df: DataFrame) -> None:
        self._metrics.add(load_id, batch_df)

    def _follow_up(self, load_id: str) -> None:
        self._metrics.refresh(load_id)
