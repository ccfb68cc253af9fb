"""Update doctor metrics incrementally from new rows, without recomputing the month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, negative

from fieldtally.field_data import FieldData
from fieldtally.functions.measures import sums
from fieldtally.operators import increments
from fieldtally.operators.joins import skew_safe_join, semi_join, union_by_name
from fieldtally.operators.metrics import (
    METRIC_COLUMNS,
    METRIC_KEY,
    attribute_prescriptions,
)
from fieldtally.schemas import BOOKING, CONTACT, count_columns, text_columns
from fieldtally.sinks.tables import KeyedTable, StoredTable
from fieldtally.workspace import materialize, materialize_as_table

_RX_SUM_COLUMNS = ("total_rx", "total_strips")
# A metrics row aggregates the visits merged into it and is deleted when its visit count reaches zero.
_ROW_SUM_COLUMNS = ("visits", *_RX_SUM_COLUMNS)
_METRICS_SCHEMA = {
    **text_columns(*CONTACT, "unmerged_o_id"),
    **count_columns("doc_total_camps", "total_tests", *_ROW_SUM_COLUMNS),
}


class LiveMetrics:
    """Maintains one period's doctor metrics and the state needed to update them incrementally.

    Each load reads state only for the affected bookings, subtracts their previous contributions
    from the metrics and adds their current ones. Every table tracks its applied loads, so loads
    are idempotent: one can be replayed at any time, including after a partial failure, and only
    the missing writes are made.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._seen = StoredTable(
            spark, f"{root}/seen", increments.OBSERVATION_SCHEMA, cluster_by=BOOKING
        )
        self._increments = StoredTable(
            spark,
            f"{root}/increments",
            {**increments.INCREMENT_SCHEMA, **count_columns(*_RX_SUM_COLUMNS)},
            cluster_by=BOOKING,
            combine=increments.add_up_visits,
        )
        self._metrics = KeyedTable(
            spark, f"{root}/metrics", _METRICS_SCHEMA, METRIC_KEY, cluster_by=CONTACT
        )

    def read(self) -> DataFrame:
        """Return the doctor metrics across all applied loads."""
        return self._metrics.read().select(*METRIC_COLUMNS)

    def apply(self, load_id: str, batch: FieldData) -> None:
        """Apply a batch of new activity, which may contain duplicates of tests from earlier loads."""
        if self._metrics.has_load(load_id):
            return
        observed = materialize_as_table(
            increments.distinct_observations(batch.counted_tests)
        )
        self._seen.append(
            skew_safe_join(
                observed, self._seen.read(observed), observed.columns, "left_anti"
            ),
            load_id,
        )
        self.add(
            load_id, self.events(self._seen.read_load(load_id), batch.product_entries)
        )
        self.refresh(load_id)

    @staticmethod
    def events(new_observations: DataFrame, entries: DataFrame) -> DataFrame:
        """Union previously unseen tests and days with new prescription entries."""
        rx_events = entries.filter("o_id IS NOT NULL").selectExpr(
            *BOOKING, "rx_count AS total_rx", "strips AS total_strips"
        )
        return union_by_name(new_observations, rx_events)

    def has_added(self, load_id: str) -> bool:
        return self._increments.has_load(load_id)

    def add(self, load_id: str, events: DataFrame) -> None:
        """Append the per-visit and per-booking increments from a load's `events`.

        Metrics are updated by deltas, so any pending `refresh` of the previous load runs first.
        """
        if previous_load_id := self._increments.last_load():
            self.refresh(previous_load_id)
        self._increments.append(
            increments.count_observations(events, *sums(*_RX_SUM_COLUMNS)), load_id
        )

    def refresh(self, load_id: str) -> None:
        """Update the metrics rows affected by the most recently added load."""
        if self._metrics.has_load(load_id):
            return
        added = self._increments.read_load(load_id)
        current_state = materialize(self._increments.read(added))
        negated = {name: negative(name) for name in _ROW_SUM_COLUMNS}
        retractions = _compute_booking_contributions(
            increments.revert_load(current_state, added)
        ).withColumns(negated)
        deltas = materialize_as_table(
            union_by_name(_compute_booking_contributions(current_state), retractions)
        )
        combined = union_by_name(
            semi_join(self._metrics.read(deltas), deltas, METRIC_KEY), deltas
        )
        updated = materialize(
            combined.groupBy(*METRIC_KEY).agg(*sums(*_ROW_SUM_COLUMNS))
        )
        self._metrics.merge(
            updated.filter("visits > 0"),
            deletes=updated.filter("visits = 0"),
            load=load_id,
        )


def _compute_booking_contributions(booking_increments: DataFrame) -> DataFrame:
    """Compute the bookings' contribution to each metrics row, given all their increments."""
    totals = increments.add_up_visits(booking_increments)
    visits = totals.filter("total_camps > 0").drop(*_RX_SUM_COLUMNS)
    booking_rx = totals.filter("has_product IS NULL").select(*BOOKING, *_RX_SUM_COLUMNS)
    return attribute_prescriptions(visits, booking_rx, count("*").alias("visits"))
