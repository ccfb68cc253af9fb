"""A co-bucketed extract of tests and prescription forms that reports can join without a shuffle.

Both tables are bucketed by tenant and booking. Counting tests per visit, aggregating forms per booking
and joining the two all happen within a bucket, so only the aggregated visits are shuffled. This pays
off when a period is reported more than once, for example daily.

Each bucket is processed by a single task, which Spark cannot split. Skewed bookings are therefore
stored separately and processed with the regular, unbucketed plan.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldtally.field_data import FieldData
from fieldtally.filesystem import (
    list_committed_subfolders,
    create_marker_file,
    qualify_path,
)
from fieldtally.operators.activity import summarize_rx, summarize_visits
from fieldtally.operators.grouping import get_max_rows_per_key
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.operators.metrics import METRIC_COLUMNS, merge_attributed_visits
from fieldtally.period import Period
from fieldtally.schemas import BOOKING, VISIT, to_ddl, text_columns
from fieldtally.sinks.catalog import create_table_if_not_exists, table_name
from fieldtally.sources.inputs import ACTIVITY_TABLES
from fieldtally.workspace import (
    materialize_as_table,
    run_concurrently,
    get_shuffle_partitions,
)

_SCHEMAS = {
    "tests": {
        **text_columns(*VISIT, "test_id"),
        "camp_ts": "timestamp_ntz",
        "has_product": "boolean",
    },
    "forms": {
        **text_columns(*BOOKING),
        "camp_ts": "timestamp_ntz",
        "rx_count": "int",
        "strips": "int",
    },
}


class BookingExtract:
    """A versioned extract stored as ``<root>/<version>-<buckets>-<nonce>``.

    Reads use the latest committed version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def refresh(self, data: FieldData, buckets: int | None = None) -> None:
        """Write a new version with the reportable tests and per-form Rx and strip counts from ``data``.

        Uses the tenants' products as configured at refresh time. ``buckets`` defaults to the number of
        shuffle partitions; aim for one bucket per 100 to 500 MB of tests.
        """
        data.inputs.check("tenant_config", "registry", *ACTIVITY_TABLES)
        buckets, latest = (
            buckets or get_shuffle_partitions(self.spark),
            self._current() or "0",
        )
        folder = f"{self.root}/{int(latest.split('-')[0]) + 1:010d}-{buckets}-{uuid.uuid4().hex[:8]}"
        tables = {
            "tests": data.counted_tests,
            "forms": data.product_entries.filter("o_id IS NOT NULL"),
        }
        counts_df = (
            union_by_name(*(df.select(*BOOKING) for df in tables.values()))
            .groupBy(*BOOKING)
            .count()
        )
        hot_keys_df = materialize_as_table(
            counts_df.filter(f"count > {get_max_rows_per_key(self.spark)}")
        )
        has_skew = not hot_keys_df.isEmpty()

        def write_table(name: str) -> None:
            df = tables[name].select(*_SCHEMAS[name])
            location = f"{folder}/{name}"
            skewed_df = (
                skew_safe_join(df, hot_keys_df, BOOKING, "left_semi")
                if has_skew
                else df.limit(0)
            )
            skewed_df.write.parquet(f"{location}_crowded")
            # Bucketing and shuffle partitioning use the same hash, so this writes one sorted file per bucket.
            bucketed_df = skew_safe_join(
                df, hot_keys_df, BOOKING, "left_anti"
            ).repartition(buckets, *BOOKING)
            bucketed_df.write.bucketBy(buckets, *BOOKING).sortBy(*BOOKING).saveAsTable(
                table_name(self.spark, location),
                "parquet",
                path=qualify_path(self.spark, location),
            )

        run_concurrently(self.spark, [partial(write_table, name) for name in tables])
        create_marker_file(self.spark, f"{folder}/_SUCCESS")

    def credited_visits(self, period: Period) -> DataFrame:
        """Join the bucketed visits to their booking's Rx and strip counts without a shuffle."""
        visits_df, rx_df = _summarize_activity(*map(self._bucketed, _SCHEMAS), period)
        return visits_df.join(rx_df.hint("merge"), list(BOOKING), "left")

    def doctor_metrics(self, period: Period) -> DataFrame:
        """Compute `FieldData.doctor_metrics` for all or part of the extract's period."""
        visits_df, rx_df = _summarize_activity(*map(self._crowded, _SCHEMAS), period)
        attributed_df = union_by_name(
            self.credited_visits(period), skew_safe_join(visits_df, rx_df, BOOKING)
        )
        return merge_attributed_visits(attributed_df).select(*METRIC_COLUMNS)

    def _current(self) -> str | None:
        return max(list_committed_subfolders(self.spark, self.root), default=None)

    def _location(self, name: str) -> str:
        if not (current_version := self._current()):
            raise FileNotFoundError(f"{self.root} holds no finished extract")
        return f"{self.root}/{current_version}/{name}"

    def _bucketed(self, name: str) -> DataFrame:
        """Read a bucketed table, registering it if needed since only the catalog stores bucket metadata."""
        location = self._location(name)
        bucket_cols = ", ".join(BOOKING)
        buckets = location.split("/")[-2].split("-")[1]
        bucket_spec = f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {buckets} BUCKETS"
        return self.spark.table(
            create_table_if_not_exists(
                self.spark, location, _SCHEMAS[name], bucket_spec
            )
        )

    def _crowded(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(_SCHEMAS[name])).parquet(
            f"{self._location(name)}_crowded"
        )


def _summarize_activity(
    tests_df: DataFrame, forms_df: DataFrame, period: Period
) -> tuple[DataFrame, DataFrame]:
    visits_df = summarize_visits(
        tests_df.filter(period.contains()), period.within_one_month
    )
    return visits_df, summarize_rx(forms_df.filter(period.contains()))
