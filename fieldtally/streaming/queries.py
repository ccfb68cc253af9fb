"""Helpers for starting streaming queries and replaying historical data through them.

No job sets a watermark: a tenth of all uploads arrive days or weeks late, and none may be dropped.
Each job stores its checkpoint next to its tables, so it resumes when restarted with the same root.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldtally.schemas import INPUT_TABLES
from fieldtally.session import changed_settings
from fieldtally.sources.arrivals import arrived_between, split_date_ranges
from fieldtally.sources.source import Source
from fieldtally.workspace import (
    SHUFFLE_PARTITIONS_SETTING,
    new_temp_path,
    run_concurrently,
    get_shuffle_partitions,
)

# Queries keep state for every record they have seen, which outgrows the default on-heap state store.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


class TableUpdater(ABC):
    """Base class for streaming jobs that apply each micro-batch to the tables stored under ``root``."""

    root: str

    @abstractmethod
    def _has_begun(self, load_id: str) -> bool:
        """Return whether `_take_in` has completed for this load."""

    @abstractmethod
    def _take_in(self, load_id: str, batch_df: DataFrame) -> None:
        """Write the micro-batch to storage, evaluating it exactly once."""

    def _follow_up(self, load_id: str) -> None:
        """Update downstream tables from the stored load. Must be idempotent."""

    def _start(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        """Start the query. With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped.

        Without one, it processes all available data and then terminates.
        """
        writer = stream.writeStream.outputMode("update").foreachBatch(self._apply)
        return _start_query(stream.sparkSession, writer, self.root, interval)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if self._has_begun(load_id):
            # Spark commits state while evaluating a batch, so a retried batch must still be evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._take_in(load_id, batch_df)
        self._follow_up(load_id)


def start_file_sink(
    stream: DataFrame, root: str, partition_by: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row to ``<root>/rows`` exactly once. See `TableUpdater` for ``interval``."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/rows")
        .partitionBy(partition_by)
    )
    return _start_query(stream.sparkSession, writer, root, interval)


def replay(
    tables: Mapping[str, DataFrame],
    arrival_column: str,
    cutoff_dates: Sequence[date],
    start_job: Callable[..., StreamingQuery],
) -> None:
    """Replay stored input tables through a streaming job in arrival order.

    ``start_job`` takes one stream per table. The job is restarted after each date range is written
    and resumes from its checkpoint, as a scheduled run would.
    """
    spark = next(iter(tables.values())).sparkSession
    landing_path = new_temp_path(spark, "landing")
    for date_range in split_date_ranges(cutoff_dates):
        is_in_range = arrived_between(arrival_column, *date_range)
        write_tasks = [
            partial(
                df.filter(is_in_range).write.parquet,
                f"{landing_path}/{name}",
                mode="append",
            )
            for name, df in tables.items()
        ]
        run_concurrently(spark, write_tasks)
        streams = (
            Source(f"{landing_path}/{name}").stream(spark, INPUT_TABLES[name])
            for name in tables
        )
        start_job(*streams).awaitTermination()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, root: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{root}/checkpoint").trigger(
        **trigger
    )
    # A query reads its state store provider and state partition count from the session at
    # startup, and each state partition writes files in every batch.
    with _start_lock:
        settings = {
            name: spark.conf.get(name, None) or value
            for name, value in _ROCKSDB_STATE_CONF.items()
        }
        settings[SHUFFLE_PARTITIONS_SETTING] = str(get_shuffle_partitions(spark))
        with changed_settings(spark, settings):
            return writer.start()
