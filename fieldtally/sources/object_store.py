"""Document stores backed by table rows or by files that Spark tasks list and read.

Both expose a metadata-only `listing`. Callers filter it, and only the selected objects are read.
"""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from fieldtally.filesystem import qualify_path
from fieldtally.operators.joins import skew_safe_join, union_by_name
from fieldtally.task_files import locate
from fieldtally.workspace import materialize_as_table, get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_LISTING_SCHEMA = pa.schema(
    {
        "object_path": "string",
        "is_folder": "bool",
        "size_bytes": "int64",
        "nanos": "int64",
    }
)
_ENTRIES_PER_BATCH = 10_000
_MAX_BODY_BYTES = 1 << 30


class ObjectStore(ABC):
    """A store of objects uniquely identified by the ``key`` columns."""

    key: Sequence[str] = ("object_path",)

    @property
    @abstractmethod
    def listing(self) -> DataFrame:
        """The key, ``size_bytes`` and ``updated_ts`` of every object, including empty and hidden ones."""

    @abstractmethod
    def with_bodies(self, objects_df: DataFrame) -> DataFrame:
        """Add a ``body`` column to `listing` rows. It is null if the content is not valid text."""

    @abstractmethod
    def ranges(self, objects_df: DataFrame) -> DataFrame:
        """Split objects from the `listing` at the ascending byte offsets in their ``cuts`` column.

        Returns one row per byte range, with ``start``, ``stop`` and ``content`` columns. An
        object's ranges are distributed across all tasks.
        """

    def chunks(self, objects_df: DataFrame, size: int) -> DataFrame:
        """Split each object into `ranges` of at most ``size`` bytes."""
        offsets = expr(
            f"array_append(sequence(0L, size_bytes - 1, {size:d}L), size_bytes)"
        )
        return self.ranges(
            objects_df.where("size_bytes > 0").withColumn("cuts", offsets)
        )


class TableStore(ObjectStore):
    """A store backed by a table with one row per key and a ``body`` column."""

    def __init__(self, rows: DataFrame, key: Sequence[str] = ObjectStore.key):
        self.key = key
        self._rows = rows

    @cached_property
    def listing(self) -> DataFrame:
        return self._rows.withColumn(
            "size_bytes", octet_length("body").cast("bigint")
        ).drop("body")

    def with_bodies(self, objects_df: DataFrame) -> DataFrame:
        joined_df = skew_safe_join(
            self._rows.select(*self.key, "body"), objects_df, self.key, "inner"
        )
        return _repartition_by_key(joined_df, *self.key)

    def ranges(self, objects_df: DataFrame) -> DataFrame:
        joined_df = skew_safe_join(
            self._rows.select(*self.key, "body"), objects_df, self.key, "inner"
        )
        content_sql = (
            "substr(bytes, int(cuts[n - 1]) + 1, int(cuts[n] - cuts[n - 1])) AS content"
        )
        # The outer lambda ensures the body is cast to binary only once.
        ranges_expr = expr(
            f"inline(transform(array(binary(body)), bytes -> {_chunk_ranges_sql(content_sql)})[0])"
        )
        return _repartition_by_key(
            joined_df.select(*objects_df.drop("cuts").columns, ranges_expr),
            *self.key,
            "start",
        )


class FolderStore(ObjectStore):
    """A store backed by the files in a directory tree, keyed by path relative to the root.

    A file that is deleted or resized after listing is read as null, never as partial content.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = qualify_path(spark, root)

    @cached_property
    def listing(self) -> DataFrame:
        """List files using a distributed breadth-first traversal.

        Each level is materialized as a table, which keeps the listing off the driver and task retries cheap.
        On a mounted file system, the entries of a very large folder are distributed across all tasks.
        """
        scan_frontier = partial(_scan_frontier, self._root)
        levels = []
        frontier_df = self._spark.range(1, numPartitions=1).selectExpr(
            "'' AS object_path", "true AS is_folder"
        )
        while True:
            levels.append(
                materialize_as_table(
                    frontier_df.mapInArrow(
                        scan_frontier, from_arrow_schema(_LISTING_SCHEMA)
                    )
                )
            )
            pending_df = (
                levels[-1]
                .where("is_folder IS NOT FALSE")
                .select("object_path", "is_folder")
            )
            if pending_df.isEmpty():
                break
            frontier_df = _repartition_by_key(pending_df, "object_path")
        updated_ts_sql = (
            "CAST(timestamp_micros(nanos DIV 1000) AS timestamp_ntz) AS updated_ts"
        )
        return (
            union_by_name(*levels)
            .where("NOT is_folder")
            .selectExpr("object_path", "size_bytes", updated_ts_sql)
        )

    def with_bodies(self, objects_df: DataFrame) -> DataFrame:
        """Add each file's ``body``. It is also null for files too large for one value; read those with `ranges`."""
        within_limit = f"size_bytes <= {_MAX_BODY_BYTES}"
        content_df = self.ranges(
            objects_df.withColumn(
                "cuts", expr(f"array(0L, IF({within_limit}, size_bytes, 0))")
            )
        )
        body_sql = (
            f"IF({within_limit}, try_validate_utf8(string(content)), NULL) AS body"
        )
        return content_df.selectExpr(*objects_df.columns, body_sql)

    def ranges(self, objects_df: DataFrame) -> DataFrame:
        root = self._root

        def read_ranges(batches: Batches) -> Batches:
            file_system, base_path = locate(root)

            def read_range(
                object_path: str, size_bytes: int, start: int, stop: int
            ) -> bytes | None:
                try:
                    with file_system.open_input_file(
                        f"{base_path}/{object_path}"
                    ) as file:
                        return (
                            file.read_at(stop - start, start)
                            if file.size() == size_bytes
                            else None
                        )
                except FileNotFoundError:
                    return None

            for batch in batches:
                byte_ranges = batch.select(
                    ["object_path", "size_bytes", "start", "stop"]
                ).to_pylist()
                for row_index, byte_range in enumerate(byte_ranges):
                    content = pa.array([read_range(**byte_range)], pa.binary())
                    yield batch.take([row_index]).append_column("content", content)

        ranges_df = objects_df.select(
            *objects_df.drop("cuts").columns, expr(f"inline({_chunk_ranges_sql()})")
        )
        schema = StructType(list(ranges_df.schema)).add("content", BinaryType())
        return _repartition_by_key(ranges_df, "object_path", "start").mapInArrow(
            read_ranges, schema
        )


def _scan_frontier(root: str, frontier: Batches) -> Batches:
    """List each folder in the frontier and stat each path whose type is unknown."""
    file_system, base_path = locate(root)
    for batch in frontier:
        paths_to_stat = (
            batch["object_path"].filter(batch["is_folder"].is_null()).to_pylist()
        )
        yield _stat_paths(file_system, base_path, paths_to_stat)
        for path in batch["object_path"].filter(batch["is_folder"]).to_pylist():
            try:
                yield from _list_folder(file_system, base_path, path and f"{path}/")
            except FileNotFoundError:
                # Only the root must exist. Subfolders may have been deleted since they were listed.
                if not path:
                    raise


def _list_folder(file_system: FileSystem, base_path: str, folder: str) -> Batches:
    """List a folder in batches. Object store listings include sizes and timestamps; mounts need a stat per entry.

    On a mount, names are streamed and stat calls beyond the first batch are deferred to other tasks.
    """
    if not isinstance(file_system, LocalFileSystem):
        file_infos = file_system.get_file_info(FileSelector(f"{base_path}/{folder}"))
        for offset in range(0, len(file_infos), _ENTRIES_PER_BATCH):
            entries = file_infos[offset : offset + _ENTRIES_PER_BATCH]
            yield _to_listing_batch(
                [folder + entry.base_name for entry in entries], entries
            )
        return
    with os.scandir(f"{base_path}/{folder}") as entries:
        paths = (folder + entry.name for entry in entries)
        yield _stat_paths(
            file_system, base_path, list(islice(paths, _ENTRIES_PER_BATCH))
        )
        while deferred_rows := [
            {"object_path": path} for path in islice(paths, _ENTRIES_PER_BATCH)
        ]:
            yield pa.RecordBatch.from_pylist(deferred_rows, _LISTING_SCHEMA)


def _stat_paths(
    file_system: FileSystem, base_path: str, paths: list[str]
) -> pa.RecordBatch:
    return _to_listing_batch(
        paths, file_system.get_file_info([f"{base_path}/{path}" for path in paths])
    )


def _to_listing_batch(paths: list[str], entries: list[FileInfo]) -> pa.RecordBatch:
    rows = [
        dict(
            zip(
                _LISTING_SCHEMA.names,
                (path, not entry.is_file, entry.size, entry.mtime_ns),
            )
        )
        for path, entry in zip(paths, entries)
        if entry.type in (FileType.File, FileType.Directory)
    ]
    return pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def _chunk_ranges_sql(*extra_fields: str) -> str:
    fields = ", ".join(["cuts[n - 1] AS start", "cuts[n] AS stop", *extra_fields])
    return f"transform(sequence(1, size(cuts) - 1), n -> struct({fields}))"


def _repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition with an explicit count to prevent AQE coalescing, since row size understates the work per row."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)
