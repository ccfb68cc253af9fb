"""Parquet tables stored as an append-only log of commit folders.

Every write goes to a new folder and is committed only once Spark writes its success marker. Readers
never see partial writes, failed writes need no cleanup, and nothing is ever overwritten. A write
can carry a load ID for idempotency, and is skipped if that load has already been applied.
Each table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fieldtally.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    list_committed_subfolders,
    get_folder_size,
    create_marker_file,
    path_exists,
    subfolders,
)
from fieldtally.operators.grouping import first_rows
from fieldtally.operators.joins import semi_join, union_by_name
from fieldtally.period import Period
from fieldtally.schemas import Schema, to_ddl
from fieldtally.sinks.clustering import (
    BUCKET_SCHEMA,
    SMALL_PAGE_OPTIONS,
    cluster_by_bucket,
    bucket_pruning_filter,
)
from fieldtally.workspace import get_shuffle_partitions

# Compact the newer folders when a read would have to open more than this many.
MAX_LIVE_FOLDERS = 24

_WHOLE, _CHANGE = "whole", "change"
# Commit kind prefix for partial compaction: "since<version>" supersedes prior commits after that version.
_SINCE = "since"


class _Commit(NamedTuple):
    """A committed write. Its folder name is its fields joined with dashes."""

    version: str
    kind: str
    nonce: str
    load: str


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    columns = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins and unions with it.
    return spark.range(0).selectExpr(*columns).limit(0)


class _CommitLog:
    """The commits under a root path, ordered oldest first."""

    def __init__(self, spark: SparkSession, root: str, schema: Schema):
        self.spark = spark
        self.root = root
        self.schema = schema

    def next_version(self) -> int:
        commits = self._writes()
        return int(commits[-1].version) + 1 if commits else 1

    def exists(self) -> bool:
        return bool(self._writes())

    def _writes(self) -> list[_Commit]:
        return [
            _Commit(*name.split("-", 3))
            for name in list_committed_subfolders(self.spark, self.root)
        ]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.root}/{'-'.join(commit)}"

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        load: str,
        partition_by: Sequence[str],
        **options: str,
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]*", load):
            raise ValueError(
                f"a load name may hold only letters, digits and _.-, not {load!r}"
            )
        commit = _Commit(
            f"{self.next_version():010d}", kind, uuid.uuid4().hex[:8], load
        )
        rows.write.options(**SUCCESS_MARKER_OPTIONS, **options).partitionBy(
            *partition_by
        ).parquet(self._folder(commit))

    def _load(self, writes: Sequence[_Commit], schema: Schema) -> DataFrame:
        if not writes:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *map(self._folder, writes)
        )


class _LogStructuredTable(_CommitLog, ABC):
    """A table made up of its latest full snapshot and the deltas committed since.

    Deltas are compacted together, and an older folder is included only once their combined size
    reaches its own. Write volume therefore scales with the changes rather than the table size.

    With ``cluster_by`` (the tenant and further key columns), files are sorted so that looking up
    a few keys does not require a full scan.
    """

    partition_by: Sequence[str] = ()

    def __init__(
        self, spark: SparkSession, root: str, schema: Schema, cluster_by: Sequence[str]
    ):
        super().__init__(spark, root, schema)
        self.cluster_by = cluster_by

    @abstractmethod
    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``keys_df`` restricts the result to rows with a matching ``cluster_by`` key. If it is a stored
        table, Spark knows its size and filters at scan time when there are few enough keys.
        """

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Replace the entire table with ``rows``."""

    def has_load(self, load: str) -> bool:
        has_commit = any(commit.load == load for commit in self._writes())
        return has_commit or path_exists(self.spark, self._marker(load))

    def last_load(self) -> str | None:
        return next(
            (commit.load for commit in reversed(self._writes()) if commit.load), None
        )

    def superseded_folders(self) -> list[str]:
        """Return folders that are no longer read. Their load IDs stay recorded if they are deleted.

        The latest delta is always excluded, because an interrupted job rereads it on recovery.
        """
        commits = self._writes()
        retained = (
            self._live_writes()
            + [commit for commit in commits if commit.kind == _CHANGE][-1:]
        )
        return [self._folder(commit) for commit in commits if commit not in retained]

    def _marker(self, load: str) -> str:
        return f"{self.root}/_loads/{load}.applied"

    def _live_writes(self) -> list[_Commit]:
        live_commits: list[_Commit] = []
        for commit in self._writes():
            if commit.kind != _CHANGE:
                base_version = (
                    "" if commit.kind == _WHOLE else commit.kind.removeprefix(_SINCE)
                )
                live_commits = [
                    prior for prior in live_commits if prior.version <= base_version
                ]
            live_commits.append(commit)
        return live_commits

    @abstractmethod
    def _merged(self, writes: list[_Commit], is_whole: bool) -> DataFrame:
        """Return the rows to store for a single compacted commit equivalent to ``writes``."""

    def _change(self, rows: DataFrame, load: str) -> None:
        if load and self.has_load(load):
            return
        self._store(rows, _CHANGE, load)
        if len(live_commits := self._live_writes()) > MAX_LIVE_FOLDERS:
            start = find_compaction_start(
                [
                    get_folder_size(self.spark, self._folder(commit))
                    for commit in live_commits
                ]
            )
            self._supersede(
                self._merged(live_commits[start:], is_whole=start == 0), start
            )

    def _supersede(self, rows: DataFrame, start: int = 0) -> None:
        """Replace the live commits from index ``start`` onward with ``rows``."""
        live_commits = self._live_writes()
        for load in filter(None, (commit.load for commit in live_commits[start:])):
            create_marker_file(self.spark, self._marker(load))
        self._store(
            rows, _SINCE + live_commits[start - 1].version if start else _WHOLE, ""
        )

    def _store(self, rows: DataFrame, kind: str, load: str) -> None:
        if self.cluster_by:
            rows = cluster_by_bucket(rows, self.cluster_by, within=self.partition_by)
        self._write(
            rows,
            kind,
            load,
            self.partition_by,
            **SMALL_PAGE_OPTIONS if self.cluster_by else {},
        )

    def _rows_of(
        self, writes: list[_Commit], schema: Schema, keys_df: DataFrame | None = None
    ) -> DataFrame:
        storage_schema = {**schema, **BUCKET_SCHEMA} if self.cluster_by else schema
        # Spark's partition discovery handles only one root path at a time.
        commit_groups = (
            [[commit] for commit in writes]
            if self.partition_by and writes
            else [writes]
        )
        df = union_by_name(
            *(self._load(group, storage_schema) for group in commit_groups)
        )
        if writes and keys_df is not None:
            df = semi_join(
                df.filter(bucket_pruning_filter(keys_df, self.cluster_by)),
                keys_df,
                self.cluster_by,
            )
        return df.selectExpr(*schema)


class StoredTable(_LogStructuredTable):
    """A table that supports appends and full replacement.

    ``combine`` is applied during compaction and can aggregate the rows, for example into sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        super().__init__(spark, root, schema, cluster_by)
        self.partition_by = partition_by
        self.combine = combine

    def append(self, rows: DataFrame, load: str = "") -> None:
        self._change(rows.selectExpr(*self.schema), load)

    def replace(self, rows: DataFrame) -> None:
        self._supersede(rows.selectExpr(*self.schema))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        return self._rows_of(self._live_writes(), self.schema, keys_df)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return a bucket-pruned superset of `read` without a shuffle, for callers that join it anyway."""
        storage_schema = {**self.schema, **BUCKET_SCHEMA}
        df = self._rows_of(self._live_writes(), storage_schema)
        return df.filter(bucket_pruning_filter(keys_df, self.cluster_by)).select(
            *self.schema
        )

    def read_load(self, load: str) -> DataFrame:
        """Return the rows appended by the given load."""
        return self._rows_of(
            [commit for commit in self._writes() if commit.load == load], self.schema
        )

    def _merged(self, writes: list[_Commit], is_whole: bool) -> DataFrame:
        return self.combine(self._rows_of(writes, self.schema)).selectExpr(*self.schema)


class KeyedTable(_LogStructuredTable):
    """A merge-on-read table with one row per key. Merges write only their changes; reads deduplicate.

    The row from the latest merge is kept, unless ``precedence`` orders a key's rows differently.
    ``cluster_by`` must be a subset of the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema, cluster_by)
        self.key = key
        self.precedence = precedence

    def merge(
        self, upserts: DataFrame, deletes: DataFrame | None = None, load: str = ""
    ) -> None:
        """Apply ``deletes``, then ``upserts``. Keys must be unique within each input."""
        changes = [upserts.selectExpr(*self.schema, "false AS _deleted")]
        if deletes is not None:
            changes.append(deletes.selectExpr(*self.key, "true AS _deleted"))
        self._change(self._stamped(union_by_name(*changes)), load)

    def replace(self, rows: DataFrame) -> None:
        self._supersede(
            self._stamped(rows.selectExpr(*self.schema, "false AS _deleted"))
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        return (
            self._winners(self._live_writes(), keys_df)
            .filter("NOT _deleted")
            .select(*self.schema)
        )

    def _merged(self, writes: list[_Commit], is_whole: bool) -> DataFrame:
        """Deduplicate the commits, retaining tombstones while an older folder may still contain their keys."""
        return self._winners(writes).filter("NOT _deleted" if is_whole else "true")

    def _winners(
        self, writes: list[_Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self._rows_of(
            writes,
            {**self.schema, "_deleted": "boolean", "_version": "bigint"},
            keys_df,
        )
        if all(commit.kind == _WHOLE for commit in writes):
            return df
        return first_rows(df, self.key, [*self.precedence, "_version DESC", "_deleted"])

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", f"{self.next_version()}L AS _version")


class DatePartitionedTable(_CommitLog):
    """A date-partitioned table in which any period can be replaced independently.

    A replacement covers every day in its period, including days for which it has no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Schema,
        date_column: str,
        sort_by: Sequence[str],
    ):
        super().__init__(spark, root, schema)
        self.date_column = date_column
        self.sort_by = sort_by

    def replace_period(self, rows: DataFrame, period: Period) -> None:
        sorted_df = range_partition_and_sort(
            rows.select(*self.schema), [self.date_column, *self.sort_by]
        )
        self._write(
            sorted_df,
            _CHANGE,
            f"{period.first_day}_{period.last_day}",
            [self.date_column],
        )

    def read(self) -> DataFrame:
        """Read the table. Filters on the date column use partition pruning."""
        dfs = []
        for commit, days in self._current_days():
            if days:
                date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
                dfs.append(
                    self._load([commit], self.schema).filter(
                        f"{self.date_column} IN ({date_literals})"
                    )
                )
        if not dfs:
            return empty_table(self.spark, self.schema)
        return union_by_name(*dfs).select(*self.schema)

    def superseded_folders(self) -> list[str]:
        """Return folders that are no longer read: fully superseded commits and replaced date partitions."""
        folders = []
        for commit, days in self._current_days():
            folder, prefix = self._folder(commit), f"{self.date_column}="
            partitions = {
                name
                for name in subfolders(self.spark, folder)
                if name.startswith(prefix)
            }
            superseded = partitions - {f"{prefix}{day}" for day in days}
            folders += [f"{folder}/{name}" for name in superseded] if days else [folder]
        return sorted(folders)

    def _current_days(self) -> Iterator[tuple[_Commit, set[date]]]:
        """Yield each commit with the days in its period that no later commit has replaced."""
        covered_days: set[date] = set()
        for commit in reversed(self._writes()):
            first_day, last_day = map(date.fromisoformat, commit.load.split("_"))
            days = {
                first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
            } - covered_days
            covered_days |= days
            yield commit, days


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first folder that is no larger than all newer folders combined.

    ``sizes`` is ordered oldest first. Falls back to the second-to-last index.
    """
    candidates = (
        index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
    )
    return next(candidates, len(sizes) - 2)


def range_partition_and_sort(rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows for evenly sized files, so a large tenant spans several in order."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return rows.repartitionByRange(num_partitions, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
