"""An input table's location, format and mapping to a declared schema."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from fieldtally.filesystem import is_folder
from fieldtally.period import Period
from fieldtally.schemas import OPTIONAL_COLUMNS, Schema, to_ddl
from fieldtally.sources.database import (
    day_predicates,
    quantile_statement,
    range_predicates,
)
from fieldtally.sources.object_store import FolderStore
from fieldtally.sources.time_index import TimeIndex

# Format name for a folder or bucket that is read as one row per object.
OBJECT_STORE = "objects"

# Formats whose readers accept an explicit schema and resolve its columns by name.
_SCHEMA_ON_READ_FORMATS = ("parquet", "orc", "json")
# Text formats, which have no column types to validate.
_UNTYPED_FORMATS = ("csv", "json")

# Default micro-batch size limit for processing a backlog, used unless the source sets its own.
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(16 << 30)}

# For each declared type, the database types that can be cast to it losslessly.
_CASTABLE_TYPES = {
    "string": ("tinyint", "smallint", "int", "bigint"),
    "int": ("boolean", "tinyint", "smallint"),
    "timestamp_ntz": ("date",),
}


class SchemaMismatchError(ValueError):
    """Raised when a source is missing a required column or has a column of an incompatible type."""


@dataclass(frozen=True)
class Source:
    """The location and read configuration of an input table.

    Attributes:
        location: A path, or the table name for ``jdbc``.
        format: ``parquet``, ``orc``, ``json``, ``csv`` (with a header), ``jdbc`` or ``objects``.
        options: Spark reader options. Excluded from the repr because they may contain credentials.
        columns: Maps declared column names to source column names, where they differ.
        day_column: The date partition column, if the files are partitioned by the day of ``camp_ts``.
        time_index: The `TimeIndex` folder, for files that are not partitioned by day.
        split_by: For ``jdbc``, the column whose quantiles partition the read when no period is given.
        connections: The number of partitions in a ``split_by`` read.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    day_column: str | None = None
    time_index: str | None = None
    split_by: str | None = None
    connections: int = 16

    def read(
        self, spark: SparkSession, schema: Schema, period: Period | None = None
    ) -> DataFrame:
        """Read the table with exactly the declared columns and types.

        ``period`` is only a hint, used to prune partitions or files outside the period or to split a
        JDBC read into one task per day. The caller must still filter the rows.
        """
        if self.format in _SCHEMA_ON_READ_FORMATS:
            if self.time_index and period:
                candidate_files = TimeIndex(spark, self.time_index).touching(
                    self._files(spark), period
                )
                return self._declared(self._load_files(candidate_files, schema), schema)
            if not self.day_column:
                return self._load_declared(spark.read, schema)
            df = self._load_declared(spark.read, {**schema, self.day_column: "date"})
            return (df.filter(period.touches(self.day_column)) if period else df).drop(
                self.day_column
            )
        raw_df = self._load_as_is(spark, period, split=True)
        actual_types = self._types_in(raw_df, schema)
        self._raise_on(_missing_column_errors(actual_types))
        return raw_df.select(
            [
                (col(self._quoted(name)) if actual_types[name] else lit(None))
                .cast(expected_type)
                .alias(name)
                for name, expected_type in schema.items()
            ]
        )

    def stream(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the files arriving at the location as a stream with the declared schema."""
        if self.format not in _SCHEMA_ON_READ_FORMATS:
            raise ValueError(f"a {self.format} source cannot be read as a stream")
        has_rate_limit = any(
            name.lower().endswith("pertrigger") for name in self.options
        )
        return self._load_declared(
            spark.readStream.options(**{} if has_rate_limit else _BATCH_LIMIT_OPTIONS),
            schema,
        )

    def update_index(self, spark: SparkSession) -> TimeIndex:
        """Add new and modified files to the ``time_index``."""
        if not self.time_index or self.format not in _SCHEMA_ON_READ_FORMATS:
            raise ValueError(
                f"{self.location} needs a time_index and one of {', '.join(_SCHEMA_ON_READ_FORMATS)}"
            )
        index = TimeIndex(spark, self.time_index)
        timestamps_df = self._load_files(
            index.lacking(self._files(spark)), {"camp_ts": "timestamp_ntz"}
        )
        index.add(timestamps_df, self._quoted("camp_ts"))
        return index

    def check(self, spark: SparkSession, schema: Schema) -> None:
        """Validate the source against the schema, raising `SchemaMismatchError` with all errors found."""
        if self.format == OBJECT_STORE:
            return self._raise_on(
                [] if is_folder(spark, self.location) else ["the folder is missing"]
            )
        actual_types = self._types_in(self._load_as_is(spark), schema)
        castable_types = _CASTABLE_TYPES if self.format == "jdbc" else {}
        type_errors = [
            f"{name} is {actual_types[name]}, not {expected_type}"
            for name, expected_type in schema.items()
            if self.format not in _UNTYPED_FORMATS
            and actual_types[name]
            not in (None, expected_type, *castable_types.get(expected_type, ()))
        ]
        self._raise_on(_missing_column_errors(actual_types) + type_errors)

    def _load_declared(
        self, reader: DataFrameReader | DataStreamReader, schema: Schema
    ) -> DataFrame:
        df = reader.load(
            self.location, self.format, self._own_schema(schema), **self.options
        )
        return self._declared(df, schema)

    def _declared(self, df: DataFrame, schema: Schema) -> DataFrame:
        # Spark appends partition columns even if they are not in the schema.
        return df.selectExpr(*(f"{self._quoted(name)} AS {name}" for name in schema))

    def _own_schema(self, schema: Schema) -> str:
        return to_ddl(
            {self._quoted(name): sql_type for name, sql_type in schema.items()}
        )

    def _files(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.location, "binaryFile", **self.options)

    def _load_files(self, files: DataFrame, schema: Schema) -> DataFrame:
        """Read only the given files by passing Spark an explicit path list with glob characters escaped."""
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path)
            for row in files.toLocalIterator()
        ]
        base_options = (
            {"basePath": self.location}
            if is_folder(files.sparkSession, self.location)
            else {}
        )
        reader = files.sparkSession.read.options(**{**base_options, **self.options})
        return reader.load(paths, self.format, self._own_schema(schema))

    def _load_as_is(
        self, spark: SparkSession, period: Period | None = None, split: bool = False
    ) -> DataFrame:
        if self.format == "jdbc":
            properties = {"preferTimestampNTZ": "true", **self.options}
            read_jdbc = partial(
                spark.read.jdbc, properties.pop("url"), properties=properties
            )
            auto_split = split and "partitionColumn" not in properties
            return read_jdbc(
                self.location,
                predicates=(
                    self._database_parts(read_jdbc, period) if auto_split else None
                ),
            )
        if self.format == OBJECT_STORE:
            store = FolderStore(spark, self.location)
            return store.with_bodies(store.listing)
        defaults = {"header": "true", "escape": '"'} if self.format == "csv" else {}
        return spark.read.load(
            self.location, self.format, **{**defaults, **self.options}
        )

    def _database_parts(
        self, read_jdbc: Callable[[str], DataFrame], period: Period | None
    ) -> list[str] | None:
        if period:
            return day_predicates(self.columns.get("camp_ts", "camp_ts"), period)
        if not self.split_by:
            return None
        column = self.columns.get(self.split_by, self.split_by)
        quantiles = read_jdbc(
            f"({quantile_statement(self.location, column, self.connections)}) cuts"
        ).collect()
        return range_predicates(column, (boundary for _, boundary in sorted(quantiles)))

    def _quoted(self, name: str) -> str:
        return f"`{self.columns.get(name, name)}`"

    def _types_in(self, df: DataFrame, schema: Schema) -> dict[str, str | None]:
        source_types = {name.lower(): sql_type for name, sql_type in df.dtypes}
        return {
            name: source_types.get(self.columns.get(name, name).lower())
            for name in schema
        }

    def _raise_on(self, errors: list[str]) -> None:
        if errors:
            raise SchemaMismatchError(f"{self.location}: {'; '.join(errors)}")


def _missing_column_errors(actual_types: Mapping[str, str | None]) -> list[str]:
    return [
        f"{name} is missing"
        for name, sql_type in actual_types.items()
        if sql_type is None and name not in OPTIONAL_COLUMNS
    ]
