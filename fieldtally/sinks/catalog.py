"""External tables in the session catalog. They reference data files but never manage or delete them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from hashlib import sha256
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from fieldtally.filesystem import qualify_path
from fieldtally.schemas import Schema, to_ddl

_WATERMARK_PROPERTY = "fieldtally.mark"
_PARTITIONS_PER_STATEMENT = 1000


def table_name(spark: SparkSession, location: str) -> str:
    """Derive a unique table name from the location's last segment and a hash of its qualified path."""
    stem = re.sub(r"[^a-z0-9]+", "_", location.rpartition("/")[2].lower())
    return f"fieldtally_{stem}_{sha256(qualify_path(spark, location).encode()).hexdigest()[:16]}"


def create_table_if_not_exists(
    spark: SparkSession,
    location: str,
    schema: Schema,
    layout_clause: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> str:
    """Create the table if needed and return its name. ``layout_clause`` is the partitioning or bucketing DDL."""
    name = table_name(spark, location)
    option_items = (options or {}).items()
    options_sql = ", ".join(
        f"{_literal(key)} {_literal(value)}" for key, value in option_items
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(schema)}) USING {file_format} "
        f"{options_sql and f'OPTIONS ({options_sql})'} {layout_clause} LOCATION {_literal(qualify_path(spark, location))}"
    )
    return name


class ExternalPartitionedTable:
    """An external table with custom partition locations. Filters on partition keys prune the folders read.

    A watermark table property tracks sync progress, so each change is applied to a persistent catalog once.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        partition_schema: Schema,
        file_format: str,
        options: Mapping[str, str],
    ):
        self.spark = spark
        self.keys = partition_schema
        self._is_new = not spark.catalog.tableExists(table_name(spark, location))
        layout_clause = f"PARTITIONED BY ({', '.join(partition_schema)})"
        self.name = create_table_if_not_exists(
            spark,
            location,
            {**schema, **partition_schema},
            layout_clause,
            file_format,
            options,
        )

    def catch_up(
        self,
        watermark: str | None,
        get_changes_since: Callable[[str], tuple[DataFrame, DataFrame]],
    ) -> None:
        """Sync partitions up to ``watermark``. If interrupted, the next call completes the sync.

        ``get_changes_since`` takes the previous watermark and returns the keys of removed partitions,
        and the keys and ``folder`` of added partitions. Both are streamed to the catalog in batches.
        Without a ``watermark``, the sync is treated as partial and the stored watermark is unchanged.
        """
        properties = (
            {}
            if self._is_new
            else dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        )
        if watermark and properties.get(_WATERMARK_PROPERTY) == watermark:
            return
        removed_df, added_df = get_changes_since(
            properties.get(_WATERMARK_PROPERTY, "")
        )
        if not self._is_new:
            removed_rows = removed_df.select(*self.keys).toLocalIterator()
            self._alter("DROP IF EXISTS", ", ", map(self._partition, removed_rows))
        added_rows = added_df.select(*self.keys, "folder").toLocalIterator()
        clauses = (
            f"{self._partition(values)} LOCATION {_literal(folder)}"
            for *values, folder in added_rows
        )
        self._alter("ADD IF NOT EXISTS", " ", clauses)
        if watermark:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_WATERMARK_PROPERTY}' = {_literal(watermark)})"
            )
        self._is_new = False

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _partition(self, values: Iterable) -> str:
        """Build a partition spec. Empty strings become NULL because the catalog rejects empty partition values."""
        pairs = (
            f"{key} = {_literal(value) if value != '' else 'NULL'}"
            for key, value in zip(self.keys, values)
        )
        return f"PARTITION ({', '.join(pairs)})"

    def _alter(self, action: str, separator: str, clauses: Iterable[str]) -> None:
        while batch := separator.join(islice(clauses, _PARTITIONS_PER_STATEMENT)):
            self.spark.sql(f"ALTER TABLE {self.name} {action} {batch}")


def _literal(value: object) -> str:
    """Format a SQL string literal. Dollar signs are also escaped to prevent Spark variable substitution."""
    escaped = re.sub(
        r"[\\'$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", str(value)
    )
    return f"'{escaped}'"
