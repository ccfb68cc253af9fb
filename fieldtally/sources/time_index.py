"""A file-skipping index for activity tables, so that a run reads only the files for its period.

Spark cannot skip data on a ``timestamp_ntz`` column, and one min/max range per file would prune
little: a single row from a device with a reset clock widens the range to years. The index therefore
stores the min and max ``camp_ts`` per file and month.

A file counts as indexed only if its size and modification time still match. All other files are
read, so a stale index slows a run down but never drops rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from fieldtally.functions.dates import timestamp_ntz_literal, report_month
from fieldtally.period import Period
from fieldtally.sinks.tables import StoredTable

_FILE_KEY = ["file_path", "file_size", "file_modification_time"]
INDEX_SCHEMA = {
    **dict(zip(_FILE_KEY, ("string", "bigint", "timestamp_ltz"))),
    "report_month": "date",
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
    "row_count": "bigint",
}


class TimeIndex:
    """The index stored under ``root``. Its ``files`` arguments come from Spark's ``binaryFile`` reader."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, root, INDEX_SCHEMA)

    def add(self, df: DataFrame, time_column: str) -> None:
        """Index the files that ``df`` was directly loaded from. Only ``time_column`` is read."""
        by_file_month = df.groupBy(*_file_metadata_columns(), report_month(time_column))
        bounds = F.min(time_column).alias("first_ts"), F.max(time_column).alias(
            "last_ts"
        )
        self.table.append(by_file_month.agg(*bounds, count("*").alias("row_count")))

    def lacking(self, files: DataFrame) -> DataFrame:
        """Return the ``path`` of each new or modified file."""
        return _find_unindexed_files(files, self.table.read())

    def touching(self, files: DataFrame, period: Period) -> DataFrame:
        """Return the ``path`` of each file that may contain rows in the period."""
        start = timestamp_ntz_literal(period.start)
        end = timestamp_ntz_literal(period.end)
        overlaps = (col("first_ts") <= end) & (col("last_ts") >= start)
        overlap_by_file = (
            self.table.read()
            .groupBy(*_FILE_KEY)
            .agg(bool_or(overlaps).alias("overlaps"))
        )
        return _find_unindexed_files(
            files, overlap_by_file.filter("overlaps IS NOT TRUE")
        )


def _file_metadata_columns() -> list[Column]:
    return [col(f"_metadata.{name}").alias(name) for name in _FILE_KEY]


def _find_unindexed_files(files: DataFrame, index_df: DataFrame) -> DataFrame:
    return (
        files.select("path", *_file_metadata_columns())
        .join(index_df, _FILE_KEY, "left_anti")
        .select("path")
    )
