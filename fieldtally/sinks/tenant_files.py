"""Write a table as sorted files partitioned by tenant.

Spark's built-in writer commits partition folders sequentially on the driver, which takes longer than
the write itself for thousands of small partitions. Here tasks write to the final location instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    regexp_extract,
    replace,
    url_decode,
)

from fieldtally.sinks.row_tally import RowCountTracker
from fieldtally.sinks.wide_tables import write_wide_tables
from fieldtally.workspace import get_shuffle_partitions

_ESCAPED_CHARS_PATTERN = r"""r'[\x01-\x1f"#%\x27*/:=?\\\x7f{\[\]^]'"""
# Matches Spark's partition path escaping. Few IDs need the character-by-character branch.
TENANT_FOLDER = f"""
    'tenant_id=' || CASE
        WHEN tenant_id = '' THEN '__HIVE_DEFAULT_PARTITION__'
        WHEN tenant_id NOT RLIKE {_ESCAPED_CHARS_PATTERN} THEN tenant_id
        ELSE array_join(transform(
            split(tenant_id, ''), one -> IF(one RLIKE {_ESCAPED_CHARS_PATTERN}, format_string('%%%02X', ascii(one)), one)
        ), '')
    END
"""
# Approximate cell limit per file. Bounds task memory regardless of a table's row or column count.
CELLS_PER_FILE = 1 << 23


def write_tenant_files(
    rows: DataFrame,
    root: str,
    file_format: str,
    columns: Sequence[Column | str],
    row_number_col: str,
    subfolders: Sequence[str] = (),
    width: str | None = None,
    tally: RowCountTracker | None = None,
) -> str:
    """Write ``columns`` with `write_wide_tables` and return the name of the new folder under ``root``.

    ``row_number_col`` is a 1-based row number per tenant and alone determines a row's part file.
    ``width`` is a SQL expression for the column count, for when lists expand into extra columns.
    ``subfolders`` names additional integer partition columns.
    """
    part_expr = f"({row_number_col} - 1) DIV greatest({CELLS_PER_FILE} DIV ({width or len(columns)}), 1)"
    path_exprs = (
        TENANT_FOLDER,
        *(f"'{name}=' || {name}" for name in subfolders),
        f"printf('part-%08d', {part_expr})",
    )
    with_path_df = rows.withColumn("file", concat_ws("/", *map(expr, path_exprs)))
    partitioned_df = with_path_df.repartition(
        get_shuffle_partitions(rows.sparkSession), "file"
    )
    sorted_df = (
        tally.watch(partitioned_df) if tally else partitioned_df
    ).sortWithinPartitions("file", row_number_col)
    return write_wide_tables(sorted_df.select("file", *columns), root, file_format)


def tenant_id_from_path(path: Column | str) -> Column:
    """Extract the tenant ID from a file's immediate parent partition folder."""
    escaped_id = regexp_extract(
        path, r"/tenant_id=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/[^/]*\z", 1
    )
    return url_decode(replace(escaped_id, lit("+"), lit("%2B"))).alias("tenant_id")
