"""List and read report files on executors to avoid per-folder work on the driver."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode_outer, inline_outer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from fieldtally.filesystem import qualify_path
from fieldtally.schemas import Schema, to_ddl
from fieldtally.sinks.flat_report import STORED_SLOTS_TYPE
from fieldtally.sinks.report_layout import (
    FLAT_TABLE,
    LAYOUTS,
    leaf_folders,
    published_schema,
)
from fieldtally.sinks.wide_tables import nest_columns, read_table
from fieldtally.task_files import locate
from fieldtally.workspace import get_shuffle_partitions

_CELLS_PER_TASK = 1 << 22


def scan_reports(
    ledger_df: DataFrame, root: str, table: str, cell_count: int
) -> DataFrame:
    """Read a table from the reports in ``ledger_df``. ``cell_count`` is an approximate upper bound on its size.

    Filters on ledger columns are applied before a folder is opened.
    """
    spark = ledger_df.sparkSession
    schema = published_schema(table)
    root = qualify_path(spark, root)
    num_partitions = get_shuffle_partitions(spark)
    partition_columns = ("tenant_id", *LAYOUTS[table].subfolders, "policy", "as_of")
    file_schema = {
        name: dtype for name, dtype in schema.items() if name not in partition_columns
    }
    if table == FLAT_TABLE:
        file_schema["doctors"] = STORED_SLOTS_TYPE

    folders_df = leaf_folders(ledger_df, "", table).repartition(
        num_partitions, "folder"
    )
    files_df = folders_df.select(
        *partition_columns,
        explode_outer(_list_data_files(root, "folder")).alias("file"),
    )
    repartitioned_df = files_df.repartition(
        max(num_partitions, ceil(cell_count / _CELLS_PER_TASK)), "file"
    )
    df = repartitioned_df.select(
        *partition_columns,
        inline_outer(_read_file_rows(root, "file", file_schema, table == FLAT_TABLE)),
    )
    return df.withColumns({name: col(name).cast(schema[name]) for name in file_schema})


def _list_data_files(root: str, folder_column: str) -> Column:
    """List the committed data files in each folder. Input and output paths are relative to ``root``."""

    def list_files(folders):
        file_system, base_path = locate(root)
        files_per_folder = []
        for path in folders.to_pylist():
            names = (
                info.base_name
                for info in file_system.get_file_info(FileSelector(base_path + path))
            )
            files_per_folder.append(
                [f"{path}/{name}" for name in names if not name.startswith((".", "_"))]
            )
            if not files_per_folder[-1]:
                raise FileNotFoundError(
                    f"{root}{path} has lost the files of a current report"
                )
        return pa.array(files_per_folder, pa.list_(pa.string()))

    return arrow_udf(list_files, "array<string>")(folder_column)


def _read_file_rows(
    root: str, file_column: str, schema: Schema, is_flat: bool
) -> Column:
    """Read each file into an array of row structs, filling missing columns with nulls."""
    row_type = StructType.fromDDL(to_ddl(schema))
    arrow_schema = to_arrow_schema(row_type)

    def to_struct_array(table: pa.Table) -> pa.StructArray:
        if is_flat:
            return nest_columns(table, arrow_schema)
        columns_by_name = dict(
            zip(table.column_names, table.combine_chunks().to_batches()[0].columns)
        )
        columns = []
        for name, dtype in zip(arrow_schema.names, arrow_schema.types):
            values = (
                columns_by_name[name]
                if name in columns_by_name
                else pa.nulls(len(table), dtype)
            )
            columns.append(values if values.type == dtype else values.cast(dtype))
        return pa.StructArray.from_arrays(columns, arrow_schema.names)

    def read_files(files):
        file_system, base_path = locate(root)
        rows_per_file = []
        for path in files.to_pylist():
            with file_system.open_input_file(base_path + path) as stream:
                rows_per_file.append(
                    to_struct_array(
                        read_table(stream.read_buffer(), path.rpartition(".")[2])
                    )
                )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, rows_per_file)]), pa.concat_arrays(rows_per_file)
        )

    return arrow_udf(read_files, ArrayType(row_type))(file_column)
