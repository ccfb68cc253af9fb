"""A data source that writes any number of flat files in one job, each with its own schema.

Spark plans and generates code for every column, so thousands of columns stall a job. Here the plan
holds a few list columns, which are flattened only in the task that writes a file. Input columns:

``file``
    The output path relative to the write's folder. A file's rows must be contiguous and sorted.
``left_out``, ``titles`` and ``slot_count``, as needed
    Schema metadata for that file. ``left_out`` lists the columns to exclude.
A list of strings
    Flattened into one column per entry in ``titles``.
A list of structs
    Flattened into the columns ``<field>_1`` to ``<field>_<slot_count>``, ordered by slot.

Other columns are written unchanged.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass
from itertools import count, groupby, pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, orc, parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from fieldtally.filesystem import list_committed_subfolders, qualify_path
from fieldtally.schemas import Schema, to_ddl
from fieldtally.session import register_data_source
from fieldtally.task_files import locate, whole_file

_FILE_METADATA_COLUMNS = ("file", "left_out", "titles", "slot_count")
# The ORC writer buffers 256 KB per column, so wider files fall back to Parquet.
_MAX_ORC_COLUMNS = 2000


class WideTables(DataSource):
    """Write-only data source with options ``path``, ``fileFormat`` and ``version`` (the folder prefix)."""

    @classmethod
    def name(cls) -> str:
        return "wide_tables"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _WideTableWriter(
            self.options["path"], self.options["version"], self.options["fileFormat"]
        )


@dataclass
class _WideTableCommitMessage(WriterCommitMessage):
    files: int = 0
    rows: int = 0


class _WideTableWriter(DataSourceArrowWriter):
    """Writes to a unique folder. Tasks finalize their own files, so commit and abort do no per-file work."""

    def __init__(self, root: str, version: str, file_format: str):
        self._folder = f"{root}/{version}-{uuid.uuid4().hex[:8]}"
        self._file_format = file_format

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WideTableCommitMessage:
        (file_system, folder), message = locate(self._folder), _WideTableCommitMessage()
        for name, batches in groupby(
            _split_batches_by_file(iterator), lambda batch: batch["file"][0].as_py()
        ):
            table = flatten_list_columns(pa.concat_batches(batches))
            exceeds_orc_limit = (
                self._file_format == "orc" and table.num_columns > _MAX_ORC_COLUMNS
            )
            file_format = "parquet" if exceeds_orc_limit else self._file_format
            with whole_file(file_system, f"{folder}/{name}.{file_format}") as stream:
                write_table(table, stream, file_format)
            message = _WideTableCommitMessage(
                message.files + 1, message.rows + table.num_rows
            )
        return message

    def commit(self, messages: list[_WideTableCommitMessage]) -> None:
        total = _WideTableCommitMessage(
            sum(msg.files for msg in messages), sum(msg.rows for msg in messages)
        )
        file_system, folder = locate(self._folder)
        with whole_file(file_system, f"{folder}/_SUCCESS") as marker:
            marker.write(json.dumps(asdict(total)).encode())

    def abort(self, messages: list[_WideTableCommitMessage | None]) -> None:
        file_system, folder = locate(self._folder)
        with suppress(FileNotFoundError):
            file_system.delete_dir(folder)


def write_wide_tables(df: DataFrame, root: str, file_format: str) -> str:
    """Write the files to a new folder under ``root`` and return its name. Names sort in write order.

    The folder gets a success marker once all files are written, and is deleted if the job fails.
    """
    spark = df.sparkSession
    latest_folder = max(list_committed_subfolders(spark, root), default="0")
    options = {
        "version": f"{int(latest_folder.partition('-')[0]) + 1:010d}",
        "fileFormat": file_format,
    }
    register_data_source(spark, WideTables)
    df.write.save(qualify_path(spark, root), WideTables.name(), "append", **options)
    return list_committed_subfolders(spark, root)[-1]


def parse_file_rows(content: Column | str, file_format: str, schema: Schema) -> Column:
    """Parse a flat file's binary content into an array of rows, nested with `nest_columns`."""
    row_type = StructType.fromDDL(to_ddl(schema))
    arrow_schema = to_arrow_schema(row_type)

    def parse_files(files):
        arrays = [
            nest_columns(read_table(file.as_buffer(), file_format), arrow_schema)
            for file in files
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, arrays)]), pa.concat_arrays(arrays)
        )

    return arrow_udf(parse_files, ArrayType(row_type))(content)


def flatten_list_columns(batch: pa.RecordBatch) -> pa.Table:
    """Flatten the lists in one file's rows into columns, dropping metadata and excluded columns."""
    metadata = {
        name: batch[name][0].as_py()
        for name in _FILE_METADATA_COLUMNS
        if name in batch.schema.names
    }
    columns = {}
    for name, values in zip(batch.schema.names, batch.columns):
        if name in metadata or name in metadata.get("left_out", ()):
            continue
        if not pa.types.is_list(values.type):
            columns[name] = values
        elif pa.types.is_struct(values.type.value_type):
            field_names = values.type.value_type.names
            for slot_no, slot in enumerate(
                _transpose_lists(values, metadata["slot_count"]), 1
            ):
                columns.update(
                    zip(
                        (f"{field_name}_{slot_no}" for field_name in field_names),
                        slot.flatten(),
                    )
                )
        else:
            columns.update(
                zip(
                    metadata["titles"],
                    _transpose_lists(values, len(metadata["titles"])),
                )
            )
    return pa.table(columns)


def nest_columns(table: pa.Table, schema: pa.Schema) -> pa.StructArray:
    """Reverse `flatten_list_columns` without needing the titles or the slot count.

    A list field in ``schema`` collects the slots with at least one non-null value. A map field
    collects the non-null values of all columns not consumed by another field.
    """
    remaining = dict(zip(table.column_names, table.columns))
    nested = {}

    def pop_columns(names: list[str], data_type: pa.DataType) -> pa.Array:
        """Remove the named columns from ``remaining`` and return their values in row-major order."""
        chunks = [chunk for name in names for chunk in remaining.pop(name).chunks]
        column_major = pa.concat_arrays(chunks or [pa.nulls(0)]).cast(data_type)
        return column_major.take(
            np.arange(len(column_major)).reshape(len(names), len(table)).T.ravel()
        )

    def compute_offsets(mask: pa.Array) -> np.ndarray:
        return np.cumsum(
            [0, *mask.to_numpy(False).reshape(len(table), -1).sum(axis=1)],
            dtype=np.int32,
        )

    for field in sorted(schema, key=lambda field: pa.types.is_map(field.type)):
        if pa.types.is_map(field.type):
            titles = list(remaining)
            keys = pa.array(titles * len(table), pa.string())
            items = pop_columns(titles, pa.string())
            mask = items.is_valid()
            nested[field.name] = pa.MapArray.from_arrays(
                compute_offsets(mask), keys.filter(mask), items.filter(mask)
            )
        elif pa.types.is_list(field.type):
            subfields = list(field.type.value_type)
            slot_numbers = list(
                takewhile(lambda n: f"{subfields[0].name}_{n}" in remaining, count(1))
            )
            values = [
                pop_columns(
                    [f"{subfield.name}_{n}" for n in slot_numbers], subfield.type
                )
                for subfield in subfields
            ]
            mask = pa.array(
                np.any([array.is_valid().to_numpy(False) for array in values], axis=0)
            )
            slots = pa.StructArray.from_arrays(values, fields=subfields).filter(mask)
            nested[field.name] = pa.ListArray.from_arrays(compute_offsets(mask), slots)
        else:
            nested[field.name] = pop_columns([field.name], field.type)
    return pa.StructArray.from_arrays(
        [nested[name] for name in schema.names], schema.names
    )


def write_table(table: pa.Table, stream: pa.NativeFile, file_format: str) -> None:
    """Serialize an Arrow table to ``stream``.

    CSV quotes all strings and leaves nulls empty. JSON has one line per row and includes every column.
    """
    if file_format == "json":
        for batch in table.to_batches(max((1 << 18) // table.num_columns, 1)):
            stream.writelines(
                f"{json.dumps(row, ensure_ascii=False)}\n".encode()
                for row in batch.to_pylist()
            )
    elif file_format == "parquet":
        parquet.write_table(table, stream, store_schema=False)
    else:
        {"csv": csv.write_csv, "orc": orc.write_table}[file_format](table, stream)


def read_table(content: pa.Buffer, file_format: str) -> pa.Table:
    """Deserialize `write_table` output. CSV and JSON values are read as strings, except JSON booleans."""
    if file_format == "orc" and content[:3] == b"ORC":
        return orc.ORCFile(pa.BufferReader(content)).read()
    if file_format in ("parquet", "orc"):
        return parquet.ParquetFile(content).read(use_threads=False)
    if file_format == "json":
        rows = [
            json.loads(line, parse_int=str)
            for line in content.to_pybytes().splitlines()
        ]
        bool_fields = {
            name: pa.bool_()
            for row in rows
            for name, value in row.items()
            if isinstance(value, bool)
        }
        return pa.Table.from_pylist(
            rows, pa.schema(dict.fromkeys(rows[0], pa.string()) | bool_fields)
        )
    csv_options = csv.ReadOptions(block_size=len(content) + 1), csv.ParseOptions(
        newlines_in_values=True
    )
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(
            csv.open_csv(content, *csv_options).schema.names, pa.string()
        ),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    return csv.read_csv(content, *csv_options, convert_options)


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _transpose_lists(lists: pa.ListArray, num_positions: int) -> list[pa.Array]:
    """Transpose lists into one array per element position, padding short lists with nulls."""
    offsets = lists.offsets.to_numpy()
    indices = offsets[:-1] + np.arange(num_positions)[:, None]
    elements = lists.values.take(
        pa.array(indices.ravel(), mask=(indices >= offsets[1:]).ravel())
    )
    return [
        elements.slice(position * len(lists), len(lists))
        for position in range(num_positions)
    ]
