"""Many XLSX workbooks, written and tallied by tasks, on any file system that PyArrow can reach."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from fieldtally.filesystem import qualify_path
from fieldtally.sinks.xlsx import Cells, Sheet, read_workbook, write_workbook
from fieldtally.task_files import locate, whole_file
from fieldtally.workspace import materialize_as_table, get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]


def write_workbooks(lines: DataFrame, root: str) -> DataFrame:
    """Write each ``workbook``, a path below ``root``, and return it with the sheet of each of its ``tabs``.

    The lines of a workbook share a ``workbook_id``, and only the first of them needs to have the path.
    A tab is a ``sheet_no`` and a ``band`` of that sheet's columns. Its lines have text ``cells`` and
    go by ``block`` and ``place``. The first is the header, which also gives the ``sheet_name`` and
    for each column whether it ``is_number``. A workbook takes its place only once it is whole.
    """
    root = qualify_path(lines.sparkSession, root)

    def typed_rows(header: dict, body: Iterable[dict]) -> Iterator[Cells]:
        yield header["cells"]
        for line in body:
            cells = zip(line["cells"], header["is_number"])
            yield [
                int(cell) if is_number and cell else cell for cell, is_number in cells
            ]

    def sheets(of_workbook: Iterable[dict], tabs: list[int]) -> Iterator[Sheet]:
        for (sheet_no, _), of_tab in groupby(
            of_workbook, itemgetter("sheet_no", "band")
        ):
            header = next(of_tab)
            tabs.append(sheet_no)
            yield len(tabs), header["sheet_name"], typed_rows(header, of_tab)

    def write(batches: Batches) -> Batches:
        file_system, base = locate(root)
        ordered = (line for batch in batches for line in _iter_rows(batch))
        for _, of_workbook in groupby(ordered, itemgetter("workbook_id")):
            first = next(of_workbook)
            workbook, tabs = first["workbook"], []
            with whole_file(file_system, f"{base}/{workbook}") as stream:
                write_workbook(stream, sheets(chain([first], of_workbook), tabs))
            yield pa.record_batch({"workbook": [workbook], "tabs": [tabs]})

    return materialize_as_table(
        lines.repartition(get_shuffle_partitions(lines.sparkSession), "workbook_id")
        .sortWithinPartitions("workbook_id", "sheet_no", "band", "block", "place")
        .mapInArrow(write, "workbook string, tabs array<long>")
    )


def summarize_workbooks(
    workbooks: DataFrame, root: str, summed: Collection[str]
) -> DataFrame:
    """Read each sheet back: its first ``tab``, its ``row_count`` and the ``total`` of these columns."""
    root = qualify_path(workbooks.sparkSession, root)

    def tally_tab(rows: Iterator[Cells]) -> tuple[int, int]:
        next(rows)
        count = total = 0
        for row in rows:
            count += 1
            total += sum(filter(None, row))
        return count, total

    def tally(batches: Batches) -> Batches:
        file_system, base = locate(root)
        for workbook, tabs in (
            written.values() for batch in batches for written in batch.to_pylist()
        ):
            sheets = {}
            with file_system.open_input_file(f"{base}/{workbook}") as stream:
                for number, (_, name, rows) in zip(
                    tabs, read_workbook(stream, summed), strict=True
                ):
                    count, total = tally_tab(rows)
                    first = {
                        "workbook": workbook,
                        "sheet_no": number,
                        "tab": name,
                        "row_count": count,
                    }
                    sheets.setdefault(number, {**first, "total": 0})["total"] += total
            yield pa.RecordBatch.from_pylist(list(sheets.values()))

    spread = workbooks.repartition(
        get_shuffle_partitions(workbooks.sparkSession), "workbook"
    )
    return spread.mapInArrow(
        tally, "workbook string, sheet_no long, tab string, row_count long, total long"
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The batch's rows. Their cells are converted all at once, which is many times faster than singly."""
    cells = batch["cells"].values.to_numpy(zero_copy_only=False).tolist()
    bounds = pairwise(batch["cells"].offsets.to_numpy().tolist())
    for line, (start, end) in zip(batch.drop_columns("cells").to_pylist(), bounds):
        line["cells"] = cells[start:end]
        yield line
