"""Split sheets of any size to fit within XLSX workbook limits without losing data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fieldtally.operators.grouping import GroupOperations, apply_per_tenant
from fieldtally.operators.joins import union_by_name
from fieldtally.operators.report_sheets import OFF_ROLE
from fieldtally.workspace import materialize_as_table

LONG_TEXTS_SHEET = "Long texts"

_LAST_SHEET = (1 << 63) - 1
_CELL_HASH = "left(sha2(cell, 256), 16)"
# Characters reserved in a truncated cell for the reference to its full text.
_POINTER_LENGTH = 40


@dataclass(frozen=True)
class SheetLimits:
    """XLSX format limits, plus the ``volume_rows`` threshold for starting a new workbook (volume).

    ``characters`` is the maximum cell length, in UTF-16 code units.
    """

    rows: int = 1_048_576
    columns: int = 16_384
    characters: int = 32_767
    volume_rows: int = 50_000

    def __post_init__(self) -> None:
        if self.volume_rows >= self.rows:
            raise ValueError("the rows of a volume and their header must fit a sheet")

    def into_volumes(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the `build_sheet_rows` output with a ``volume`` column, and a sheet-to-volume mapping.

        The four fixed sheets continue across volumes. A section stays in the volume where it
        starts, unless it exceeds the row limit of a sheet. A sheet missing from the mapping appears
        only in the first volume.
        """

        def assign_section_anchors(
            sections: DataFrame, groups: GroupOperations
        ) -> DataFrame:
            numbered = groups.number(
                sections, ["tenant_id"], ["sheet_no", "place"], "line"
            )
            with_first_line = groups.aggregate(
                numbered, ["tenant_id", "sheet_no"], first_line="min(line)"
            )
            anchor_expr = f"line - (line - first_line) % {self.rows - 1} AS anchor"
            return with_first_line.selectExpr(*rows.columns, anchor_expr)

        observation = Observation()
        is_section = col("sheet_no") > OFF_ROLE
        rows = materialize_as_table(
            self._measured(rows).observe(
                observation, F.max("place").alias("last_place")
            )
        )
        # ``place`` is unique across a tenant's sections, so its maximum bounds their row count.
        if (observation.get["last_place"] or 0) <= self.volume_rows:
            with_volume = rows.selectExpr("*", "1L AS volume")
            return with_volume, with_volume.select(
                "tenant_id", "sheet_no", "volume"
            ).limit(0)

        sections = materialize_as_table(
            apply_per_tenant(rows.filter(is_section), assign_section_anchors)
        )
        with_anchor = union_by_name(
            rows.filter(~is_section).withColumn("anchor", col("place")), sections
        )
        with_volume = with_anchor.selectExpr(
            *rows.columns, f"(anchor - 1) DIV {self.volume_rows} + 1 AS volume"
        )
        rows_to_map = with_volume.filter(is_section | (col("place") > self.volume_rows))
        volumes_expr = f"explode(IF(sheet_no > {OFF_ROLE}, array(volume), array(1L, volume))) AS volume"
        return (
            with_volume,
            rows_to_map.selectExpr("tenant_id", "sheet_no", volumes_expr).distinct(),
        )

    def fit(self, headers: DataFrame, rows: DataFrame) -> DataFrame:
        """Convert headers and the rows from `into_volumes` into the input for `write_workbooks`.

        Text over the cell limit is truncated and given a reference to the `LONG_TEXTS_SHEET` sheet,
        which stores it in full as numbered chunks. Columns over the limit move to overflow sheets,
        such as ``Sheet1 (2)``, which repeat the first column and contain only the rows that overflow.
        """
        chunk_size = (self.characters - _POINTER_LENGTH) // 2
        is_too_long = (
            f"octet_length(cell) > {self.characters} "
            rf"AND length(cell) + regexp_count(cell, r'[^\x00-\uffff]') > {self.characters}"
        )
        preview = f"left(cell, {chunk_size}) || ' [{LONG_TEXTS_SHEET}: ' || {_CELL_HASH} || ']'"
        # Check individual cells only in rows whose combined length exceeds the limit.
        all_rows = union_by_name(self._measured(headers), rows)
        truncated = expr(
            f"IF(is_long, transform(cells, cell -> IF({is_too_long}, {preview}, cell)), cells)"
        )
        long_cells_expr = f"explode(filter(cells, cell -> {is_too_long})) AS cell"
        texts = all_rows.filter("is_long").selectExpr("workbook_id", long_cells_expr)
        return union_by_name(
            self._in_bands(all_rows.withColumn("cells", truncated)),
            _build_long_text_rows(texts, chunk_size),
        )

    def _measured(self, rows: DataFrame) -> DataFrame:
        """Add ``is_long``. Once materialized, it lets Parquet scans skip row groups with no long rows."""
        return rows.selectExpr(
            "*", f"octet_length(concat_ws('', cells)) > {self.characters} AS is_long"
        )

    def _in_bands(self, rows: DataFrame) -> DataFrame:
        band_width = self.columns - 1
        with_band = rows.selectExpr(
            "*",
            f"explode(sequence(0, int((size(cells) - 2) DIV {band_width}))) AS band",
        )
        return with_band.selectExpr(
            "workbook_id",
            "workbook",
            "sheet_no",
            "band",
            "place",
            "IF(band = 0, sheet_name, sheet_name || ' (' || (band + 1) || ')') AS sheet_name",
            *(
                f"concat(slice({column}, 1, 1), slice({column}, 2 + band * {band_width}, {band_width})) AS {column}"
                for column in ("cells", "is_number")
            ),
        )


def _build_long_text_rows(texts: DataFrame, chunk_size: int) -> DataFrame:
    sheet_columns = ("workbook_id", f"{_LAST_SHEET} AS sheet_no", "0 AS band")
    texts = materialize_as_table(texts.distinct())
    headers = (
        texts.select("workbook_id")
        .distinct()
        .selectExpr(
            *sheet_columns,
            f"'{LONG_TEXTS_SHEET}' AS sheet_name",
            "array('reference', 'part', 'text') AS cells",
            "array(false, true, false) AS is_number",
        )
    )
    chunks_expr = f"transform(sequence(1, length(cell), {chunk_size}), first -> substr(cell, first, {chunk_size}))"
    chunks = texts.selectExpr(
        "workbook_id", f"{_CELL_HASH} AS block", f"posexplode({chunks_expr})"
    )
    cells_expr = "array(block, string(pos + 1), col) AS cells"
    return union_by_name(
        headers, chunks.selectExpr(*sheet_columns, "block", "pos AS place", cells_expr)
    )
