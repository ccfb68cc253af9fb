"""Streaming row-by-row reader and writer for unformatted XLSX workbooks."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from io import BufferedWriter
from typing import IO
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

Cells = Sequence[str | int | None]
# (sheet ID, name, rows). The ID is unique within the workbook.
Sheet = tuple[int, str, Iterable[Cells]]

# Namespaces, media types and limits of the Office Open XML format.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_MAX_SHEET_NAME_LENGTH = 31
_INVALID_SHEET_NAME_CHARS = re.compile(r"[\x00-\x1f\ufffe\uffff\\/?*:\[\]]|\A'|'\Z")
# Characters XML cannot represent are escaped as _xHHHH_, as is the leading underscore of text resembling an escape.
_INVALID_XML_CHARS = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_ESCAPE_SEQUENCE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPING = re.compile(r"[\x00-\x08\x0b-\x1f￾￿_&<>]")
_BUFFER_BYTES = 1 << 16


def write_workbook(stream: IO[bytes], sheets: Iterable[Sheet]) -> None:
    """Write a workbook of one or more sheets. Strings are stored as text, never as numbers or formulas."""
    sheet_names, used_names = {}, set()
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=1) as package:
        for sheet_id, name, rows in sheets:
            sheet_names[sheet_id] = _unique_sheet_name(name, used_names)
            used_names.add(sheet_names[sheet_id].casefold())
            with BufferedWriter(
                package.open(f"xl/{_sheet_part_path(sheet_id)}", "w"), _BUFFER_BYTES
            ) as part:
                part.write(
                    f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
                )
                part.writelines(
                    f"<row>{''.join(map(_serialize_cell, row))}</row>".encode()
                    for row in rows
                )
                part.write(b"</sheetData></worksheet>")
        for name, text in _build_index_parts(sheet_names).items():
            package.writestr(name, _XML_DECLARATION + text)


def read_workbook(
    stream: IO[bytes], headers: Collection[str] | None = None
) -> Iterator[Sheet]:
    """Yield the sheets written by `write_workbook`. Consume each sheet's rows before advancing to the next.

    If ``headers`` is given, only the columns with those headers are parsed and returned.
    """
    with ZipFile(stream) as package:
        for sheet in ElementTree.fromstring(package.read("xl/workbook.xml")).iter(
            f"{{{_SPREADSHEET_NS}}}sheet"
        ):
            sheet_id = int(sheet.get("sheetId"))
            with package.open(f"xl/{_sheet_part_path(sheet_id)}") as part:
                yield sheet_id, sheet.get("name"), (
                    _rows(part) if headers is None else _read_columns(part, headers)
                )


def _sheet_part_path(sheet_id: int) -> str:
    return f"worksheets/sheet{sheet_id}.xml"


def _unique_sheet_name(name: str, used_names: set[str]) -> str:
    """Return a valid sheet name that fits the UTF-16 length limit and is case-insensitively unique."""

    def build_candidate(attempt: int) -> str:
        suffix = f"~{attempt}" if attempt else ""
        stem = name.encode("utf-16-le")[
            : 2 * (_MAX_SHEET_NAME_LENGTH - len(suffix))
        ].decode("utf-16-le", "ignore")
        return _INVALID_SHEET_NAME_CHARS.sub("_", stem + suffix) or "_"

    return next(
        title
        for title in map(build_candidate, range(len(used_names) + 2))
        if title.casefold() not in used_names
    )


def _serialize_cell(value: str | int | None) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, int):
        return f"<c><v>{value}</v></c>"
    if _NEEDS_ESCAPING.search(value):
        value = _INVALID_XML_CHARS.sub(
            lambda match: f"_x{ord(match[0]):04X}_", escape(value)
        )
    return f'<c t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def _parse_cell(cell: ElementTree.Element) -> str | int | None:
    text = "".join(cell.itertext())
    if cell.get("t") == "inlineStr":
        return _ESCAPE_SEQUENCE.sub(lambda match: chr(int(match[1], 16)), text)
    return int(text) if text else None


def _rows(part: IO[bytes]) -> Iterator[Cells]:
    for _, element in ElementTree.iterparse(part):
        if element.tag == f"{{{_SPREADSHEET_NS}}}row":
            yield [_parse_cell(cell) for cell in element]
            element.clear()


def _read_columns(part: IO[bytes], headers: Collection[str]) -> Iterator[Cells]:
    """Yield the selected columns of each row. Splitting on tags is safe because ``<`` is always escaped in text."""

    def parse_value(cell: bytes) -> str | int | None:
        if cell.startswith(b"><v>"):
            return int(cell.removeprefix(b"><v>").removesuffix(b"</v></c>"))
        return (
            None if cell == b"/>" else _parse_cell(ElementTree.fromstring(b"<c" + cell))
        )

    header_cells, indices = {
        _serialize_cell(header).encode().removeprefix(b"<c") for header in headers
    }, None
    for row in _iter_row_xml(part):
        if indices is None:
            indices = [
                index
                for index, cell in enumerate(row.split(b"<c"))
                if cell in header_cells
            ]
            max_splits = max(indices, default=0) + 1
        cells = row.split(b"<c", max_splits)
        yield [
            parse_value(cells[index]) if index < len(cells) else None
            for index in indices
        ]


def _iter_row_xml(part: IO[bytes]) -> Iterator[bytes]:
    remainder = b""
    while chunk := part.read(max(_BUFFER_BYTES, len(remainder))):
        *rows, remainder = (remainder + chunk).split(b"</row>")
        yield from rows


def _build_index_parts(sheet_names: dict[int, str]) -> dict[str, str]:
    """Build the workbook, relationship and content type XML parts, keyed by package path."""

    def build_relationships(rel_type: str, targets: dict[int, str]) -> str:
        relationships_xml = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, target in targets.items()
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships_xml}</Relationships>'

    sheet_paths = {sheet_id: _sheet_part_path(sheet_id) for sheet_id in sheet_names}
    part_types = {
        "workbook.xml": "sheet.main",
        **dict.fromkeys(sheet_paths.values(), "worksheet"),
    }
    content_types = (
        f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
        + "".join(
            f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
            for part, part_type in part_types.items()
        )
    )
    sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, name in sheet_names.items()
    )
    workbook = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{content_types}</Types>',
        "_rels/.rels": build_relationships("officeDocument", {1: "xl/workbook.xml"}),
        "xl/workbook.xml": workbook,
        "xl/_rels/workbook.xml.rels": build_relationships("worksheet", sheet_paths),
    }
