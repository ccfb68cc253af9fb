"""Find the records that start within a byte range of a compressed WARC file.

Each record is a separate gzip member. A reader that starts mid-file scans for the gzip magic
bytes and accepts a candidate only if it decompresses to a well-formed WARC record.

That check alone allows false positives. A payload may itself be a compressed archive, which deflate
stores verbatim, so its nested members look like top-level ones. However, a stored block holds at
most 65,535 bytes, and the block boundary interrupts the nested data. A candidate must therefore also
start a contiguous chain of members that exceeds that length or reaches the end of the file.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES, _FEED_BYTES = 1 << 20, 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing exactly one WARC record."""


class GzipMember(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def iter_members_in_range(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[GzipMember]:
    """Yield the gzip members that start in the byte range ``[start, stop)``.

    Raises `CorruptArchiveError` rather than skipping corrupt data. Corruption just past a range would
    make the next reader reject its first records, so each reader also validates the member chain
    that follows its own range to prevent silent data loss.
    """
    reader = _BufferedRangeReader(file)
    offset = _find_first_member(reader, start, stop) if start else 0
    if offset is None:
        return
    while offset < min(stop, reader.size):
        member = _read_member_at(reader, offset)
        yield member
        offset = member.end
    _validate_member_chain(reader, offset)


def parse_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers into a dict keyed by lowercase name, joining folded lines."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


class _BufferedRangeReader:
    """Random-access reader that serves small reads from a read-ahead buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._start, self._data = 0, b""

    def read(self, offset: int, n_bytes: int) -> bytes:
        if offset < self._start or min(offset + n_bytes, self.size) > self._start + len(
            self._data
        ):
            self._start, self._data = offset, self._file.read_at(_READ_BYTES, offset)
        return self._data[offset - self._start : offset - self._start + n_bytes]


def _find_first_member(
    reader: _BufferedRangeReader, start: int, stop: int
) -> int | None:
    for chunk_start in range(start, min(stop, reader.size), _FEED_BYTES):
        chunk = reader.read(
            chunk_start, min(_FEED_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
        )
        for candidate in re.finditer(_GZIP_MAGIC, chunk):
            try:
                _validate_member_chain(reader, chunk_start + candidate.start())
            except CorruptArchiveError:
                continue
            return chunk_start + candidate.start()
    return None


def _validate_member_chain(reader: _BufferedRangeReader, start: int) -> None:
    offset = start
    while offset < reader.size and offset - start <= _MAX_STORED_BLOCK_BYTES:
        offset = _read_member_at(reader, offset).end


def _read_member_at(reader: _BufferedRangeReader, offset: int) -> GzipMember:
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    position = offset
    while not decompressor.eof:
        compressed = reader.read(position, _FEED_BYTES)
        position += len(compressed)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"no gzip member at offset {offset}: {error}"
            ) from None
        if not compressed or not b"WARC/".startswith(content[:5]):
            raise CorruptArchiveError(f"no whole WARC record at offset {offset}")
    raw_headers, _, body = bytes(content).partition(b"\r\n\r\n")
    headers = parse_fields(raw_headers)
    length = headers.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != b"\r\n\r\n":
        raise CorruptArchiveError(
            f"the member at offset {offset} is not one record of its stated length"
        )
    return GzipMember(
        offset, position - len(decompressor.unused_data), headers, body[: int(length)]
    )
