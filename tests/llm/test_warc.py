"""Tests for reading WARC archives at any split size and for round-tripping pages.

All pages and records are synthetic, and some archives are deliberately corrupted.
"""

from __future__ import annotations

import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from fieldtally.llm.warc import read_warc, resolve_revisits, write_warc
from fieldtally.llm.warc_members import CorruptArchiveError, iter_members_in_range
from tests.llm.support import prose, table, with_clashing_columns
from tests.support import values

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nContent-Type:\r\n text/plain\r\nContent-Length: {len(block)}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", level)


def read_blocks(archive: bytes, split_bytes: int) -> list[bytes]:
    offsets = range(0, len(archive), split_bytes)
    return [
        member.block
        for offset in offsets
        for member in iter_members_in_range(
            pa.BufferReader(archive), offset, offset + split_bytes
        )
    ]


@pytest.mark.parametrize("split", [1, 2, 3, 50, 10_000])
def test_each_record_belongs_to_exactly_one_split(split):
    blocks = [
        b"",
        b"one",
        b"\x1f\x8b\x08" * 5,
        gzip.compress(b"no record"),
        make_gzip_member(b"nested"),
        b"last",
    ]
    assert (
        read_blocks(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("level", [0, 6])
def test_large_nested_archive_is_treated_as_payload(level):
    rng = random.Random(1)
    nested_archive = b"".join(
        make_gzip_member(rng.randbytes(rng.randrange(3000))) for _ in range(150)
    )
    blocks = [b"first", nested_archive, rng.randbytes(1_200_000), b"last"]
    assert (
        read_blocks(
            b"".join(make_gzip_member(block, level) for block in blocks), 20_011
        )
        == blocks
    )


@pytest.mark.parametrize("split", [7, 100, 10_000])
def test_corrupt_member_raises_at_any_position(split):
    members = [make_gzip_member(prose(n, 10).encode()) for n in range(4)]
    for index in range(len(members)):
        for corrupt_member in (
            members[index][:-3],
            b"junk" + members[index],
            gzip.compress(b"no record"),
        ):
            with pytest.raises(CorruptArchiveError):
                read_blocks(
                    b"".join([*members[:index], corrupt_member, *members[index + 1 :]]),
                    split,
                )


def test_pages_round_trip_and_revisits_refer_to_max_page_id(spark, tmp_path):
    rows = [
        (n, f"http://site.test/{n}", f"<p>{prose(n if n % 3 else 0)}\r\n\r\n</p>")
        for n in range(90)
    ]
    manifest = write_warc(
        table(spark, PAGE_SCHEMA, rows).repartition(3), str(tmp_path / "an archive")
    )
    assert sum(row.records for row in manifest.collect()) == 90
    records = read_warc(spark, str(tmp_path / "an archive"), split_bytes=1000)
    assert values(records, "page_id", "url", "payload") == [
        (n, url, html.encode() if n % 3 or n == 87 else None) for n, url, html in rows
    ]
    assert values(
        resolve_revisits(records), "page_id", "payload_bytes", "refers_to"
    ) == [
        (n, len(html.encode()), None if n % 3 or n == 87 else 87) for n, _, html in rows
    ]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: revisit\r\n") == 29


def test_handles_edge_case_rows_and_small_payloads(spark, tmp_path):
    large_html = "é" * 1_000_000
    rows = [
        (1, None, None),
        (2, "a b\r\nWARC-Type: x", ""),
        (None, "u", large_html),
        *[(-3, "u", large_html)] * 2,
    ]
    pages_df = with_clashing_columns(
        table(spark, PAGE_SCHEMA, rows), "payload", "record_id", "original"
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=1)
    actual_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    assert Counter(
        values(actual_df, "page_id", "url", "record_type", "payload_bytes", "refers_to")
    ) == {
        (1, "about:blank", "response", 0, None): 1,
        (2, "a%20b%0D%0AWARC-Type:%20x", "response", 0, None): 1,
        (None, "u", "revisit", 2_000_000, -3): 1,
        (-3, "u", "response", 2_000_000, None): 2,
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_reads_external_archives_and_reports_invalid_file_names(spark, tmp_path):
    (tmp_path / "fine.warc.gz").write_bytes(make_gzip_member(b"plain"))
    assert values(
        read_warc(spark, str(tmp_path)),
        "record_type",
        "content_type",
        "page_id",
        "payload",
    ) == [("resource", "text/plain", None, b"plain")]
    (tmp_path / "cut.warc.gz").write_bytes(make_gzip_member(b"plain")[:-1])
    with pytest.raises(
        PythonException, match="cut.warc.gz: no whole WARC record at offset 0"
    ):
        read_warc(spark, str(tmp_path)).collect()
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(make_gzip_member(b"plain")))
    with pytest.raises(ValueError, match="plain.warc is not compressed"):
        read_warc(spark, str(tmp_path))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_warc(table(spark, PAGE_SCHEMA, []), str(tmp_path)).collect() == []
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []
