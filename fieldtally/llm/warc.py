"""Write pages to compressed WARC 1.1 files and read WARC files in splits of any size."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldtally.llm.batches import parts
from fieldtally.llm.files import create_file, open_file, require_empty_folder
from fieldtally.llm.warc_members import (
    CorruptArchiveError,
    GzipMember,
    iter_members_in_range,
    parse_fields,
)
from fieldtally.operators.joins import skew_safe_join
from fieldtally.workspace import materialize_as_table

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
# Files and splits smaller than this share a task.
_TASK_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is stored as a response and the rest as revisits of it. Deduplication uses digests only, so
    payloads are shuffled only if there are too many revisits for Spark to broadcast.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace and control
    characters in URLs are percent-encoded. Null IDs sort lowest, and ties are broken by record ID.
    Duplicate rows produce duplicate records. Payloads are never truncated. Empty input produces no
    archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    output_dir = require_empty_folder(spark, output_dir)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = (
        pages.selectExpr(
            "page_id",
            "make_valid_utf8(url) AS url",
            "coalesce(binary(html), X'') AS payload",
        )
        .withColumn("content", sha2("payload", 256))
        .withColumn(
            "record_id", _record_id(to_json(struct("page_id", "url", "content")))
        )
    )
    revisits = _find_revisits(records.where(length("payload") >= min_revisit_bytes))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (batch[rows] for batch in batches for rows in parts(batch["payload"]))
        members = (
            _build_compressed_record(date, **row)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        if first := next(members, None):
            path = f"{output_dir}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            with create_file(path) as file:
                sizes = list(map(file.write, itertools.chain([first], members)))
            yield pa.record_batch(
                {"archive": [path], "records": [len(sizes)], "bytes": [sum(sizes)]}
            )

    output_records = records.drop("content").join(revisits, "record_id", "left")
    manifest = output_records.mapInArrow(
        write_partition, "archive string, records bigint, bytes bigint"
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{output_dir}/manifest")


def read_warc(
    spark: SparkSession, input_path: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files at a path, returning one `RECORD_SCHEMA` row per record.

    Files are divided into splits of ``split_bytes`` without an index. Each task reads the records that
    start in its split, even if they extend past it, so every record is read exactly once.

    The payload of an HTTP record is the raw body after its HTTP headers. Its base32 SHA-1 digest is
    computed from the bytes read. Revisits have no payload and use the digest in their header.
    Missing fields are null. A corrupt file fails the job with its path and offset in the error.
    Uncompressed ``*.warc`` files raise ValueError because they have no gzip members to split on.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            path, start = split["path"], split["start"]
            with open_file(path) as file:
                members = iter_members_in_range(file, start, start + split_bytes)
                try:
                    yield from _batch_records(
                        _parse_record(path, member) for member in members
                    )
                except CorruptArchiveError as error:
                    raise ValueError(f"{path}: {error}") from None

    read_options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    listing = spark.read.load(input_path, "binaryFile", **read_options)
    start_offsets = f"explode(sequence(0L, length - 1, {split_bytes:d}L)) AS start"
    splits = materialize_as_table(
        listing.where("length > 0").selectExpr("path", "length", start_offsets)
    )
    n_splits, n_bytes, uncompressed_path = splits.selectExpr(
        "count(*)",
        "sum(IF(start = 0, length, 0))",
        "min(IF(endswith(path, '.gz'), NULL, path))",
    ).first()
    if uncompressed_path:
        raise ValueError(
            f"{uncompressed_path} is not compressed; gzip each of its records first"
        )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil((n_bytes or 0) / _TASK_BYTES)
    )
    repartitioned = splits.repartition(min(n_tasks, n_splits) or 1)
    return repartitioned.mapInArrow(read_splits, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index of `read_warc` records without payloads, resolving each revisit to its response.

    ``refers_to`` is that response's page ID, and ``payload_bytes`` is the size of the full payload.
    Both are null for a revisit whose response is missing from the input.
    """
    index = materialize_as_table(records.drop("payload"))
    responses = (
        index.where("record_type = 'response' AND record_id IS NOT NULL")
        .groupBy(col("record_id").alias("original"))
        .agg(
            F.max("page_id").alias("original_page"),
            F.max("payload_bytes").alias("full_bytes"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    # Non-revisit records join on their own ID to avoid skew from null keys.
    join_key = when(is_revisit, col("refers_to_id")).otherwise(col("record_id"))
    joined = skew_safe_join(
        index.withColumn("original", join_key), responses, ["original"]
    )
    return joined.withColumns(
        {
            "payload_bytes": when(is_revisit, col("full_bytes")).otherwise(
                col("payload_bytes")
            ),
            "refers_to": when(is_revisit, col("original_page")),
        }
    ).select(*index.columns, "refers_to")


def _record_id(name: Column) -> Column:
    """Build a deterministic name-based UUID so that retried tasks write the same records."""
    return regexp_replace(
        md5(name), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(records: DataFrame) -> DataFrame:
    """Map each ``record_id`` with a duplicate payload to the ``original`` record's ID and URL."""
    index = materialize_as_table(records.drop("payload"))
    originals = index.groupBy("content").agg(
        F.max(struct("page_id", "record_id", "url")).alias("original"),
        count("*").alias("copies"),
    )
    duplicates = skew_safe_join(
        index, originals.where("copies > 1"), ["content"], "inner"
    )
    revisits = duplicates.where("record_id != original.record_id").select(
        "record_id", "original"
    )
    return materialize_as_table(revisits.distinct())


def _build_compressed_record(
    date: str,
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    compressor = zlib.compressobj(wbits=31)
    return (
        compressor.compress(_format_headers("WARC/1.1", fields) + block + b"\r\n\r\n")
        + compressor.flush()
    )


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_record(archive: str, member: GzipMember) -> dict:
    fields, payload = member.headers, member.block
    content_type = fields.get("content-type")
    page_id = fields.get("warc-page-id", "")
    if (content_type or "").startswith("application/http"):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
        content_type = parse_fields(http_headers).get("content-type")
    if fields.get("warc-type") == "revisit":
        payload_fields = {
            "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2]
            or None
        }
    else:
        payload_fields = {
            "payload_digest": _digest(payload),
            "payload_bytes": len(payload),
            "payload": payload,
        }
    return payload_fields | {
        "archive": archive,
        "offset": member.offset,
        "length": member.end - member.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_id": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "content_type": content_type,
    }


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += record["length"] + record.get("payload_bytes", 0)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
