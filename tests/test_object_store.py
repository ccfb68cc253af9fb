"""Tests for distributed file listing and chunked JSON parsing."""

from __future__ import annotations

import json
import os
import random

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import input_file_name

from fieldtally.plans.common import month_to_date
from fieldtally.sources import object_store
from fieldtally.sources.json_pieces import (
    ESCAPED,
    IN_STRING,
    OUTSIDE,
    split_json_objects,
    summarize_chunk,
)
from fieldtally.sources.object_store import FolderStore, TableStore
from fieldtally.sources.roster_documents import RosterDocuments, parse_documents
from tests.support import assert_same_rows, make_df, values

# Synthetic documents. Those in the second list are intentionally malformed.
VALID_DOCUMENTS = [
    ' {"a\\\\" : {"x": "\\\\\\",{"} ,\n"é🙂,": {"y": [1, {"z": 2.50}], "x": "}"},"a\\\\":{} } \n',
    '{"1": {"note": "' + "\\\\" * 20 + '"}, "2": {}}',
    "{          }",
]
MALFORMED_DOCUMENTS = [
    '{"1": {}, "2": {},          }',
    '{          , "1": {}}',
    '{"1": {},         , "2": {}}',
    '{"1": {}, "2": {}} {"3": {}, "4": {}}',
    '{"1": {}, "2": {}}, "3": {}',
    '[{"1": {}}, {"2": {}}]',
    '["1": {}, "2": {}]',
    '{"1": {}, "2": 3, "4": {}}',
    '{"1": {}, "2": {"name": "cut off, ',
]


def test_lists_100k_files_without_collecting_to_driver(spark, tmp_path):
    (tmp_path / "empty folder").mkdir()
    for folder_index in range(200):
        folder = (
            tmp_path
            / f"_zone {folder_index % 5}"
            / (".hidden" * (folder_index % 2))
            / f"{folder_index}%20"
        )
        folder.mkdir(parents=True)
        (folder / "0.json").write_text("x" * (folder_index % 3))
        for file_index in range(1, 500):
            os.link(
                f"{folder}/0.json", f"{folder}/{'_.a'[file_index % 3]}{file_index}.json"
            )
    listing_df = FolderStore(spark, str(tmp_path)).listing
    totals_df = listing_df.selectExpr(
        "count(DISTINCT object_path)", "count(updated_ts)", "sum(size_bytes)"
    )
    assert values(totals_df) == [(100_000, 100_000, 500 * 199)]
    assert values(
        listing_df.filter("object_path = '_zone 3/.hidden/3%20/.1.json'"), "size_bytes"
    ) == [(0,)]
    assert len(listing_df.inputFiles()) > 4
    with pytest.raises(Exception, match="FileNotFoundError"):
        FolderStore(spark, str(tmp_path / "nowhere")).listing.count()


def test_large_directory_listing_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "0.json").write_text("{}")
    (tmp_path / "broken link").symlink_to(tmp_path / "nowhere")
    for i in range(1, 40_000):
        path = tmp_path / f"{i}.json"
        if i % 1000 == 0:
            path.mkdir()
            path /= "inside.json"
        os.link(tmp_path / "0.json", path)
    listing_df = FolderStore(spark, str(tmp_path)).listing
    agg_exprs = (
        "count(DISTINCT object_path)",
        "count_if(object_path LIKE '%/inside.json')",
        "sum(size_bytes)",
    )
    assert values(listing_df.selectExpr(*agg_exprs)) == [(40_000, 39, 80_000)]
    assert max(
        values(listing_df.select(input_file_name()).groupBy(1).count(), "count")
    ) < (12_000,)


def test_non_local_filesystem_listing_matches_local_listing(tmp_path, monkeypatch):
    (tmp_path / "a" / "b").mkdir(parents=True)
    for name in ("a/.hidden", "a/é %20.json", "top"):
        (tmp_path / name).write_text(name)
    frontier = pa.record_batch(
        {"object_path": ["", "a", "gone"], "is_folder": [True] * 3}
    )

    def list_entries() -> pa.Table:
        return pa.Table.from_batches(
            object_store._scan_frontier(f"file:{tmp_path}", iter([frontier]))
        )

    local_entries = list_entries()
    filesystem = SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem())
    monkeypatch.setattr(
        object_store, "locate", lambda root: (filesystem, tmp_path.name)
    )
    assert len(local_entries) == 5
    assert_same_rows(list_entries(), local_entries)


def test_file_modified_after_listing_has_null_body(spark, tmp_path):
    for name in ("stays", "grows"):
        (tmp_path / name).write_text("{}")
    store = FolderStore(spark, str(tmp_path))
    listing_df = store.listing
    (tmp_path / "grows").write_text("{} and more")
    assert values(store.with_bodies(listing_df), "object_path", "body") == [
        ("grows", None),
        ("stays", "{}"),
    ]


def test_chunk_summary_matches_byte_by_byte_scan():
    rng = random.Random(1)
    for _ in range(2000):
        initial_state = state = rng.choice([OUTSIDE, IN_STRING, ESCAPED])
        chunk, depth, commas = "", 0, []
        for offset in range(rng.randrange(12)):
            chunk += (char := rng.choice('"{}[],x' + '\\\\"' * (state != OUTSIDE)))
            if state == OUTSIDE:
                depth += (char in "{[") - (char in "}]")
                commas += [(depth, offset)] * (char == ",")
                state = IN_STRING if char == '"' else OUTSIDE
            else:
                state = (
                    IN_STRING
                    if state == ESCAPED
                    else {'"': OUTSIDE, "\\": ESCAPED}.get(char, IN_STRING)
                )
        expected = (state, depth, *min(commas, default=(0, -1)))
        assert (
            tuple(summarize_chunk(chunk.encode(), initial_state).values()) == expected
        )


@pytest.mark.parametrize("piece_bytes", [1, 7])
def test_chunked_parsing_matches_whole_document_parsing(spark, piece_bytes):
    bodies = VALID_DOCUMENTS + MALFORMED_DOCUMENTS
    store = TableStore(make_df(spark, object_path=bodies, body=bodies))

    def parse_valid_entries(chunk_bytes: int) -> list[tuple]:
        entries_df = parse_documents(store, store.listing, chunk_bytes)
        rows = entries_df.orderBy("object_path", "start", "position").collect()
        assert {row.object_path for row in rows if not row.is_readable} == set(
            MALFORMED_DOCUMENTS
        )
        return [
            (row.object_path, row.emp_id, row.attributes)
            for row in rows
            if row.object_path in VALID_DOCUMENTS
        ]

    assert parse_valid_entries(piece_bytes) == parse_valid_entries(1000)


def test_chunked_load_of_messy_rosters_matches_default_load(spark, messy):
    data = month_to_date(spark, messy)
    chunked_documents = RosterDocuments(
        data.tenants, data.inputs.roster_store(), piece_bytes=301
    )
    for get_table in (
        RosterDocuments.ordered_employees,
        RosterDocuments.validation,
        RosterDocuments.unreadable,
    ):
        assert_same_rows(get_table(chunked_documents), get_table(data.roster_documents))


def test_large_file_is_read_and_parsed_in_parallel(spark, tmp_path):
    emp_ids = [str(i * 7919 % 5000) for i in range(5000)]
    (tmp_path / "t.json").write_text(
        json.dumps({emp_id: {"mr_name": f'"{emp_id}",'} for emp_id in emp_ids})
    )
    store = FolderStore(spark, str(tmp_path))
    chunks_df = split_json_objects(store, store.listing, 4096)
    chunk_stats = values(chunks_df.selectExpr("length(body)", "spark_partition_id()"))
    assert (
        chunk_stats[-1][0] < 4200
        and len({partition_id for _, partition_id in chunk_stats}) == 3
    )

    tenants_df = make_df(
        spark, tenant_id=["t"], policy=["per_rep"], roster_path=["t.json"]
    )
    employees_df = RosterDocuments(tenants_df, store, 4096).ordered_employees()
    expected = [
        (position, emp_id, f'"{emp_id}",') for position, emp_id in enumerate(emp_ids, 1)
    ]
    assert values(employees_df, "roster_order", "emp_id", "mr_name") == expected
