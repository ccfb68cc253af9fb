"""Tests for the sink tables used by batch and streaming jobs."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from fieldtally import Period
from fieldtally.functions.measures import sums
from fieldtally.session import changed_settings
from fieldtally.sinks import tables
from fieldtally.sinks.tables import DatePartitionedTable, KeyedTable, StoredTable
from fieldtally.workspace import materialize_as_table
from tests.support import make_df, values

NO_AQE = {"spark.sql.adaptive.enabled": "false"}
SCHEMA = {"name": "string", "amount": "bigint"}


def make_amounts_df(spark, **rows: int):
    return make_df(spark, name=list(rows), amount=list(rows.values()))


def copy_without_superseded(table, destination: Path) -> str:
    """Copy the table, excluding superseded folders, and return the destination path."""
    superseded = table.superseded_folders()
    shutil.copytree(
        table.root,
        destination,
        ignore=lambda parent, names: [
            n for n in names if f"{parent}/{n}" in superseded
        ],
    )
    return str(destination)


def test_append_is_idempotent_per_load(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert values(table.read()) == []
    for load, amount in [("one", 1), ("two", 2), ("one", 3)]:
        table.append(make_amounts_df(spark, a=amount), load)
    assert values(table.read()) == [("a", 1), ("a", 2)]
    assert values(table.read_load("two")) == [("a", 2)]
    with pytest.raises(ValueError, match="load name"):
        table.append(make_amounts_df(spark, a=1), "../elsewhere")


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(2).selectExpr("'a' AS name", "1 DIV id AS amount")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.append(failing_df, "one")
    assert not table.has_load("one")
    table.append(make_amounts_df(spark, a=1), "one")
    assert values(table.read()) == [("a", 1)]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 2)
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["name"])
    table.replace(make_amounts_df(spark, a=1, b=1, c=1))
    table.merge(
        make_amounts_df(spark, b=2),
        deletes=make_amounts_df(spark, a=0, b=0),
        load="one",
    )
    table.merge(make_amounts_df(spark, d=3), load="two")
    table.merge(make_amounts_df(spark, c=4), load="three")
    table.merge(make_amounts_df(spark, a=9), load="one")
    assert values(table.read()) == [("b", 2), ("c", 4), ("d", 3)]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2
    assert len(table.superseded_folders()) == 3

    vacuumed = KeyedTable(
        spark, copy_without_superseded(table, tmp_path / "retained"), SCHEMA, ["name"]
    )
    vacuumed.merge(make_amounts_df(spark, a=9), load="one")
    assert values(vacuumed.read()) == values(table.read())


def test_compaction_can_aggregate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 2)
    table = StoredTable(
        spark,
        str(tmp_path),
        SCHEMA,
        combine=lambda rows: rows.groupBy("name").agg(*sums("amount")),
    )
    for load in "123":
        table.append(make_amounts_df(spark, a=int(load)), load)
    assert values(table.read()) == [("a", 6)]
    assert (
        values(table.read_load("3")) == [("a", 3)]
        and len(table.superseded_folders()) == 2
    )


def test_compacts_small_deltas_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 3)
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["name"])
    table.replace(spark.range(20_000).selectExpr("'n' || id AS name", "0L AS amount"))
    for n in range(1, 7):
        table.merge(
            make_amounts_df(spark, n0=n, **{f"new{n}": n}),
            make_amounts_df(spark, **{f"n{n}": 0}),
            load=str(n),
        )
    assert len(list((tmp_path / "table").glob("*-whole-*"))) == 1

    vacuumed = KeyedTable(
        spark, copy_without_superseded(table, tmp_path / "retained"), SCHEMA, ["name"]
    )
    vacuumed.merge(make_amounts_df(spark, n1=9), load="1")
    for df in (table.read(), vacuumed.read()):
        totals_df = df.selectExpr("count(*)", "sum(amount)", "count_if(name = 'n1')")
        assert values(totals_df) == [(20_000, 27, 0)]


def test_rewritten_bytes_scale_with_load_size_not_base_size():
    sizes, rewritten_bytes = [10**9], 0
    for _ in range(1000):
        sizes.append(1000)
        if len(sizes) > tables.MAX_LIVE_FOLDERS:
            start = tables.find_compaction_start(sizes)
            sizes[start:] = [sum(sizes[start:])]
            rewritten_bytes += sizes[-1]
    assert sizes[0] == 10**9 and rewritten_bytes < 5 * 1000 * 1000


def test_key_lookup_uses_data_skipping(spark, tmp_path):
    schema = {"tenant_id": "string", "name": "string"}
    table = StoredTable(spark, str(tmp_path), schema, cluster_by=list(schema))
    df = spark.range(300_000, numPartitions=2).selectExpr(
        "string(id % 3) AS tenant_id", "string(id % 9000) AS name"
    )
    table.append(df)
    with changed_settings(spark, NO_AQE):
        matched_df = table.read(
            make_df(spark, tenant_id=["0", "1", "2"], name=["3", "7", "8000"])
        )
        assert Counter(row.name for row in matched_df.collect()) == Counter(
            {"3": 34, "7": 34, "8000": 33}
        )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 30_000
    assert table.read(df).count() == 300_000


def test_small_lookup_across_all_tenants_shuffles_only_matching_rows(spark, tmp_path):
    key_schema = {"tenant_id": "string", "name": "string"}
    table = KeyedTable(
        spark,
        str(tmp_path),
        {**key_schema, "amount": "int"},
        list(key_schema),
        cluster_by=list(key_schema),
    )
    keys_df = spark.range(50_000).selectExpr(
        "string(id % 499) AS tenant_id", "string(id) AS name"
    )
    for amount in (1, 2):
        table.merge(keys_df.selectExpr("*", f"{amount} AS amount"))
    with changed_settings(spark, NO_AQE):
        matched_df = table.read(materialize_as_table(keys_df.filter("name LIKE '%07'")))
        assert [row.amount for row in matched_df.collect()] == [2] * 499
    plan_node = matched_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() <= 2 * 499
    assert "SortMergeJoin" not in plan_node.toString()


def test_replace_period_clears_partitions_with_no_new_rows(spark, tmp_path):
    march, april, may = (date(2025, month, 1) for month in (3, 4, 5))
    table = DatePartitionedTable(
        spark,
        str(tmp_path / "table"),
        {"month": "date", "amount": "bigint"},
        "month",
        ["amount"],
    )
    initial_df = make_df(spark, month=[march, april, may], amount=[1, 1, 1])
    table.replace_period(initial_df, Period.whole_months(march, may))
    table.replace_period(
        make_df(spark, month=[may], amount=[2]), Period.whole_months(april, may)
    )
    assert values(table.read()) == [(march, 1), (may, 2)]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        f"month={april}",
        f"month={may}",
    ]

    table.replace_period(
        make_df(spark, month=[march], amount=[3]), Period.whole_months(march)
    )
    assert len(table.superseded_folders()) == 1
    table.root = copy_without_superseded(table, tmp_path / "retained")
    assert values(table.read()) == [(march, 3), (may, 2)]
