"""Tests for bucketed booking extracts, time-based file pruning and partitioned JDBC reads."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from fieldtally import FieldData, Period, Source
from fieldtally.jobs.booking_extract import BookingExtract
from fieldtally.operators.grouping import MAX_ROWS_PER_KEY_SETTING
from fieldtally.plans.common import month_to_date
from fieldtally.schemas import USER_TESTS
from fieldtally.session import changed_settings
from fieldtally.sources.database import (
    day_predicates,
    quantile_statement,
    range_predicates,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    records,
    run_sql,
    run_named_sql,
    make_upload,
    values,
)

JUNE = Period.month_to_date(date(2025, 6, 24))


def test_bucketed_join_avoids_shuffle_and_isolates_skewed_bookings(
    spark, messy, tmp_path
):
    data = month_to_date(spark, messy)
    with changed_settings(spark, {MAX_ROWS_PER_KEY_SETTING: "25"}):
        BookingExtract(spark, str(tmp_path)).refresh(data, buckets=5)
    (folder,) = tmp_path.iterdir()
    assert (
        len(list(folder.glob("tests/*.parquet"))) == 5
        and pq.read_table(folder / "tests_crowded").num_rows
    )

    # Simulate a new session in which the tables are not registered in the catalog.
    for table in spark.catalog.listTables(
        pattern="fieldtally_tests_*|fieldtally_forms_*"
    ):
        spark.sql(f"DROP TABLE {table.name}")
    extract = BookingExtract(spark, str(tmp_path))
    plan = extract.credited_visits(JUNE)._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "Exchange" not in plan
        and plan.count("Bucketed: true") == 2
    )
    assert_same_rows(
        extract.doctor_metrics(JUNE), run_named_sql(messy, "doctor_metrics")
    )
    early_period = Period.month_to_date(date(2025, 6, 10))
    assert_same_rows(
        extract.doctor_metrics(early_period),
        FieldData(data.inputs, early_period).doctor_metrics,
    )


def test_time_index_prunes_files_outside_period(spark, tmp_path):
    def write_file(name: str, *timestamps: datetime | None) -> None:
        table = make_arrow_table(
            "user_tests", [make_upload(name, camp_ts=ts) for ts in timestamps]
        )
        renamed = table.drop_columns("tenant_id").rename_columns(
            {"camp_ts": "taken at"}
        )
        pq.write_table(renamed, folder / f"{name}.parquet")

    def get_scanned_files(period: Period = JUNE) -> list[str]:
        pruned_df = source.read(spark, USER_TESTS, period)
        full_df = source.read(spark, USER_TESTS)
        assert_same_rows(
            pruned_df.filter(period.contains()), full_df.filter(period.contains())
        )
        return sorted(unquote(Path(path).stem) for path in pruned_df.inputFiles())

    folder = tmp_path / "tests" / "tenant_id=007"
    folder.mkdir(parents=True)
    source = Source(
        str(folder.parent),
        columns={"camp_ts": "taken at"},
        time_index=str(tmp_path / "index"),
    )
    write_file("may", datetime(2025, 5, 31, 23, 59))
    write_file("june [1]", datetime(2025, 5, 1), datetime(2025, 6, 24))
    write_file("reset clock", datetime(2020, 1, 1), datetime(2025, 6, 24, 0, 1))
    write_file("undated", None)
    assert len(get_scanned_files()) == 4
    source.update_index(spark)
    assert (
        get_scanned_files() == ["june [1]"]
        and get_scanned_files(Period.whole_months(date(2024, 1, 1))) == []
    )

    write_file("may", datetime(2025, 5, 31), datetime(2025, 6, 1))
    write_file("july", datetime(2025, 7, 1))
    assert get_scanned_files() == ["july", "june [1]", "may"]
    for _ in range(2):
        assert source.update_index(spark).table.read().count() == 6 + 3
    assert get_scanned_files() == ["june [1]", "may"]


def count_rows_per_partition(
    folder: str, table: str, predicates: list[str]
) -> list[int]:
    """Assert that every row matches exactly one predicate, then return the row count per predicate."""
    sql_predicates = [
        re.sub(r"\{ts ('[^']*')\}", r"TIMESTAMP \1", predicate)
        for predicate in predicates
    ]
    match_exprs = [f"IF({predicate}, 1, 0)" for predicate in sql_predicates]
    assert records(
        run_sql(folder, f"SELECT DISTINCT {' + '.join(match_exprs)} AS n FROM {table}")
    ) == [{"n": 1}]
    return records(
        run_sql(
            folder,
            f"SELECT [sum({'), sum('.join(match_exprs)})]::INT[] AS n FROM {table}",
        )
    )[0]["n"]


def test_day_predicates_match_every_row_exactly_once(messy):
    assert (
        len(count_rows_per_partition(messy, "rx", day_predicates("camp_ts", JUNE)))
        == 25
    )


@pytest.mark.parametrize("column", ["test_id", "synced_ts"])
def test_jdbc_read_without_period_has_balanced_partitions(
    spark, sample, monkeypatch, column
):
    def fake_jdbc(reader, url, table, predicates=None, properties=None):
        """Record the predicates and read from the sample tables instead of a database."""
        captured_predicates.append(predicates)
        return spark.createDataFrame(
            run_sql(sample, f"SELECT * FROM {table} LIMIT 100")
        )

    captured_predicates = []
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    source = Source(
        "user_tests", "jdbc", {"url": "jdbc:made-up"}, split_by=column, connections=8
    )
    assert len(values(source.read(spark, USER_TESTS))) == 100
    count_rows_per_partition(sample, "user_tests", captured_predicates[-1])
    sizes = count_rows_per_partition(
        sample, f"user_tests WHERE {column} IS NOT NULL", captured_predicates[-1]
    )
    # Rows with the same key cannot be split across partitions.
    key_counts = run_sql(
        sample, f"SELECT count({column}) AS n FROM user_tests GROUP BY {column}"
    )["n"].to_pylist()
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, abs=max(key_counts))


def test_range_predicates_isolate_hot_key_and_skip_unsafe_boundaries(messy):
    table = "(SELECT IF(range % 3 = 0, 450, range) AS id FROM range(900))"
    boundaries = run_sql(messy, quantile_statement(table, "id", 9) + " ORDER BY tile")[
        "cut"
    ].to_pylist()
    assert sorted(
        count_rows_per_partition(messy, table, range_predicates("id", boundaries))
    )[-2:] == [100, 300]
    assert range_predicates("id", ["a'b", "c\\", "é", "d"]) == [
        "id < 'd' OR id IS NULL",
        "id >= 'd'",
    ]
    assert count_rows_per_partition(messy, table, range_predicates("id", [])) == [900]
