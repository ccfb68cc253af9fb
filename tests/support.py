"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from fieldtally.plans.sql import build_statement
from fieldtally.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. By default they contain only the configured, registered tenant ``t``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables.setdefault("tenant_config", [tenant("t")])
    tables.setdefault("registry", tables["tenant_config"])
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Build a DataFrame from column lists, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(pa.table(columns))


def tenant(tenant_id: str, **values) -> dict:
    defaults = {"roster_path": f"{tenant_id}.json", "product_key": "brand"}
    return {"tenant_id": tenant_id, **defaults, **values}


def make_employee(
    emp_id: str, name, designation, abm="", rbm="", sm="", **values
) -> dict:
    managers = {"abm_name": abm, "rbm_name": rbm, "sm_name": sm}
    return {
        "tenant_id": "t",
        "emp_id": emp_id,
        "mr_name": name,
        "mr_designation": designation,
        **managers,
        **values,
    }


def make_upload(test_id, day: int = 2, **values) -> dict:
    """Build a valid ``user_tests`` row dated June 2025."""
    return {
        "tenant_id": "t",
        "emp_id": "e",
        "doctor_id": "d",
        "doctor_name": "Doc",
        "o_id": "o",
        "test_id": test_id,
        "camp_ts": datetime(2025, 6, day, 10),
        "status_code": 200,
        "is_deleted": 0,
        "synced_ts": datetime(2025, 6, day, 11),
        **values,
    }


def form(entry, **values) -> dict:
    """Build a non-deleted prescription form row dated June 2025."""
    return {
        "tenant_id": "t",
        "o_id": "o",
        "camp_ts": datetime(2025, 6, 2),
        "prescriptions": json.dumps({"brand": entry}),
        "is_deleted": 0,
        "synced_ts": datetime(2025, 6, 2, 12),
        **values,
    }


def make_stored_object(path: str, body: str | None, day: int = 1) -> dict:
    return {"object_path": path, "body": body, "updated_ts": datetime(2025, 6, day)}


def make_roster_document(path: str, employees: Iterable[Mapping]) -> dict:
    """Build a JSON roster document from `make_employee` rows."""
    entries = {
        row["emp_id"]: {
            "mr_region" if name == "hq" else name: value
            for name, value in row.items()
            if name not in ("tenant_id", "emp_id")
        }
        for row in employees
    }
    return make_stored_object(path, json.dumps(entries))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def run_named_sql(data_dir: str, name: str, **overrides: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(data_dir, build_statement(name, **overrides))


def records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        return [row.asDict(recursive=True) for row in rows.collect()]
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(cell is not None, cell) for cell in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that columns, column order and rows (including duplicates) match, ignoring row order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, records(rows))) for rows in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (unexpected or missing), (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return f"{value:.9f}" if isinstance(value, float) else value
