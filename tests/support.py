"""Helpers for reading test tables and comparing query results."""

from __future__ import annotations

import math
import os
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from spanmill.plans import sql

TABLES = (
    "trace_messages",
    "spans",
    "metric_messages",
    "metric_samples",
    "series_selectors",
)


def data_dir(scale: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{folder}/{scale}"


def open_tables(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_arrow(connection: duckdb.DuckDBPyConnection, statement: str) -> pa.Table:
    return pa.table(connection.sql(statement))


def query_rows(folder: str | Path, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB and return its rows. The statement may reference the shared CTEs."""
    return fetch_arrow(
        open_tables(folder), sql.prepend_shared_ctes(statement.strip())
    ).to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timezone-naive UTC timestamps."""
    return _strip_time_zones(df.toArrow()).to_pylist()


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, sorting by float columns last because their final digits may differ."""
    table = _strip_time_zones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for got, wanted in zip(
        collect_sorted(actual), collect_sorted(expected), strict=False
    ):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def assert_matches_sql(df: DataFrame, query_name: str, folder: str | Path) -> None:
    assert_same_rows(
        df.toArrow(), fetch_arrow(open_tables(folder), sql.load_statement(query_name))
    )


def _strip_time_zones(table: pa.Table) -> pa.Table:
    naive_type = pa.timestamp("us")
    fields = [
        field.with_type(naive_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
