"""Helpers for writing, reading and comparing small test tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.schemas import SCHEMAS


def write_tables(
    folder: Path, tables: Mapping[str, list[dict]], on_top_of: str | None = None
) -> str:
    """Write each table to Parquet, prepending its rows from the ``on_top_of`` folder if given."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        base_rows = (
            pq.read_table(f"{on_top_of}/{name}.parquet").to_pylist()
            if on_top_of
            else []
        )
        table = pa.Table.from_pylist(
            base_rows + records, to_arrow_schema(SCHEMAS[name])
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows in any order, comparing doubles to ten significant digits."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_rows = _count_row_occurrences(actual)
    expected_rows = _count_row_occurrences(expected.select(actual.column_names))
    assert (
        not actual_rows - expected_rows
    ), f"unexpected rows: {list(actual_rows - expected_rows)[:5]}"
    assert (
        not expected_rows - actual_rows
    ), f"missing rows: {list(expected_rows - actual_rows)[:5]}"


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _count_row_occurrences(table: pa.Table) -> Counter:
    return Counter(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def _normalize_value(cell: object) -> object:
    if isinstance(cell, float):
        return float(f"{cell:.10g}")
    if isinstance(cell, list):
        return tuple(map(_normalize_value, cell))
    if isinstance(cell, datetime) and cell.tzinfo:
        return cell.astimezone(UTC).replace(tzinfo=None)
    return cell
