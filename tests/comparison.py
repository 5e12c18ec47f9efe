"""Comparing a query's rows with those of a SQL statement that DuckDB runs over the same tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from eventweir.tables import EXPORTED_TABLES

Rows = Sequence[Sequence[Any]]


def run_sql(statement: str, data_dir: str | Path) -> tuple[list[str], Rows]:
    """The column names and rows of a statement, with the tables of the folder as views."""
    with duckdb.connect() as connection:
        for table in EXPORTED_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str | Path) -> None:
    assert_same_rows(result.columns, result.collect(), *run_sql(statement, data_dir))


def assert_same_rows(
    columns: Sequence[str], rows: Rows, expected_columns: Sequence[str], expected: Rows
) -> None:
    """The same rows in any order, repeats counted. Floats may differ by the rounding of a sum."""
    assert list(columns) == list(
        expected_columns
    ), f"columns {columns}, expected {expected_columns}"
    assert len(rows) == len(expected), f"{len(rows)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        differences = {
            name: (value, expected_value)
            for name, value, expected_value in zip(columns, row, expected_row)
            if not _values_match(value, expected_value)
        }
        assert (
            not differences
        ), f"(found, expected) {differences} in the row that starts {tuple(row[:3])}"


def _sort_key(row: Sequence[Any]) -> tuple[list[str], list[str]]:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]


def _values_match(value: Any, expected: Any) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return (
            math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(value)
            and math.isnan(expected)
        )
    return type(value) is type(expected) and value == expected
