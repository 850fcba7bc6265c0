"""Helpers for comparing results with DuckDB output or hand-written rows, ignoring row order."""

from __future__ import annotations

import importlib
import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from cinderwatch.plans import Query
from cinderwatch.sources.catalog import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with every table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def get_reference_sql(query: Query) -> str | None:
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point rounding cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            result.columns == expected.columns
        ), f"{result.columns} are not {expected.columns}"
        assert_same_rows(result, expected.fetchall())
