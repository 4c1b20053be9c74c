"""Compare results with a tolerance for floating-point error."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from placekin.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def is_close(actual: object, expected: object, tolerance: float = 1e-9) -> bool:
    """Compare values recursively, treating NaNs as equal and allowing floats to differ by ``tolerance``."""
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected


def _to_tuples(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = _to_tuples(actual)
    expected = _to_tuples(expected)
    columns = list(zip(*actual, *expected))
    float_indices = [
        index
        for index, column in enumerate(columns)
        if any(isinstance(value, float) for value in column)
    ]
    list_indices = [
        index
        for index, column in enumerate(columns)
        if any(isinstance(value, list) for value in column)
    ]
    exact_indices = [
        index
        for index in range(len(columns))
        if index not in float_indices + list_indices
    ]

    def sort_key(row: tuple) -> tuple:
        float_values = [
            math.inf if row[index] is None or math.isnan(row[index]) else row[index]
            for index in float_indices
        ]
        return [repr(row[index]) for index in exact_indices], float_values

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == expected_row or is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as running ``sql`` in DuckDB on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            result.columns == expected.columns
        ), f"got {result.columns}, expected {expected.columns}"
        assert_same_rows(result, expected.fetchall())
