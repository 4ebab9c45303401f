"""Compare Spark results with expected rows, regardless of order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.sources.datasets import DATASETS, dataset_path

# Averages of cent values can land exactly on half a cent, where rounding depends on summation order.
_ROUNDED_MEANS = {"avg_price", "avg_sale_amount"}


def run_sql(query: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the datasets in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            source = f"read_parquet('{dataset_path(data_dir, name)}')"
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM {source}")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, within float tolerance. NaN equals NaN."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    columns = df.columns
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        cells = zip(columns, actual_row, expected_row, strict=True)
        assert all(
            _values_match(*cell) for cell in cells
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns
    assert_rows(df, rows)


def _values_match(column: str, actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected and type(actual) is type(expected)
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    tolerance = 0.010001 if column in _ROUNDED_MEANS else 1e-9
    return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=tolerance)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_keys, float_keys
