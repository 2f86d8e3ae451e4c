"""Helpers for comparing Spark results with expected rows, ignoring order and allowing a floating-point tolerance."""

import math
from pathlib import Path

import duckdb


def connect_duckdb(data_dir):
    """Return a DuckDB connection with every Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = f"{path}/*.parquet" if path.is_dir() else path
        # Parquet statistics exclude NaN, so without can_have_nan DuckDB would infer that the data contains none.
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}', can_have_nan = true)"
        )
    return connection


def collect_rows(df):
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{round(value, 3) + 0.0:.6e}" if isinstance(value, float) else ""
        for value in row
    ]


def _is_close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance=1e-7):
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_row_sort_key
    )
    expected = sorted(
        expected if isinstance(expected, list) else collect_rows(expected),
        key=_row_sort_key,
    )
    for row, expected_row in zip(actual, expected):
        rows_match = len(row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert rows_match, f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
