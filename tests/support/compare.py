"""Helpers for comparing results regardless of row order."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that column names, types and rows match, ignoring row order.

    Floats may differ by the relative ``tolerance``. ``expected`` may be an iterable of tuples, in which
    case the schema is not checked.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert [(f.name, f.type) for f in actual.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        expected = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row):
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_key = [
        (1, round(value, 6)) if isinstance(value, float) else (0,) for value in row
    ]
    return exact_key, float_key


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
    return a == b
