"""Helpers for asserting DataFrame contents and inspecting query plans."""

import math
from contextlib import contextmanager
from datetime import datetime


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and floating-point rounding errors."""
    actual_rows = sorted((_normalize_row(row) for row in actual), key=_order)
    expected_rows = sorted((_normalize_row(row) for row in expected), key=_order)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def collect_column(df, column):
    """Return the sorted values of one column."""
    return sorted(row[0] for row in df.select(column).collect())


def get_formatted_plan(df):
    """Return the ``explain("formatted")`` text directly, as capturing stdout is not thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_row(row):
    return tuple(
        round(value.timestamp() * 1e6) if isinstance(value, datetime) else value
        for value in row
    )


def _order(row):
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted
