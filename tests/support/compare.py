"""Compare results, ignoring row order and floating-point rounding error."""

import datetime
import math
from pathlib import Path

import duckdb


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        differences = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not differences, f"(got, wanted) {differences} in {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _row_sort_key(row):
    values = (value for _, value in sorted(row.items()) if not isinstance(value, float))
    return [
        repr(value.timestamp() if isinstance(value, datetime.datetime) else value)
        for value in values
    ]
