"""Helpers for comparing results as multisets of rows and running SQL over a data directory."""

from pathlib import Path

import duckdb
import pyarrow.dataset
import pytest

from boxwright.schemas import TABLE_SCHEMAS


def _row_sort_key(row):
    return repr(
        [round(value, 7) + 0.0 if isinstance(value, float) else value for value in row]
    )


def _normalise_row(row):
    return tuple(
        sorted(value.items()) if isinstance(value, dict) else value for value in row
    )


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(_normalise_row, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (Path(data_dir) / f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def read_table_rows(path, *columns):
    """Read the given columns of a Parquet table without Spark."""
    table = pyarrow.dataset.dataset(path, partitioning="hive").to_table(list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def read_part_lines(path):
    """Return the lines of all part files in a text output directory."""
    return [
        line
        for part in Path(path).glob("part-*")
        for line in part.read_text().splitlines()
    ]


def read_file_tree(directory):
    """Return the contents of every file under a directory, keyed by relative path."""
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path.relative_to(directory).as_posix(): path.read_bytes() for path in paths}
