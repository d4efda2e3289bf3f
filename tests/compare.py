"""Helpers for comparing a job's output with its SQL spec."""

import math
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from deskmart.sources.raw import SCHEMAS, source_path
from deskmart.sql_specs import load_spec_sql


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in a directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_path(source_dir, table))
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(table)
        return connection.sql(query).to_arrow_table()


def run_spec(name: str, source_dir: str) -> list[SimpleNamespace]:
    """Run the named SQL spec and return its rows, with columns as attributes."""
    return [
        SimpleNamespace(**row)
        for row in run_sql(load_spec_sql(name), source_dir).to_pylist()
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr(
            [
                round(value, 6) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that the rows match in any order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_spec(result: DataFrame, name: str, source_dir: str) -> None:
    """Assert that the result matches the output of the named SQL spec on the same sources."""
    assert_same_table(result.toArrow(), run_sql(load_spec_sql(name), source_dir))
