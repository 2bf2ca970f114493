"""Helpers for running the reference SQL in DuckDB and comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from funnelcast.definitions import build_sql_definition


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view per table in ``data_dir`` and disk spilling disabled."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition of a job or term against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, with a float tolerance for summation order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _is_close(left[name], right[name])
        }
        assert not mismatches, f"{mismatches} in {left}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = {
        field.name for field in table.schema if pa.types.is_floating(field.type)
    }
    exact_columns = [
        field.name
        for field in table.schema
        if field.name not in float_columns and not pa.types.is_list(field.type)
    ]

    def sort_key(row: dict) -> tuple:
        return [repr(row[name]) for name in exact_columns], [
            round(row[name] or 0, 7) for name in sorted(float_columns)
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return type(left) is type(right) and left == right
