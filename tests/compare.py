"""Helpers for comparing a job's result with its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from placekin.definitions import build_query
from placekin.sources.tables import SCHEMAS


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the folder's tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"create view {table} as select * from '{files}'")
        return pa.table(connection.sql(statement))


def reference_rows(name: str, folder: str) -> list[dict]:
    return run_sql(build_query(name), folder).to_pylist()


def assert_matches_reference(actual: pa.Table, name: str, folder: str) -> None:
    expected = run_sql(build_query(name), folder)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if isinstance(value, (str, int, type(None)))
    ]
    return exact_values, [str(value) for value in row]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
