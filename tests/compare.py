"""Helpers for comparing results against reference SQL run over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa

from gridshare.statements import build_statement


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference statement against the tables in ``data_dir``."""
    return run_query(build_statement(name), data_dir)


def run_query(query: str, data_dir: str) -> pa.Table:
    """Run a query against the tables in ``data_dir`` using in-process DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names and rows, ignoring order."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert_same_rows(
        table_to_rows(actual), table_to_rows(expected.select(actual.column_names))
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with float tolerance. Non-float, non-list columns must form a unique key."""
    actual, expected = list(actual), list(expected)
    non_key_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, (float, list))
    }

    def sort_key(row: Sequence) -> list[str]:
        return [str(value) for i, value in enumerate(row) if i not in non_key_indices]

    actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {tuple(got)}, expected {tuple(wanted)}"
    assert len(actual) == len(expected)


def _is_close(got: object, wanted: object) -> bool:
    if (
        got is not None
        and wanted is not None
        and (isinstance(got, float) or isinstance(wanted, float))
    ):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
