"""Helpers for comparing results with expected rows and with the jobs' reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.crosscheck import build_sql

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def fetch_sql_rows(data_dir: str | Path, query: str, **subqueries: str) -> list[tuple]:
    """Return the rows of a DuckDB query, substituting the named reference query for each `{placeholder}`."""
    with connect_duckdb(data_dir) as connection:
        statement = query.format(
            **{
                placeholder: f"({build_sql(name)})"
                for placeholder, name in subqueries.items()
            }
        )
        return collect_rows(connection.sql(statement).to_arrow_table())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else 0)
        for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance, since summation order can vary."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, data_dir: str | Path, statement: str) -> None:
    """Assert that `result` has the same columns, types and rows as the statement's result in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"found {result.dtypes}, expected {expected_dtypes}"
        assert_rows_equal(result, collect_rows(expected.to_arrow_table()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, it includes adaptive query execution changes."""
    return df._jdf.queryExecution().executedPlan().toString()
