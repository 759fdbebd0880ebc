"""Helpers for comparing Spark results with expected rows from DuckDB or a test."""

import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from farehouse.expected import get_expected_sql, build_layer_sql
from farehouse.operators.rollup import hourly_rollup
from farehouse.plans import bronze, gold, silver
from farehouse.schemas import TRIP_COLUMNS
from farehouse.storage.warehouse import Warehouse

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def load_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB database with one table per monthly file in the folder."""
    conn = duckdb.connect()
    for path in Path(folder).glob("*_2023_*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE TABLE {path.stem} AS FROM read_parquet(?)", [str(files)])
    return conn


def query_duckdb(conn: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    """Run a DuckDB query against ``accepted``, ``delivered`` or ``gold`` and return its rows."""
    return conn.sql(build_layer_sql(sql)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point error."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sorted(expected, key=_row_sort_key)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"


def assert_matches_sql(
    actual: DataFrame, query: Callable, conn: duckdb.DuckDBPyConnection
) -> None:
    """Assert that column names, types and rows match the result of the query's reference SQL."""
    expected = conn.sql(get_expected_sql(query))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual, expected.fetchall())


def assert_matches_full_rebuild(warehouse: Warehouse, trips: int) -> None:
    """Assert that bronze has ``trips`` rows and that silver and gold match a full rebuild from it."""
    bronze_df = bronze.read_trips(warehouse)
    assert bronze_df.count() == trips
    assert_same_rows(silver.read(warehouse), bronze_df.select(*TRIP_COLUMNS))
    assert_same_rows(gold.read(warehouse), hourly_rollup(bronze_df))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan, including operator details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error can't misalign rows."""
    exact_keys = [
        (1, value) if value is not None and not _is_float(value) else (0,)
        for value in row
    ]
    float_keys = [
        (
            (2,)
            if _is_float(value) and math.isnan(value)
            else (1, value) if _is_float(value) else (0,)
        )
        for value in row
    ]
    return exact_keys, float_keys


def _is_float(value: object) -> bool:
    return isinstance(value, float)
