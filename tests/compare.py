"""Helpers for comparing results regardless of row order and of system or session time zone."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.definitions import get_sql_definition
from railgauge.session import create_small_df


def run_reference_sql(
    name: str, data_dir: str, select: str = "SELECT * FROM result"
) -> pa.Table:
    """Run `select` in DuckDB, with the named SQL definition available as the `result` CTE."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        statement = f"WITH result AS ({get_sql_definition(name)}) {select}"
        return connection.sql(statement).to_arrow_table()


def records(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, converting timezone-aware timestamps to naive UTC."""
    table = _to_arrow_table(result)
    values = [
        _strip_timezone(table[name]).to_pylist()
        for name in columns or table.column_names
    ]
    return sort_rows(zip(*values, strict=True))


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> list:
    """Apply a column expression to each value and return the results in input order."""
    input_df = create_small_df(
        spark, enumerate(values), f"position int, value {data_type}"
    )
    result_df = input_df.select("position", expression(F.col("value")).alias("result"))
    return [result for _, result in records(result_df)]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def sort_rows(rows) -> list[tuple]:
    """Sort rows that may contain nulls. Floats go last in the sort key due to rounding error."""
    rows = list(rows)
    float_positions = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    positions = sorted(
        range(len(rows[0]) if rows else 0), key=lambda i: i in float_positions
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in positions]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns match in order and rows in any order, with a float tolerance of 1e-9."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    actual_rows = records(actual)
    expected_rows = records(expected)
    assert len(actual_rows) == len(expected_rows)
    for got, wanted in zip(actual_rows, expected_rows, strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted


def _strip_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )
