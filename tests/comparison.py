"""Helpers for running reference SQL in DuckDB and comparing the results with Spark's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each Parquet table in `source_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as from read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so the order is robust to rounding errors."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows,
        key=lambda row: (repr([row[index] for index in non_float_indices]), repr(row)),
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    actual_cols, expected_cols = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_cols == expected_cols
    ), f"columns differ: {[pair for pair in zip(actual_cols, expected_cols) if pair[0] != pair[1]]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def as_dict(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a dict mapping `key_col` to each row's value or tuple of values. Keys must be unique."""
    rows = df.select(key_col, *value_cols).collect()
    values_by_key = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key_col} repeats"
    return values_by_key


def as_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
