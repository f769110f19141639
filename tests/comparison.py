"""Helpers for comparing Spark results against DuckDB queries over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet source in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and floating-point rounding."""
    expected = run_sql(sql, data_dir)
    assert result.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert_same_rows(_rows(result.toArrow()), _rows(expected))


def assert_same_rows(actual: list, expected: list) -> None:
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_order), sorted(expected, key=_order), strict=True
    ):
        assert _close(left, right), f"{left} != {right}"


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _order(row: tuple) -> list[str]:
    """Build a sort key with exact values first, so that rounding differences cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values + [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _close(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-14)
    return left == right
