"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(tuple(row) for row in df.selectExpr(*columns or "*").collect())


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each value of a unique ``key`` to its column value, or to a tuple for several columns."""
    rows = values(df, key, *columns)
    by_key = {
        key_value: rest[0] if len(rest) == 1 else tuple(rest)
        for key_value, *rest in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def data_files(folder) -> set[Path]:
    """Return the Parquet files under a folder. Spark gives every file it writes a unique name."""
    return set(Path(folder).rglob("*.parquet"))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ignored_columns=()
) -> None:
    columns, expected = run_sql(sql, data_dir)
    df = df.drop(*ignored_columns)
    assert df.columns == columns
    actual = values(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
