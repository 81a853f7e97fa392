"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.operators.frames import create_local_df


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return create_local_df(
        spark,
        ([row.get(name) for name in schema.names] for row in rows),
        schema.toDDL(),
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sorted((tuple(row.values()) for row in collect_records(df)), key=_sort_key)


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def read_csv_rows(folder: Path) -> list[dict]:
    """Read all CSV part files in filename order, as a non-Spark consumer would."""
    rows = []
    for path in sorted(folder.glob("part-*.csv")):
        with path.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_sql(sql: str, warehouse: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(warehouse).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, warehouse: str) -> None:
    assert_same_rows(collect_records(df), run_sql(sql, warehouse))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows match in any order, within float tolerance. P-values must agree in their leading digits."""
    assert len(actual) == len(expected)
    if not actual:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    columns = sorted(
        actual[0],
        key=lambda column: any(isinstance(row[column], float) for row in actual),
    )

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key([row[column] for column in columns])
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        for column in columns:
            abs_tol = 1e-290 if "value" in column else 1e-9
            assert _is_close(
                actual_row[column], expected_row[column], abs_tol
            ), f"{column} differs: {actual_row} != {expected_row}"


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, round(value, 6) if isinstance(value, float) else value)


def _is_close(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, abs_tol) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=abs_tol)
    return actual == expected
