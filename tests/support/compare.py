"""Helpers to load results and inputs as Python dicts and compare them, ignoring row order."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from scoped_retrieval.sources.inputs import COPY_KEYS, SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def read_deduplicated_rows(data_dir: str, table: str) -> list[dict]:
    return list(index_by_key(read_rows(data_dir, table), COPY_KEYS[table]).values())


def index_by_key(rows: list[dict], key: str = "id") -> dict:
    return {row[key]: row for row in rows}


def select_columns(rows: list[dict], columns: list[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def run_sql(
    data_dir: str, statement: str, tables: Iterable[str] = SCHEMAS
) -> list[dict]:
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return (
            connection.sql(statement)
            .to_arrow_table()
            .to_pylist(maps_as_pydicts="strict")
        )


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows, duplicate counts and column order match, with a 1e-9 float tolerance."""
    actual, expected = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else side, key=_sort_key
        )
        for side in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row.items()) == [
            (name, _approx_if_float(value)) for name, value in expected_row.items()
        ]


def _sort_key(row: dict) -> str:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in non_floats
        ]
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
