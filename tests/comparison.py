"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same dataset."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pricemill.sources.datasets import DATASET_SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table present in the dataset."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert equal columns, types and rows, ignoring row order, floating-point rounding and JSON formatting."""
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            _values_match(name, actual_row[name], expected_row[name])
            for name in actual_row
        ), f"{actual_row}\n{expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(column_name: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if column_name.endswith("_json"):
        return json.loads(actual) == json.loads(expected)
    return actual == expected
