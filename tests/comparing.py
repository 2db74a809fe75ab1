"""Helpers for running DuckDB SQL on a directory of input tables and comparing the result with a job's output."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match in any order, including duplicates."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} is not {_columns(expected)}"
    actual_rows = Counter(map(repr, actual.to_pylist()))
    expected_rows = Counter(map(repr, expected.to_pylist()))
    extra = sorted(actual_rows - expected_rows)
    missing = sorted(expected_rows - actual_rows)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _columns(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()
