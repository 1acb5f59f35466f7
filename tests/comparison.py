"""Compare a query's result with its equivalent SQL, run by DuckDB."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dimkeeper.queries import equivalent_sql
from dimkeeper.sources.data_folder import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that columns, types and rows match those of the equivalent SQL, ignoring row order."""
    actual = result.toArrow()
    expected = run_sql(equivalent_sql(query_name), data_dir)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list of {dtype.value_type}"
    return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)


def _rows(table: pa.Table) -> Counter:
    return Counter(
        tuple(_normalize_value(name, value) for name, value in row.items())
        for row in table.to_pylist()
    )


def _normalize_value(column: str, value: object) -> object:
    if column.endswith("_payload") and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return tuple(value) if isinstance(value, list) else value
