"""Helpers for comparing Spark results against their reference SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tripmart.catalog import specification

SOURCE_TABLES = (
    "yellow_tripdata",
    "green_tripdata",
    "green_redeliveries",
    "yellow_archive",
    "landed_records",
    "taxi_zone_lookup",
    "zone_csv_lines",
)


def run_reference_sql(name: str, source_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in `source_dir`."""
    with duckdb.connect() as conn:
        for table in SOURCE_TABLES:
            # Load the full table so that filters are never evaluated against Parquet statistics.
            conn.register(
                "source", pq.read_table(Path(source_dir) / f"{table}.parquet")
            )
            conn.execute(f"CREATE TABLE {table} AS FROM source")
        return pa.table(conn.sql(specification(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names, key=lambda name: _column_types(actual)[name] == "double"
    )
    for got, wanted in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        if got != wanted:
            assert all(
                map(_values_equal, got, wanted)
            ), f"{columns}: {got} is not {wanted}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or only the given columns, as tuples sorted with nulls last."""
    return _sorted_rows(df.toArrow(), list(columns) or df.columns)


def _column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type) for field in table.schema}


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*(table.column(name).to_pylist() for name in columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if value is None:
        return (2,)
    return (1,) if value != value else (0, value)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
