"""Helpers for building small source directories. All trips and zones are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmart.models.dimensions import build_location_dimension
from tripmart.models.staging import stage
from tripmart.sources.feeds import GREEN, YELLOW, Feed

Row = Mapping[str, object]

ZONES = [
    (zone_id, '"North"', f'"Zone {zone_id}"', '"Boro Zone"') for zone_id in range(1, 5)
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ZONE_TYPES = {
    "locationid": pa.int64(),
    **dict.fromkeys(["borough", "zone", "service_zone"], pa.string()),
}
_RECORD_TYPES = {
    "record_id": pa.int64(),
    "object_key": pa.string(),
    "payload": pa.string(),
}
_LINE_TYPES = {"line_no": pa.int64(), "line_text": pa.string()}

LEGACY_SCHEMA = {
    **dict.fromkeys(["tpep_pickup_datetime", "tpep_dropoff_datetime"], pa.string()),
    **dict.fromkeys(["passenger_count", "ratecodeid", "payment_type"], pa.float64()),
    "airport_fee": None,
}


def trip(
    start: str = "2024-01-10 10:00:00", seconds: float = 600, **overrides: object
) -> dict:
    """Build a valid trip for either feed with its pickup month as `file_month`, then apply `overrides`."""
    pickup = datetime.fromisoformat(start)
    defaults = {
        "vendorid": 1,
        "pickup": pickup,
        "dropoff": pickup + timedelta(seconds=seconds),
        "trip_distance": 2.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "payment_type": 1,
        "fare_amount": 8.5,
        "extra": 0.0,
        "mta_tax": 0.5,
        "improvement_surcharge": 1.0,
        "tip_amount": 0.0,
        "tolls_amount": 0.0,
        "total_amount": 10.0,
        "file_month": start[:7],
    }
    return defaults | overrides


def to_legacy_row(row: Row, **overrides: object) -> dict:
    """Convert a trip to the legacy schema, which stores timestamps as strings."""
    return {
        **row,
        "pickup": str(row["pickup"]),
        "dropoff": str(row["dropoff"]),
        **overrides,
    }


def payload(feed: Feed, row: Row, **overrides: object) -> str:
    """Serialize a trip to JSON using the feed's declared field names."""
    values = _with_feed_column_names(feed, row)
    fields = {field.spelling: values.get(field.column) for field in feed.fields}
    return json.dumps(fields | overrides, default=str)


def make_feed_table(
    feed: Feed, rows: Iterable[Row], **type_overrides: pa.DataType | None
) -> pa.Table:
    """Build an Arrow table of trips in the feed's current schema.

    `type_overrides` adds columns or changes their types. A value of None drops the column.
    """
    types = {field.column: _ARROW_TYPES[field.type] for field in feed.fields}
    types |= {
        "congestion_surcharge": pa.float64(),
        "file_month": pa.string(),
        **type_overrides,
    }
    schema = pa.schema(
        {name: dtype for name, dtype in types.items() if dtype is not None}
    )
    return pa.Table.from_pylist(
        [_with_feed_column_names(feed, row) for row in rows], schema
    )


def raw(
    spark: SparkSession, feed: Feed, rows: Sequence[Row], **type_overrides: pa.DataType
) -> DataFrame:
    """Build a DataFrame in the feed's raw schema, including `delivery_no` if any trip has it."""
    if any("delivery_no" in row for row in rows):
        type_overrides["delivery_no"] = pa.int32()
    table = make_feed_table(feed, rows, **type_overrides)
    spark_types = {dtype: name for name, dtype in _ARROW_TYPES.items()} | {
        pa.string(): "string"
    }
    schema = ", ".join(
        f"{column.name} {spark_types[column.type]}" for column in table.schema
    )
    return spark.createDataFrame(table, schema)


def make_staged_df(
    spark: SparkSession, rows: Sequence[Row], feed: Feed = GREEN
) -> DataFrame:
    """Build a DataFrame of staged trips, including `file_month`."""
    return stage(raw(spark, feed, rows), feed)


def locations(spark: SparkSession) -> DataFrame:
    """Build the location dimension from `ZONES`."""
    return build_location_dimension(
        spark.createDataFrame(_make_table(ZONES, _ZONE_TYPES))
    )


def write_source(
    source_dir: Path,
    yellow: Iterable[Row] = (),
    green: Iterable[Row] = (),
    redeliveries: Iterable[Row] = (),
    archive: Iterable[Row] = (),
    records: Iterable[tuple[str, str | None]] = (),
    zones: Iterable[tuple] = ZONES,
    zone_lines: Iterable[str | None] = (),
) -> str:
    """Write all source tables to `source_dir` as Parquet and return its path."""
    numbered_records = [
        (record_id, *record) for record_id, record in enumerate(records)
    ]
    tables = {
        "yellow_tripdata": make_feed_table(YELLOW, yellow),
        "green_tripdata": make_feed_table(GREEN, green),
        "green_redeliveries": make_feed_table(
            GREEN, redeliveries, delivery_no=pa.int32()
        ),
        "yellow_archive": make_feed_table(YELLOW, archive, **LEGACY_SCHEMA),
        "landed_records": _make_table(numbered_records, _RECORD_TYPES),
        "taxi_zone_lookup": _make_table(zones, _ZONE_TYPES),
        "zone_csv_lines": _make_table(
            reversed(list(enumerate(zone_lines, start=7))), _LINE_TYPES
        ),
    }
    source_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, source_dir / f"{name}.parquet", row_group_size=20)
    return str(source_dir)


def _with_feed_column_names(feed: Feed, row: Row) -> dict:
    pickup_col, dropoff_col = (
        field.column for field in feed.fields if field.type == "timestamp_ntz"
    )
    return {**row, pickup_col: row["pickup"], dropoff_col: row["dropoff"]}


def _make_table(rows: Iterable[tuple], types: Mapping[str, pa.DataType]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
