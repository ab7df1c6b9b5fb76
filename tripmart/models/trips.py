"""Deduplicate and validate staged rows to produce trips.

- A *distinct trip* represents all identical staged rows of a feed, regardless of source file.
- A *valid trip* is a distinct trip that passes all validation rules.
- A *fact trip* is a valid trip whose pickup and dropoff locations are both in the zone lookup.

Deduplication is the only full shuffle of the trips. Rule and zone filters depend only on a trip's
own columns, so they are applied first, at the scan. Map-side aggregation prevents skew: even a trip
whose duplicates make up a third of the input reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import seconds_between
from tripmart.models import rules
from tripmart.models.staging import STAGED_COLUMNS
from tripmart.operators.joins import broadcast_if_small

_DURATION_INDEX = STAGED_COLUMNS.index("do_timestamp") + 1
TRIP_COLUMNS = (
    "taxi_type",
    *STAGED_COLUMNS[:_DURATION_INDEX],
    "trip_duration_seconds",
    *STAGED_COLUMNS[_DURATION_INDEX:],
)

ROUTE = ("pu_location_id", "do_location_id")

# Pickup time comes first because an aggregation that spills sorts by a prefix of its first key.
# The low-cardinality columns end up adjacent, which improves shuffle compression.
_HIGH_CARDINALITY_COLUMNS = (
    "pu_timestamp",
    "do_timestamp",
    "trip_distance_in_miles",
    *ROUTE,
    "fare_amount",
    "tip_amount",
    "total_amount",
)

# The deduplication key. Duration is derived from these columns, so it is left out of shuffles.
TRIP_DEDUP_COLUMNS = tuple(
    dict.fromkeys([*_HIGH_CARDINALITY_COLUMNS, "taxi_type", *STAGED_COLUMNS])
)

VALID_TRIPS_TABLE = "valid_trips"
KNOWN_ZONES = "known_zones"


def with_duration(rows: DataFrame) -> DataFrame:
    """Add the duration to staged rows and select `TRIP_COLUMNS`, followed by any extra columns."""
    duration = seconds_between(F.col("pu_timestamp"), F.col("do_timestamp"))
    extra_cols = [column for column in rows.columns if column not in TRIP_COLUMNS]
    return rows.withColumn("trip_duration_seconds", duration).selectExpr(
        *TRIP_COLUMNS, *extra_cols
    )


def distinct_trips(rows: DataFrame) -> DataFrame:
    """Deduplicate trips, treating nulls as equal."""
    # Use `groupBy` because `distinct` would reorder the grouping keys.
    return with_duration(rows.groupBy(*TRIP_DEDUP_COLUMNS).count().drop("count"))


def valid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that pass all validation rules, including duplicates."""
    return with_duration(rows).filter(rules.is_valid_trip())


def invalid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that fail any validation rule, including duplicates."""
    return with_duration(rows).filter(rules.is_invalid_trip())


def filter_known_zones(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep the rows, batch or streaming, whose pickup and dropoff are both in `locations`."""
    lookup = broadcast_if_small(locations)
    for column in ROUTE:
        rows = rows.join(lookup, F.col(column) == F.col("location_key"), "left_semi")
    return rows


def fact_rows(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the valid rows with known pickup and dropoff zones, including duplicates."""
    return filter_known_zones(valid_rows(rows), locations)


def is_known_location(id_column: str, locations: DataFrame) -> Column:
    """Return whether the id in `id_column` exists in `locations`; false for null."""
    location_keys = broadcast_if_small(locations).select("location_key")
    return F.col(id_column).isin(location_keys).eqNullSafe(True)


def flag_known_zones(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Add a `known_zones` flag that is true for the rows `filter_known_zones` would keep."""
    pickup_known, dropoff_known = (
        is_known_location(column, locations) for column in ROUTE
    )
    return rows.withColumn(KNOWN_ZONES, pickup_known & dropoff_known)
