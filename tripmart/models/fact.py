"""The trip fact table: measures and dimension keys, one row per fact trip."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import MICROS_PER_SECOND, format_month
from tripmart.models.dimensions import (
    DATE,
    LOCATION_TABLE,
    PAYMENT,
    RATECODE,
    TAXI_TYPE_TABLE,
    TIME,
    TRIP_TYPE,
    VENDOR,
    Dimension,
)
from tripmart.models.shelves import (
    PICKUP_PARTITION,
    OUT_OF_PERIOD,
    collapse_out_of_period_partitions,
)
from tripmart.models.trips import KNOWN_ZONES, flag_known_zones
from tripmart.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small, is_small
from tripmart.operators.numbering import number_stored_rows
from tripmart.storage.scratch import materialize
from tripmart.storage.warehouse import Warehouse

FACT_TABLE = "fct_trips"

# Maps each foreign key to the dimension table and column it references.
FOREIGN_KEYS = {
    "taxi_type_key": (TAXI_TYPE_TABLE, "taxi_type_key"),
    "vendor_key": (VENDOR.table, VENDOR.key),
    "pickup_time_key": (TIME.table, TIME.key),
    "dropoff_time_key": (TIME.table, TIME.key),
    "pickup_date_key": (DATE.table, DATE.key),
    "dropoff_date_key": (DATE.table, DATE.key),
    "pickup_location_key": (LOCATION_TABLE, "location_key"),
    "dropoff_location_key": (LOCATION_TABLE, "location_key"),
    "ratecode_key": (RATECODE.table, RATECODE.key),
    "trip_type_key": (TRIP_TYPE.table, TRIP_TYPE.key),
    "payment_key": (PAYMENT.table, PAYMENT.key),
}

MEASURES = (
    "trip_duration_seconds",
    "trip_distance_in_miles",
    "passenger_count",
    "fare_amount",
    "misc_charges",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

FACT_COLUMNS = ("trip_key", *FOREIGN_KEYS, *MEASURES)
FACT_PARTITIONS = ("taxi_type_key", PICKUP_PARTITION)

HAS_FRACTION = "has_fraction"
TRIP_PARTITIONS = (KNOWN_ZONES, HAS_FRACTION)

ROUTE_KEYS = {
    "pu_location_id": "pickup_location_key",
    "do_location_id": "dropoff_location_key",
}

# Each entry is a pair of longs, about 25 MB in total as a broadcast hash table.
MAX_HOT_TIMES = 500_000


def add_partition_flags(valid_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the `TRIP_PARTITIONS` flags: both zones are known; either time has fractional seconds."""
    pickup, dropoff = (
        TIME.member(F.col(name)) % MICROS_PER_SECOND for name in TIME.roles.values()
    )
    return flag_known_zones(valid_trips, locations).withColumn(
        HAS_FRACTION, pickup + dropoff > 0
    )


def build_fact(
    stored_trips: DataFrame,
    dimensions: Mapping[str, DataFrame],
    first_trip_key: int = 1,
    max_time_bytes: int = MAX_BROADCAST_BYTES,
    max_busy_times: int = MAX_HOT_TIMES,
) -> DataFrame:
    """Build fact rows and their `PICKUP_PARTITION` from valid trips stored by `TRIP_PARTITIONS`.

    `dimensions` maps names to tables, which must cover the trips. To avoid a shuffle, small
    dimensions are broadcast and trip keys are derived from row positions in the files. A null
    trip type matches no member, not even the dimension's null member, and gets a null key.
    """
    df = number_stored_rows(
        stored_trips.filter(KNOWN_ZONES), "trip_key", first_trip_key
    )
    df = _look_up_time_keys(df, dimensions[TIME.table], max_time_bytes, max_busy_times)
    df = df.join(broadcast_if_small(dimensions[TAXI_TYPE_TABLE]), "taxi_type", "left")
    for dimension in (VENDOR, RATECODE, PAYMENT, TRIP_TYPE, DATE):
        df = look_up_keys(
            df, dimension, broadcast_if_small(dimensions[dimension.table])
        )
    partition = collapse_out_of_period_partitions(F.col(PICKUP_PARTITION)).alias(
        PICKUP_PARTITION
    )
    return df.withColumnsRenamed(ROUTE_KEYS).select(*FACT_COLUMNS, partition)


def read_facts_for_month(warehouse: Warehouse, month: str) -> DataFrame:
    """Read published facts for a pickup month ('YYYY-MM'), pruning other months' partitions."""
    tables = warehouse.release().tables
    pruned = tables[FACT_TABLE].only(
        lambda partition: partition[PICKUP_PARTITION] in (month, OUT_OF_PERIOD)
    )
    dates = F.broadcast(
        warehouse.load(tables[DATE.table]).filter(format_month("date") == month)
    )
    return warehouse.load(pruned).join(
        dates, F.col("pickup_date_key") == F.col(DATE.key), "semi"
    )


def look_up_keys(df: DataFrame, dimension: Dimension, dim_df: DataFrame) -> DataFrame:
    """Left join the dimension once per role to add its surrogate keys."""
    for role, column in dimension.roles.items():
        lookup = dim_df.select(dimension.stored_member(), dimension.key).toDF(
            f"{role}_of", role
        )
        df = df.join(
            lookup, dimension.member(F.col(column)) == F.col(f"{role}_of"), "left"
        )
    return df


def _look_up_time_keys(
    df: DataFrame, times: DataFrame, max_time_bytes: int, max_busy_times: int
) -> DataFrame:
    """Add both time keys, reading each trip once. Only trips with fractional seconds may shuffle.

    Only fractional seconds make the dimension large, and few meters record them. The 86,400 whole
    seconds can always be broadcast.
    """
    if is_small(times, max_time_bytes):
        return look_up_keys(df, TIME, F.broadcast(times))
    whole_seconds = F.broadcast(times.filter(F.col("time").endswith(".000000")))
    whole_df = look_up_keys(df.filter(~F.col(HAS_FRACTION)), TIME, whole_seconds)

    fractional_df = df.filter(HAS_FRACTION)
    fractional_df = look_up_keys(
        fractional_df,
        TIME,
        F.broadcast(_find_hot_times(fractional_df, times, max_busy_times)),
    )
    lookup = times.select(TIME.stored_member(), TIME.key).toDF("rare_time", "rare_key")
    for role, column in TIME.roles.items():
        # Already resolved times may be hot keys. Salt them with non-matching values to avoid skew.
        join_key = F.when(F.isnull(role), TIME.member(F.col(column))).otherwise(
            -F.col("trip_key")
        )
        joined = fractional_df.join(lookup, join_key == F.col("rare_time"), "left")
        fractional_df = joined.withColumn(role, F.coalesce(role, "rare_key")).drop(
            *lookup.columns
        )
    return whole_df.unionByName(fractional_df)


def _find_hot_times(
    trips: DataFrame, times: DataFrame, max_busy_times: int
) -> DataFrame:
    """Return times with over 1/`max_busy_times` of all occurrences (at most `max_busy_times`)."""
    total_occurrences = len(TIME.roles) * trips.count()
    counts = TIME.occurrences(trips).groupBy("member").count()
    hot_keys = F.broadcast(
        counts.filter(F.col("count") > total_occurrences / max_busy_times)
    )
    return materialize(
        times.join(hot_keys, TIME.stored_member() == F.col("member"), "left_semi")
    )
