"""Export the trip fact as a denormalized table for BI tools that don't support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.analytics.places import add_location_names
from tripmart.functions.clock import day_period, month_start, format_month
from tripmart.models import codes
from tripmart.storage.files import FileStore

EXPORT_PARTITION_COLUMNS = ("taxi_type", "pickup_month")


def denormalize_trips(fact_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per trip with codes replaced by labels. Trips with unmapped codes are kept."""
    return add_location_names(fact_trips, locations).select(
        "taxi_type",
        codes.label("vendor_id", codes.VENDORS).alias("vendor"),
        F.to_date("pu_timestamp").alias("pickup_date"),
        day_period(F.hour("pu_timestamp")).alias("pickup_time_of_day"),
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        codes.label("ratecode_id", codes.RATE_CODES).alias("ratecode"),
        codes.label("payment_type", codes.PAYMENT_TYPES).alias("payment_desc"),
        codes.label("trip_type", codes.TRIP_TYPES).alias("trip_type"),
        "trip_duration_seconds",
        "trip_distance_in_miles",
        "passenger_count",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def write_export(fact_trips: DataFrame, locations: DataFrame, root: str) -> DataFrame:
    """Overwrite `<root>/trips_wide`, partitioned by taxi type and pickup month, and return it.

    External tools need a fixed path, so the export is written to a staging directory and moved
    into place when complete. The previous export is archived under `<root>/superseded`.
    """
    # Rebalance to split large months and coalesce sparse ones, for which every task would
    # otherwise write its own small file. The long label columns are added after the shuffle.
    trips_with_month = fact_trips.withColumn(
        "pickup_month", month_start("pu_timestamp")
    )
    wide_df = denormalize_trips(
        trips_with_month.hint("rebalance", *EXPORT_PARTITION_COLUMNS), locations
    )
    export_df = wide_df.withColumn("pickup_month", format_month("pickup_date"))

    spark = export_df.sparkSession
    target_path = f"{root}/trips_wide"
    file_store = FileStore(spark, root)
    with file_store.temporary_folder(f"{root}/incoming/") as staging_dir:
        export_df.write.partitionBy(*EXPORT_PARTITION_COLUMNS).parquet(
            f"{staging_dir}/rows"
        )
        file_store.set_aside(target_path, f"{root}/superseded")
        file_store.move(f"{staging_dir}/rows", target_path)
    return (
        spark.read.schema(export_df.schema)
        .parquet(target_path)
        .select(*wide_df.columns)
    )
