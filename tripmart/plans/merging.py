"""Merge monthly files into a stored table of valid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import format_month
from tripmart.models.trips import valid_rows
from tripmart.plans.incremental import monthly_loads
from tripmart.plans.trip_store import TripStore
from tripmart.session import create_local_dataframe
from tripmart.storage.warehouse import Warehouse

MERGED_TRIPS_TABLE = "merged_trips"


def merge_files(warehouse: Warehouse, staged_rows: DataFrame) -> DataFrame:
    """Insert new valid trips into `merged_trips` month by month and return per-file metrics.

    Each month is published before the next is read. Trips are matched by content, so merging the
    same file again is idempotent.
    """
    store = TripStore(warehouse, MERGED_TRIPS_TABLE, valid_rows)
    files, source_trips = [], None
    with monthly_loads(staged_rows) as loads:
        for load in loads:
            existing = warehouse.release().tables.get(store.name)
            flagged_trips = store.write_compared(load.rows, existing)
            inserts = flagged_trips.only(
                lambda partition: partition["already_present"] == "false"
            )
            warehouse.publish(
                [inserts.without("already_present").appended_to(existing)]
            )
            files += [(taxi_type, load.file_month) for taxi_type in load.taxi_types]
            source_trips = flagged_trips.appended_to(source_trips)
    merged_files = create_local_dataframe(
        warehouse.spark, files, "taxi_type string, file_month string"
    )
    return _summarize_merge(
        merged_files, warehouse.load(source_trips), warehouse.read(store.name)
    )


def _summarize_merge(
    files: DataFrame, source_trips: DataFrame, merged: DataFrame
) -> DataFrame:
    """Return each file's merge counts and its feed's row count after that merge.

    Historical row counts are derived by subtracting later inserts from the current count.
    """
    is_present = F.col("already_present")
    counts = source_trips.groupBy(
        "taxi_type", F.col("first_file_month").alias("file_month")
    ).agg(
        F.count("*").alias("valid_trips"),
        F.count_if(~is_present).alias("inserted"),
        F.count_if(is_present).alias("already_present"),
    )
    summary = (
        files.join(
            counts.withColumn("file_month", format_month("file_month")),
            files.columns,
            "left",
        )
        .join(merged.groupBy("taxi_type").count(), "taxi_type", "left")
        .fillna(0)
    )
    window = Window.partitionBy("taxi_type").orderBy("file_month")
    later_inserts = F.sum("inserted").over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    return summary.withColumn(
        "stored_after", F.col("count") - F.zeroifnull(later_inserts)
    ).drop("count")
