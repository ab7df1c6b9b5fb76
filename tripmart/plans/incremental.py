"""Incremental monthly loads that avoid rereading earlier raw files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tripmart.models.dimensions import (
    DATE,
    LOCATION_TABLE,
    TIME,
    TRIP_DIMENSIONS,
    Dimension,
    distinct_dates_and_codes,
)
from tripmart.models.fact import FACT_TABLE
from tripmart.models.trips import VALID_TRIPS_TABLE, valid_rows
from tripmart.plans.star import append_facts, ensure_static_dimensions
from tripmart.plans.trip_store import TripStore
from tripmart.session import in_parallel
from tripmart.storage.scratch import materialize, create_scratch_folder
from tripmart.storage.warehouse import Table, Warehouse

# Copying a row costs more than reading it this many times.
MAX_READS_PER_ROW = 3

# Each load still opens the files it skips, so a long history is cheaper to partition up front.
MAX_MONTHS_IN_PLACE = 24


class MonthlyLoad(NamedTuple):
    """One month's staged rows and the feeds that have a file for that month."""

    file_month: str | None
    taxi_types: list[str]
    rows: DataFrame


@contextmanager
def monthly_loads(staged_rows: DataFrame) -> Iterator[list[MonthlyLoad]]:
    """Yield a list of loads, one per month in ascending order.

    Empty input produces a single empty load, so the tables are still created.

    Files that each contain few months are read in place. Any other source is copied to a scratch
    folder that lasts until the context exits. The copy is partitioned by month and feed, so each
    load reads only its own partitions.
    """
    if loads := _plan_in_place_loads(staged_rows):
        yield loads
        return
    spark = staged_rows.sparkSession
    with ExitStack() as scope:
        scratch = Warehouse(spark, create_scratch_folder(spark, scope))
        table = scratch.write("monthly_files", staged_rows, ["file_month", "taxi_type"])

        def build_load(month: str | None) -> MonthlyLoad:
            month_table = table.only(lambda partition: partition["file_month"] == month)
            taxi_types = [
                partition["taxi_type"] for partition in month_table.partitions()
            ]
            return MonthlyLoad(month, taxi_types, scratch.load(month_table))

        months = sorted({partition["file_month"] for partition in table.partitions()})
        yield list(map(build_load, months or [None]))


def append_to_star(
    warehouse: Warehouse, load: MonthlyLoad, locations: DataFrame
) -> None:
    """Append a month to a star schema with stable surrogate keys, without rewriting stored rows.

    New dimension members get the next available keys in ascending value order and record the load
    in `first_file_month`. Only previously unseen trips are inserted, so reloading a month is
    idempotent. The first load stores `locations`; later loads use the stored table.
    """
    stored_tables = warehouse.release().tables
    static_dims = ensure_static_dimensions(warehouse, stored_tables, locations)
    stored_locations = warehouse.load_all(static_dims)[LOCATION_TABLE]
    store = TripStore(warehouse, VALID_TRIPS_TABLE, valid_rows, stored_locations)
    inserted = store.write_unseen(load.rows, stored_tables.get(store.name))
    if FACT_TABLE in stored_tables and not inserted.folders:
        return
    new_trips = warehouse.load(inserted)

    def extend_dimension(dimension: Dimension) -> Table:
        existing = stored_tables.get(dimension.table)
        source = new_trips if dimension is TIME else dates_and_codes
        if existing:
            members = dimension.additions(warehouse.load(existing), source)
        else:
            members = dimension.build(source)
        members = members.withColumn(
            "first_file_month", F.lit(load.file_month).cast("string")
        )
        return warehouse.write(dimension.table, members).appended_to(existing)

    with ExitStack() as scope:
        dates_and_codes = materialize(distinct_dates_and_codes(new_trips), scope=scope)
        dimensions = static_dims + in_parallel(
            warehouse.spark, extend_dimension, TRIP_DIMENSIONS
        )
    fact = append_facts(warehouse, new_trips, dimensions, stored_tables.get(FACT_TABLE))
    warehouse.publish(
        [*dimensions, inserted.appended_to(stored_tables.get(inserted.name)), fact]
    )


def member_usage(warehouse: Warehouse) -> DataFrame:
    """Return the key, first load and pickup count of each incrementally loaded date and time."""
    star = warehouse.read_together([FACT_TABLE, DATE.table, TIME.table])

    def summarize_usage(name: str, dimension: Dimension) -> DataFrame:
        pickups = (
            star[FACT_TABLE]
            .groupBy(F.col(f"pickup_{name}_key").alias(dimension.key))
            .count()
        )
        members = star[dimension.table].join(pickups, dimension.key, "left")
        return members.select(
            F.lit(name).alias("dim_name"),
            F.col(name).cast("string").alias("member"),
            F.col(dimension.key).alias("member_key"),
            "first_file_month",
            F.coalesce("count", F.lit(0)).alias("pickups"),
        )

    return summarize_usage("date", DATE).union(summarize_usage("time", TIME))


def _plan_in_place_loads(staged_rows: DataFrame) -> list[MonthlyLoad]:
    """Plan monthly loads that rely on file skipping, or return [] if copying would be cheaper."""
    stats = _collect_feed_month_stats(staged_rows)
    months = sorted({stat.file_month for stat in stats if stat.skippable})
    if (
        not all(stat.skippable for stat in stats)
        or len(months) > MAX_MONTHS_IN_PLACE
        or sum(stat.reads for stat in stats)
        > MAX_READS_PER_ROW * sum(stat.rows for stat in stats)
    ):
        return []

    def build_load(month: str) -> MonthlyLoad:
        taxi_types = sorted(
            stat.taxi_type for stat in stats if stat.file_month == month
        )
        month_rows = staged_rows.filter(F.col("file_month") == month)
        # Use a literal so the month is parsed once instead of for every row.
        return MonthlyLoad(
            month, taxi_types, month_rows.withColumn("file_month", F.lit(month))
        )

    return list(map(build_load, months))


def _collect_feed_month_stats(staged_rows: DataFrame) -> list[Row]:
    """Collect `rows`, total `reads` across all loads and a `skippable` flag per feed and month.

    A row is read once for each month in its input split. Rows not backed by a file can't be skipped.
    """
    # These values identify input splits well enough and are much cheaper to group by than paths.
    split_key = {
        "task": F.spark_partition_id(),
        "start": F.input_file_block_start(),
        "length": F.input_file_block_length(),
    }
    feed_months = staged_rows.select("file_month", "taxi_type")
    counts = (
        feed_months.withColumns(split_key)
        .groupBy(*split_key, *feed_months.columns)
        .count()
    )
    reads = F.col("count") * F.count("*").over(Window.partitionBy(*split_key))
    grouped = counts.withColumn("reads", reads).groupBy(*feed_months.columns)
    return grouped.agg(
        F.sum("count").alias("rows"),
        F.sum("reads").alias("reads"),
        F.expr("bool_and(start >= 0 AND file_month IS NOT NULL) AS skippable"),
    ).collect()
