"""Modelling and reporting stages: write the star schema and the reports derived from it.

Surrogate keys are ranks over the existing values, so a single new date can shift them. Dimension
and fact tables are therefore always built from the same stored trips and published together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models import dimensions
from tripmart.models.fact import FACT_PARTITIONS, FACT_TABLE, build_fact
from tripmart.models.reports import pickup_counts, build_star_reports
from tripmart.models.shelves import PICKUP_PARTITION
from tripmart.models.trips import VALID_TRIPS_TABLE, valid_rows
from tripmart.operators.joins import is_small
from tripmart.plans.steps import Run
from tripmart.plans.trip_store import TripStore
from tripmart.session import in_parallel
from tripmart.sources.feeds import Feed
from tripmart.storage.scratch import materialize
from tripmart.storage.warehouse import Table, Warehouse, get_folder_version

STAR_TABLES = (*dimensions.DIMENSION_TABLES, FACT_TABLE)


def build_star(
    run: Run,
    staged_rows: DataFrame,
    locations: DataFrame,
    unchanged: Sequence[Feed] = (),
) -> list[Table]:
    """Write the valid trips, dimensions and fact table as steps of a run, without publishing.

    Trips are persisted first, so the raw files are read and deduplicated only once, and a
    resumed run uses the same trips and locations it started with.
    """
    warehouse = run.warehouse
    static_dims = run.step(
        "fixed_dimensions", lambda: write_static_dimensions(warehouse, locations)
    )
    zones = warehouse.load_all(static_dims)[dimensions.LOCATION_TABLE]
    [trips_table] = run.step(
        "valid_trips",
        lambda: [write_valid_trips(warehouse, staged_rows, zones, unchanged)],
    )
    trips = warehouse.load(trips_table)
    trip_dims = run.step(
        "trip_dimensions", lambda: write_trip_dimensions(warehouse, trips)
    )
    fact = run.step(
        "fact", lambda: [write_fact(warehouse, trips, static_dims + trip_dims)]
    )
    return [trips_table, *static_dims, *trip_dims, *fact]


def write_valid_trips(
    warehouse: Warehouse,
    staged_rows: DataFrame,
    zones: DataFrame,
    unchanged: Sequence[Feed] = (),
) -> Table:
    """Deduplicate and write the valid trips.

    The `unchanged` feeds must have exactly the rows the published star schema was built from.
    Duplicates never span feeds, so their published trips are reused without a scan. Those trips are
    partitioned by the known-zones flag, so they are rebuilt if a lookup ID was added or removed.
    """
    store = TripStore(
        warehouse, VALID_TRIPS_TABLE, valid_rows, zones, strays_by_year=False
    )
    published = _find_reusable_trips(warehouse, zones) if unchanged else None
    if published is None:
        return store.write_unseen(staged_rows, None)
    taxi_types = [feed.taxi_type for feed in unchanged]
    reused_trips = published.only(
        lambda partition: partition["taxi_type"] in taxi_types
    )
    changed_rows = staged_rows.filter(~F.col("taxi_type").isin(taxi_types))
    return store.write_unseen(changed_rows, None).appended_to(reused_trips)


def write_static_dimensions(warehouse: Warehouse, locations: DataFrame) -> list[Table]:
    """Write the two dimensions that don't depend on the trips."""
    taxi_types = dimensions.build_taxi_type_dimension(warehouse.spark)
    return warehouse.write_all(
        {dimensions.LOCATION_TABLE: locations, dimensions.TAXI_TYPE_TABLE: taxi_types}
    )


def ensure_static_dimensions(
    warehouse: Warehouse, tables: Mapping[str, Table], locations: DataFrame
) -> list[Table]:
    """Write the static dimensions on the initial load and reuse them on incremental loads."""
    if FACT_TABLE not in tables:
        return write_static_dimensions(warehouse, locations)
    return [tables[dimensions.LOCATION_TABLE], tables[dimensions.TAXI_TYPE_TABLE]]


def write_trip_dimensions(warehouse: Warehouse, stored_trips: DataFrame) -> list[Table]:
    """Write the six trip-derived dimensions from a single scan of the stored trips."""
    with stored_members(
        dimensions.extract_dimension_members(stored_trips).distinct()
    ) as members:
        return write_dimensions(warehouse, members, dimensions.TRIP_DIMENSIONS)


@contextmanager
def stored_members(members: DataFrame) -> Iterator[DataFrame]:
    """Materialize the distinct members once for reuse across dimension writes."""
    with ExitStack() as scope:
        yield materialize(members.sortWithinPartitions("dimension"), scope=scope)


def write_dimensions(
    warehouse: Warehouse,
    members: DataFrame,
    target_dims: Iterable[dimensions.Dimension],
) -> list[Table]:
    """Write the given dimensions from the distinct rows of `extract_dimension_members`."""

    def write_dimension(dimension: dimensions.Dimension) -> Table:
        return warehouse.write(dimension.table, dimension.build_from(members))

    # Use one thread per dimension so that query planning runs concurrently.
    return in_parallel(warehouse.spark, write_dimension, target_dims)


def write_fact(
    warehouse: Warehouse,
    stored_trips: DataFrame,
    dim_tables: list[Table],
    first_trip_key: int = 1,
) -> Table:
    """Write fact rows for the stored trips, with foreign keys from the given dimension tables.

    Each file holds one feed and one pickup partition, so Parquet statistics also allow data
    skipping on date key filters.
    """
    fact = build_fact(stored_trips, warehouse.load_all(dim_tables), first_trip_key)
    return warehouse.write(FACT_TABLE, fact, FACT_PARTITIONS).without(PICKUP_PARTITION)


def append_facts(
    warehouse: Warehouse,
    new_trips: DataFrame,
    dim_tables: list[Table],
    fact: Table | None,
) -> Table:
    """Append stored trips to the fact table, continuing its key sequence. No file is rewritten."""
    max_key = 0
    if fact and fact.folders:
        # The highest key is in the latest version.
        latest_folders = [
            folder
            for folder in fact.folders
            if get_folder_version(folder) == get_folder_version(fact.folders[-1])
        ]
        [max_key] = (
            warehouse.load(replace(fact, folders=latest_folders))
            .select(F.max("trip_key"))
            .first()
        )
    return write_fact(warehouse, new_trips, dim_tables, max_key + 1).appended_to(fact)


def write_reports(warehouse: Warehouse, star: Mapping[str, DataFrame]) -> list[Table]:
    """Write the four reports of a stored star schema. Hour and zone reports share one fact scan.

    If the time dimension is too large to broadcast, each report aggregates by its own key instead.
    """
    if not is_small(star[dimensions.TIME.table]):
        return warehouse.write_all(build_star_reports(star))
    with ExitStack() as scope:
        pickups = materialize(pickup_counts(star), scope=scope)
        return warehouse.write_all(build_star_reports(star, pickups))


def refresh_reports(warehouse: Warehouse) -> None:
    """Run only the reporting stage: rebuild all reports from the published star schema."""
    warehouse.publish(write_reports(warehouse, warehouse.read_together(STAR_TABLES)))


def _find_reusable_trips(warehouse: Warehouse, zones: DataFrame) -> Table | None:
    """Return the published valid trips if the published location keys match those in `zones`."""
    tables = warehouse.release().tables
    if VALID_TRIPS_TABLE not in tables:
        return None
    old_keys = warehouse.load(tables[dimensions.LOCATION_TABLE]).selectExpr(
        "location_key", "-1 AS side"
    )
    all_keys = old_keys.union(zones.selectExpr("location_key", "1"))
    key_diffs = all_keys.groupBy("location_key").agg(F.sum("side").alias("balance"))
    return (
        tables[VALID_TRIPS_TABLE]
        if key_diffs.filter("balance != 0").isEmpty()
        else None
    )
