"""New zone lookup versions: preview their impact on the fact table and apply them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models import trips
from tripmart.models.dimensions import (
    DIMENSION_TABLES,
    LOCATION_TABLE,
    build_location_dimension,
)
from tripmart.models.fact import FACT_TABLE, TRIP_PARTITIONS
from tripmart.models.shelves import PICKUP_PARTITION
from tripmart.operators.upserts import upsert_rows
from tripmart.plans.star import append_facts, write_reports
from tripmart.sources.zones import build_zone_lookup
from tripmart.storage.scratch import materialize
from tripmart.storage.warehouse import Table, Warehouse


def apply_edition(warehouse: Warehouse, lookup_lines: DataFrame) -> DataFrame:
    """Upsert a zone lookup version into the location dimension and return the change log.

    If the warehouse has a star schema, its fact table and reports are updated in the same release.
    """
    change_log = warehouse.write(
        "location_changes",
        _upsert_locations(warehouse.read(LOCATION_TABLE), lookup_lines),
    )
    changes = warehouse.load(change_log)
    locations = warehouse.write(LOCATION_TABLE, changes.drop("change_type"))
    tables = warehouse.release().tables | {LOCATION_TABLE: locations}
    dependents = (
        _propagate_location_changes(warehouse, tables) if FACT_TABLE in tables else []
    )
    warehouse.publish([change_log, locations, *dependents])
    return changes


def edition_impact(
    valid_rows: DataFrame, locations: DataFrame, lookup_lines: DataFrame
) -> DataFrame:
    """Count the affected fact trips for each location that a lookup version inserts or updates.

    The `admitted_*` columns cover trips that the old lookup excludes from the fact table. Only
    trips involving changed locations are shuffled.
    """
    upserted = materialize(_upsert_locations(locations, lookup_lines))
    changed = upserted.filter(F.col("change_type").isin("inserted", "updated"))
    pickup_changed, dropoff_changed = (
        trips.is_known_location(column, changed) for column in trips.ROUTE
    )
    affected_rows = trips.filter_known_zones(valid_rows, upserted).filter(
        pickup_changed | dropoff_changed
    )
    is_newly_matched = ~F.col(trips.KNOWN_ZONES)
    totals = {
        "trips": F.count("*"),
        "admitted_trips": F.count_if(is_newly_matched),
        "admitted_revenue": F.sum(F.when(is_newly_matched, F.col("total_amount"))),
    }
    by_location = (
        trips.flag_known_zones(trips.distinct_trips(affected_rows), locations)
        .withColumn("location_key", F.explode(F.array_distinct(F.array(*trips.ROUTE))))
        .groupBy("location_key")
        .agg(*(total.alias(name) for name, total in totals.items()))
    )
    old_names = locations.selectExpr("location_key", "zone AS old_zone")
    enriched_changes = changed.join(old_names, "location_key", "left")
    return enriched_changes.join(by_location, "location_key", "left").select(
        "location_key",
        "change_type",
        "old_zone",
        F.col("zone").alias("new_zone"),
        *(F.zeroifnull(name).alias(name) for name in totals),
    )


def _propagate_location_changes(
    warehouse: Warehouse, tables: Mapping[str, Table]
) -> list[Table]:
    """Update the valid trips, fact table and reports after locations are added.

    Only previously unmatched trips are reprocessed, and those that now match are appended to the
    fact table. The other dimensions already cover all valid trips, so they are unchanged.
    """
    valid_trips = tables[trips.VALID_TRIPS_TABLE]
    matched = valid_trips.only(lambda partition: partition[trips.KNOWN_ZONES] == "true")
    unmatched = valid_trips.only(
        lambda partition: partition[trips.KNOWN_ZONES] == "false"
    )
    locations = warehouse.load(tables[LOCATION_TABLE])
    flagged = trips.flag_known_zones(warehouse.load(unmatched), locations)
    reprocessed = warehouse.write(
        valid_trips.name, flagged, ["taxi_type", PICKUP_PARTITION, *TRIP_PARTITIONS]
    )

    dimensions = [tables[name] for name in DIMENSION_TABLES]
    fact = append_facts(
        warehouse, warehouse.load(reprocessed), dimensions, tables[FACT_TABLE]
    )
    reports = write_reports(warehouse, warehouse.load_all([*dimensions, fact]))
    return [reprocessed.appended_to(matched), fact, *reports]


def _upsert_locations(locations: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    return upsert_rows(
        locations,
        build_location_dimension(build_zone_lookup(lookup_lines)),
        "location_key",
    )
