"""Incremental refresh of the star schema as files arrive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models.dimensions import (
    LOCATION_TABLE,
    TRIP_DIMENSIONS,
    extract_dimension_members,
)
from tripmart.models.fact import FACT_TABLE
from tripmart.models.trips import valid_rows
from tripmart.plans import star
from tripmart.plans.trip_store import TripStore
from tripmart.storage.warehouse import Table
from tripmart.streaming.job import WHOLE_BACKLOG, StreamJob, Tables


@dataclass(frozen=True)
class StarRefresh(StreamJob):
    """Refreshes the star schema so that it matches a full rebuild after every batch.

    Existing dimension members are merged with the batch's, and only dimensions with new members
    are rewritten. If all new members sort after the existing ones, no surrogate key changes and
    the batch's facts are appended. Otherwise all stored trips are rekeyed in a single scan. When
    keys need not be ranks, `append_to_star` avoids rekeying altogether.

    Any batch may require a full history scan, so processing a backlog in fixed-size batches would
    take quadratic time. Each batch therefore takes all pending files; its tasks still stay small.
    """

    locations: DataFrame

    name = "star"
    suitable_batch_bytes = WHOLE_BACKLOG

    def update(self, batch_df: DataFrame, published: Tables) -> list[Table]:
        warehouse = self.warehouse
        previous = published.get(star.VALID_TRIPS_TABLE)
        static_dims = star.ensure_static_dimensions(
            warehouse, published, self.locations
        )
        locations = warehouse.load_all(static_dims)[LOCATION_TABLE]
        store = TripStore(warehouse, star.VALID_TRIPS_TABLE, valid_rows, locations)
        added = store.write_unseen(batch_df, previous)
        if previous and not added.folders:
            return []

        new_trips = warehouse.load(added)
        valid_trips = added.appended_to(previous)
        if previous:
            trip_dims, keys_changed = self._grown_dimensions(new_trips, published)
        else:
            trip_dims = star.write_trip_dimensions(warehouse, new_trips)
            keys_changed = True
        if keys_changed:
            fact = star.write_fact(
                warehouse, warehouse.load(valid_trips), static_dims + trip_dims
            )
        else:
            fact = star.append_facts(
                warehouse, new_trips, static_dims + trip_dims, published[FACT_TABLE]
            )
        return [valid_trips, *static_dims, *trip_dims, fact]

    def _grown_dimensions(
        self, new_trips: DataFrame, published: Tables
    ) -> tuple[list[Table], bool]:
        """Merge in new members; return the dimensions and whether any existing key changed."""
        tables = self.warehouse.load_all(
            published[dim.table] for dim in TRIP_DIMENSIONS
        )
        existing_dfs = (
            dim.listed_members(tables[dim.table]) for dim in TRIP_DIMENSIONS
        )
        candidates_df = extract_dimension_members(new_trips).withColumn(
            "is_new", F.lit(True)
        )
        candidates_df = candidates_df.union(
            reduce(DataFrame.union, existing_dfs).select("*", F.lit(False))
        )
        flagged_df = candidates_df.groupBy("dimension", "number").agg(
            F.min("is_new").alias("is_new")
        )
        with star.stored_members(flagged_df) as members_df:
            # The null member always sorts last and no fact references it, so its key may change.
            changes_df = members_df.groupBy("dimension").agg(
                F.max("is_new").alias("grows"),
                F.expr(
                    "min(if(is_new, number, NULL)) < max(if(is_new, NULL, number)) AS moves"
                ),
            )
            rekeyed_by_dim = dict(
                changes_df.filter("grows").select("dimension", "moves").collect()
            )
            changed_dims = [TRIP_DIMENSIONS[index] for index in rekeyed_by_dim]
            written = star.write_dimensions(self.warehouse, members_df, changed_dims)
        unchanged = [
            published[dim.table] for dim in TRIP_DIMENSIONS if dim not in changed_dims
        ]
        return written + unchanged, any(rekeyed_by_dim.values())
