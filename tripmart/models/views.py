"""Lazy views of each data cleaning stage over a source directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models import trips
from tripmart.models.dimensions import LOCATION_TABLE, build_location_dimension
from tripmart.models.staging import stage_all
from tripmart.sources.feeds import FEEDS, Feed
from tripmart.sources.published import PublishedSource, open_source
from tripmart.storage.warehouse import Warehouse


class TripViews:
    """Entry point for most jobs. `*_rows` views keep duplicates and `file_month`; `*_trips` don't.

    Jobs that are unaffected by duplicates, or group by trip anyway, use `*_rows` to save a shuffle.

    If `warehouse` is the path to a published star schema, `locations`, `valid_trips` and
    `fact_trips` read its stored tables. Queries then scan only the columns they need and skip
    deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        feeds: Sequence[Feed] = FEEDS,
        warehouse: str | None = None,
    ):
        self.feeds = feeds
        self._spark, self._source_dir = spark, source_dir
        table_names = [LOCATION_TABLE, trips.VALID_TRIPS_TABLE]
        self._stored = (
            Warehouse(spark, warehouse).read_together(table_names)
            if warehouse
            else None
        )

    @cached_property
    def source(self) -> PublishedSource:
        return open_source(self._spark, self._source_dir)

    @cached_property
    def locations(self) -> DataFrame:
        if self._stored:
            return self._stored[LOCATION_TABLE]
        return build_location_dimension(self.source.zone_lookup())

    @cached_property
    def staged_rows(self) -> DataFrame:
        return stage_all({feed: self.source.declared(feed) for feed in self.feeds})

    @cached_property
    def valid_rows(self) -> DataFrame:
        return trips.valid_rows(self.staged_rows)

    @cached_property
    def fact_rows(self) -> DataFrame:
        return trips.fact_rows(self.staged_rows, self.locations)

    @cached_property
    def distinct_trips(self) -> DataFrame:
        return trips.distinct_trips(self.staged_rows)

    @cached_property
    def valid_trips(self) -> DataFrame:
        if self._stored:
            return self._stored_trips().select(*trips.TRIP_COLUMNS)
        return trips.distinct_trips(self.valid_rows)

    @cached_property
    def invalid_trips(self) -> DataFrame:
        return trips.distinct_trips(trips.invalid_rows(self.staged_rows))

    @cached_property
    def fact_trips(self) -> DataFrame:
        if self._stored:
            return (
                self._stored_trips()
                .filter(trips.KNOWN_ZONES)
                .select(*trips.TRIP_COLUMNS)
            )
        return trips.distinct_trips(self.fact_rows)

    def _stored_trips(self) -> DataFrame:
        feed_filter = F.col("taxi_type").isin([feed.taxi_type for feed in self.feeds])
        return self._stored[trips.VALID_TRIPS_TABLE].filter(feed_filter)


def get_standalone_warehouse(spark: SparkSession, out_dir: str | None) -> Warehouse:
    """Return a separate warehouse for standalone models, as their keys may not match the star's."""
    return Warehouse.below(spark, out_dir, "models")


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register the DataFrame as a temp view called `name` and return it."""
    df.createOrReplaceTempView(name)
    return df
