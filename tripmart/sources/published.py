"""Readers for the publisher's source data, before it is landed.

Two folder layouts are supported. `PublishedSource` reads consolidated tables, such as
`yellow_tripdata.parquet`, where `file_month` identifies each row's original monthly file.
`MonthlyFileSource` reads the monthly files directly, such as `yellow_tripdata_2024-01.parquet`,
and the lookup from `taxi_zone_lookup.csv`.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import limit_task_size
from tripmart.sources.feeds import FEEDS, Feed, FeedRows
from tripmart.sources.zones import read_zone_file, build_zone_lookup
from tripmart.storage.files import FileStore

_MONTHLY_FILE = "_[0-9][0-9][0-9][0-9]-[0-9][0-9].parquet"


def open_source(spark: SparkSession, folder: str) -> PublishedSource:
    """Return the reader for the folder's layout, and tune task size for its trip data volume."""
    files = FileStore(spark, folder)
    trip_files = (
        path for feed in FEEDS for path in files.glob(f"{folder}/{feed.taxi_type}_*")
    )
    limit_task_size(spark, sum(map(files.size, trip_files)))
    monthly_files = files.glob(f"{folder}/*_tripdata{_MONTHLY_FILE}")
    return (
        MonthlyFileSource(spark, folder)
        if monthly_files
        else PublishedSource(spark, folder)
    )


@dataclass(frozen=True)
class PublishedSource:
    """A source with one Parquet file, or folder of files, per table."""

    spark: SparkSession
    folder: str

    def originals(self, feeds: Iterable[Feed] = FEEDS) -> list[FeedRows]:
        """Read the feeds as originally published, including undeclared columns."""
        return [(feed, self._read(feed.name)) for feed in feeds]

    def declared(self, feed: Feed) -> DataFrame:
        """Read a feed's declared columns and `file_month`."""
        return self._read(feed.name, f"{feed.file_schema}, file_month string")

    def redeliveries(self, feed: Feed) -> DataFrame:
        """Read monthly files that were republished in full; a higher `delivery_no` is newer."""
        return self._read(f"{feed.taxi_type}_redeliveries")

    def archive(self, feed: Feed) -> DataFrame:
        """Read historical months with their legacy column types."""
        return self._read(f"{feed.taxi_type}_archive")

    def records(self) -> DataFrame:
        """Read the untyped records that were landed as JSON strings."""
        return self._read(
            "landed_records", "record_id bigint, object_key string, payload string"
        )

    def zone_lookup(self) -> DataFrame:
        """Read the zone lookup, one row per id; string values may still be quoted."""
        schema = "locationid bigint, borough string, zone string, service_zone string"
        return self._read("taxi_zone_lookup", schema)

    def zone_lines(self) -> DataFrame:
        """Read a version of the zone lookup as numbered CSV lines."""
        return self._read("zone_csv_lines", "line_no bigint, line_text string")

    def _read(self, table: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{table}.parquet")


class MonthlyFileSource(PublishedSource):
    """A source with one file per feed and month; column types may differ between files."""

    def originals(self, feeds: Iterable[Feed] = FEEDS) -> list[FeedRows]:
        return [(feed, df) for feed in feeds for df in self._layouts(feed)]

    def declared(self, feed: Feed) -> DataFrame:
        conformed_dfs = (feed.conform(df, ["file_month"]) for df in self._layouts(feed))
        return reduce(DataFrame.union, conformed_dfs)

    def zone_lookup(self) -> DataFrame:
        return build_zone_lookup(self.zone_lines())

    def zone_lines(self) -> DataFrame:
        return read_zone_file(self.spark, f"{self.folder}/taxi_zone_lookup.csv")

    def _layouts(self, feed: Feed) -> list[DataFrame]:
        paths = FileStore(self.spark, self.folder).glob(
            f"{self.folder}/{feed.name}{_MONTHLY_FILE}"
        )
        month = F.substring(
            F.substring_index("_metadata.file_path", f"/{feed.name}_", -1), 1, 7
        )
        raw_dfs = feed.read(self.spark, [[path] for path in paths])
        return [df.withColumn("file_month", month) for df in raw_dfs]
