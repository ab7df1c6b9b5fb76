"""Jobs that land, scan and parse the data in a source folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.reading import read_flag, read_timestamp
from tripmart.sources import records, zones
from tripmart.sources.feeds import FEEDS, GREEN, YELLOW, Feed
from tripmart.sources.landing import LandingArea
from tripmart.sources.published import PublishedSource, open_source
from tripmart.storage.warehouse import Warehouse

EXPECTED_YEARS = (2024,)
EXPECTED_MONTHS = (1, 2, 3, 4)


def land_monthly_files(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
    years: Sequence[int] = EXPECTED_YEARS,
    months: Sequence[int] = EXPECTED_MONTHS,
) -> DataFrame:
    """Copy the feeds into the landing area, one object per month, and return its inventory.

    Every row lands unchanged in the object for its `file_month`, expected or not. Row counts are
    read back from each object, so an expected month that is missing has a count of 0.
    """
    source = open_source(spark, source_dir)
    landing = LandingArea.below(spark, out_dir)
    landing.land(source.originals(feeds))
    return landing.inventory(feeds, years, months)


def scan_yellow(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the yellow feed and read it back as one typed table, using only its folder path.

    No rows are dropped or merged. The flag is cast to boolean; `file_month` comes from the path.
    """
    return _land_and_scan(
        open_source(spark, source_dir), LandingArea.below(spark, out_dir), YELLOW
    )


def scan_green(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the green feed and read it back as one typed table, using only its folder path.

    Works like `scan_yellow`. The congestion surcharge in green files is dropped because it is not
    in the feed's declared schema.
    """
    return _land_and_scan(
        open_source(spark, source_dir), LandingArea.below(spark, out_dir), GREEN
    )


def load_zone_lookup(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the zone lookup CSV into a table and return the status of each line.

    The status is 'loaded' or the first rejection reason: 'bad_field_count', 'bad_id' or
    'too_long'. Valid lines are written to `taxi_zone_lookup` with quotes stripped.
    """
    lines_df = open_source(spark, source_dir).zone_lines()
    return zones.load_zone_lines(Warehouse.below(spark, out_dir), lines_df)


def typed_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each JSON record into typed columns, so it can be used like a feed row.

    Missing or unparseable values become null without affecting the rest of the record. Use
    `cast_failures` to find the nulls caused by failed casts.
    """
    return records.type_records(open_source(spark, source_dir).records())


def cast_failures(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every JSON value that fails to cast, and every malformed payload.

    Failed records are written to `quarantined_records` with their payloads intact, so they can be
    fixed and reprocessed.
    """
    failed_df = records.failing_records(open_source(spark, source_dir).records())
    quarantined_df = Warehouse.below(spark, out_dir).replace(
        "quarantined_records", failed_df
    )
    failures_df = quarantined_df.select("record_id", "object_key", F.inline("failures"))
    return failures_df.select(
        "record_id", "field_name", "object_key", "target", "raw_value"
    )


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report drift between the publisher's JSON and each feed's declared schema.

    A renamed field would otherwise silently become null. Returns one row per landed object and
    field name, with its status and counts of number, string, null and other values.
    """
    return records.detect_schema_drift(open_source(spark, source_dir).records())


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview how the yellow archive's timestamp strings are parsed, before a backfill.

    Returns one row per distinct string with its count; `parsed` is null if parsing fails.
    """
    archive_df = open_source(spark, source_dir).archive(YELLOW)
    timestamps = F.array(
        *(field.column for field in YELLOW.fields if field.type == "timestamp_ntz")
    )
    raw_df = archive_df.select(F.explode(timestamps).alias("raw_text")).dropna()
    counts_df = raw_df.groupBy("raw_text").agg(F.count("*").alias("occurrences"))
    parsed = read_timestamp(F.col("raw_text")).alias("parsed")
    return counts_df.select("raw_text", parsed, "occurrences")


def parse_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how each raw store-and-forward flag value is parsed, and how often it occurs.

    Returns one row per source table and raw value; `parsed` is null for unrecognized values.
    """
    source = open_source(spark, source_dir)
    tables = [(feed.name, df) for feed, df in source.originals()]
    tables.append(("yellow_archive", source.archive(YELLOW)))
    raw_flag = F.col("store_and_fwd_flag").alias("raw_text")
    flag_dfs = [
        df.select(F.lit(name).alias("source_table"), raw_flag) for name, df in tables
    ]
    counts_df = (
        reduce(DataFrame.union, flag_dfs)
        .groupBy("source_table", "raw_text")
        .agg(F.count("*").alias("row_count"))
    )
    parsed = read_flag(F.col("raw_text")).alias("parsed")
    return counts_df.select("source_table", "raw_text", parsed, "row_count")


def _land_and_scan(
    source: PublishedSource, landing: LandingArea, feed: Feed
) -> DataFrame:
    landing.land(source.originals([feed]), bare_names=True)
    return landing.scan(feed).drop("delivery_no")
