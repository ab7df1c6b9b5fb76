"""Audit rows dropped before the fact table: duplicates, validation failures and unknown zones."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start, format_month
from tripmart.models import rules
from tripmart.models.trips import (
    KNOWN_ZONES,
    ROUTE,
    TRIP_COLUMNS,
    TRIP_DEDUP_COLUMNS,
    distinct_trips,
    flag_known_zones,
    is_known_location,
    with_duration,
)
from tripmart.session import create_local_dataframe
from tripmart.sources.feeds import TAXI_TYPES

FILE_KEY = ("taxi_type", "file_month")


def reconcile_files(staged_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Break down each file's row count into duplicates and invalid, unmatched and fact trips.

    A trip is attributed to the earliest file containing it; all other occurrences are duplicates.
    """
    first_file = F.min(month_start("file_month")).alias("first_file")
    trips = with_duration(staged_rows.groupBy(*TRIP_DEDUP_COLUMNS).agg(first_file))
    flagged = flag_known_zones(trips, locations).withColumn(
        "invalid", rules.is_invalid_trip()
    )
    is_invalid = F.col("invalid")
    has_known_zones = F.col(KNOWN_ZONES)
    outcomes = (
        flagged.groupBy("taxi_type", "first_file")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_invalid).alias("invalid_trips"),
            F.count_if(~is_invalid & ~has_known_zones).alias("unmatched_trips"),
            F.count_if(~is_invalid & has_known_zones).alias("fact_trips"),
            F.sum(F.when(~is_invalid & has_known_zones, F.col("total_amount"))).alias(
                "fact_revenue"
            ),
        )
        .withColumn("file_month", format_month("first_file"))
    )
    raw_counts = staged_rows.groupBy(*FILE_KEY).agg(F.count("*").alias("raw_rows"))
    totals = ("invalid_trips", "unmatched_trips", "fact_trips", "fact_revenue")
    return raw_counts.join(outcomes, list(FILE_KEY), "left").select(
        *FILE_KEY,
        "raw_rows",
        (F.col("raw_rows") - F.zeroifnull("trips")).alias("repeated_rows"),
        *(F.zeroifnull(name).alias(name) for name in totals),
    )


def find_duplicate_trips(staged_rows: DataFrame) -> DataFrame:
    """Return duplicated trips with their occurrence count, file count and file month range.

    A distinct count would shuffle all trips twice, and a set per trip would sort them. Instead, a
    trip's files are tracked as a bitmask, with one long per 64-month block that contains a file.
    """
    month = month_start("file_month")
    month_index = F.year(month) * 12 + F.month(month)
    rows = staged_rows.withColumns(
        {
            "month": month,
            "block": F.floor(month_index / 64),
            "bit": F.pmod(month_index, F.lit(64)),
        }
    )
    months = staged_rows.select("file_month").distinct()
    blocks = sorted(
        {block for (block,) in months.select(F.floor(month_index / 64)).collect()}
    )
    file_count_exprs = [
        f"bit_count(bit_or(if(block = {block}, shiftleft(1L, bit), 0)))"
        for block in blocks
    ]
    occurrences = rows.groupBy(*TRIP_DEDUP_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.expr(" + ".join(["0L", *file_count_exprs])).alias("files"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return with_duration(occurrences.filter(F.col("copies") > 1)).select(
        *TRIP_COLUMNS,
        "copies",
        "files",
        format_month("first_month").alias("first_file_month"),
        format_month("last_month").alias("last_file_month"),
    )


def with_failed_rules(trips: DataFrame) -> DataFrame:
    """Add `failed_rules`, a sorted, comma-separated list of the rules each trip fails."""
    return trips.withColumn("failed_rules", _concat_matching_rules(rules.fails))


def rule_failures(invalid_trips: DataFrame) -> DataFrame:
    """Count failing trips per feed and rule: in total, due to a null, and for that rule alone."""
    failure_patterns = (
        with_failed_rules(invalid_trips)
        .groupBy(
            "taxi_type",
            "failed_rules",
            _concat_matching_rules(F.isnull).alias("null_columns"),
        )
        .count()
    )
    failed_rules = F.split("failed_rules", ",")
    trips = F.col("count")
    is_null_failure = F.array_contains(F.split("null_columns", ","), F.col("rule_name"))
    failures = failure_patterns.withColumn("rule_name", F.explode(failed_rules)).select(
        "taxi_type",
        "rule_name",
        trips,
        F.when(is_null_failure, trips),
        F.when(F.size(failed_rules) == 1, trips),
    )
    count_cols = ("failing", "failing_null", "failing_alone")
    zero_counts = create_local_dataframe(
        invalid_trips.sparkSession,
        [(*pair, 0, 0, 0) for pair in product(TAXI_TYPES, rules.RULES)],
        "taxi_type string, rule_name string, "
        + ", ".join(f"{name} bigint" for name in count_cols),
    )
    sums = (F.sum(name).alias(name) for name in count_cols)
    return zero_counts.union(failures).groupBy("taxi_type", "rule_name").agg(*sums)


def unknown_locations(valid_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarize dropped valid trips and revenue per feed and unmatched location ID, including null.

    A trip with two different unknown IDs counts towards both. Only unmatched trips are shuffled.
    """
    pickup, dropoff = ROUTE
    unmatched_flags = {
        "bad_pickup": ~is_known_location(pickup, locations),
        "bad_dropoff": ~is_known_location(dropoff, locations),
    }
    unmatched_rows = valid_rows.withColumns(unmatched_flags).filter(
        "bad_pickup OR bad_dropoff"
    )
    unmatched_trips = distinct_trips(unmatched_rows).withColumns(unmatched_flags)
    is_distinct_bad_dropoff = F.col("bad_dropoff") & ~F.equal_null(pickup, dropoff)
    endpoints = F.array(
        F.struct(
            F.col(pickup).alias("location_id"), F.col("bad_pickup").alias("to_blame")
        ),
        F.struct(
            F.col(dropoff).alias("location_id"),
            is_distinct_bad_dropoff.alias("to_blame"),
        ),
    )
    return (
        unmatched_trips.select("*", F.inline(endpoints))
        .filter("to_blame")
        .groupBy("taxi_type", "location_id")
        .agg(
            F.count_if(F.equal_null(pickup, "location_id")).alias("pickups"),
            F.count_if(F.equal_null(dropoff, "location_id")).alias("dropoffs"),
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("lost_revenue"),
        )
    )


def _concat_matching_rules(predicate: Callable[[str], Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(predicate(rule), rule) for rule in sorted(rules.RULES))
    )
