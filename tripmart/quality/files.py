"""Checks and profiles of the raw files, including duplicates and invalid rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start, calendar_months_between
from tripmart.models.rules import ACCEPTED_CODES
from tripmart.models.staging import STAGED_COLUMNS
from tripmart.models.trips import ROUTE, is_known_location
from tripmart.quality.losses import FILE_KEY
from tripmart.sources.feeds import TAXI_TYPES

REQUIRED_COLUMNS = ("vendor_id", "pu_timestamp", "do_timestamp", *ROUTE, "total_amount")

# Daily volume thresholds, as multiples of the baseline row count for the same weekday.
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5

# Files up to this many months away count towards the seasonal baseline.
NEIGHBOUR_MONTHS = 2

# An HLL sketch of 2^k registers has a standard error of 1.04 / sqrt(2^k): 0.8% and 0.2% here.
COLUMN_SKETCH_BITS = 14
TRIP_SKETCH_BITS = 18


def month_offsets(staged_rows: DataFrame) -> DataFrame:
    """Return row counts and pickup time ranges per file and pickup offset from the file month."""
    months = staged_rows.groupBy(
        *FILE_KEY, month_start("pu_timestamp").alias("pickup_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("pu_timestamp").alias("first_pickup"),
        F.max("pu_timestamp").alias("last_pickup"),
    )
    offset = calendar_months_between(
        month_start("file_month"), F.col("pickup_month")
    ).alias("month_offset")
    return months.select(*FILE_KEY, offset, "row_count", "first_pickup", "last_pickup")


def day_coverage(staged_rows: DataFrame) -> DataFrame:
    """Count pickups for each day of a file's month and flag volume anomalies.

    The baseline is the median row count of non-empty days with the same weekday, across the file
    and neighbouring files of its feed. This also catches files that are truncated or uniformly low
    or high in volume. A day with far more rows than distinct trips is flagged 'doubled', even if
    every file has the same duplication.
    """
    day = F.to_date("pu_timestamp").alias("day")
    metrics = F.struct(
        F.count("*").alias("rows"), F.count_distinct(_trip_hash()).alias("trips")
    )
    counts = staged_rows.groupBy(*FILE_KEY, day).agg(metrics.alias("held"))
    first_day = month_start("file_month")
    in_month_day = F.when(month_start("day") == first_day, F.struct("day", "held"))
    files = counts.groupBy(*FILE_KEY).agg(F.collect_list(in_month_day).alias("days"))
    calendar = files.withColumn(
        "pickup_date", F.explode(F.sequence(first_day, F.last_day(first_day)))
    )
    day_metrics = F.try_element_at(F.map_from_entries("days"), "pickup_date")
    rows = day_metrics["rows"]
    trips = day_metrics["trips"]
    baseline_window = (
        Window.partitionBy("taxi_type", F.weekday("pickup_date"))
        .orderBy(12 * F.year(first_day) + F.month(first_day))
        .rangeBetween(-NEIGHBOUR_MONTHS, NEIGHBOUR_MONTHS)
    )
    baseline = F.percentile(rows, 0.5).over(baseline_window)
    status = (
        F.when(rows.isNull(), "missing")
        .when(rows < LOW_VOLUME_RATIO * baseline, "thin")
        .when(rows > HIGH_VOLUME_RATIO * baseline, "heavy")
        .when(rows > HIGH_VOLUME_RATIO * trips, "doubled")
        .otherwise("usual")
    )
    count_cols = {
        "row_count": F.zeroifnull(rows),
        "distinct_trips": F.zeroifnull(trips),
    }
    return calendar.withColumns(
        {**count_cols, "usual_rows": baseline, "status": status}
    ).drop("days")


def run_data_tests(staged_rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Count failing rows per feed and data test, in a single pass over each feed.

    Nulls fail only 'not_null'; 'accepted_values' and 'relationships' ignore them.
    """
    failure_conditions = {
        **{("not_null", name): F.isnull(name) for name in REQUIRED_COLUMNS},
        **{
            ("accepted_values", name): ~F.col(name).isin(*codes)
            for name, codes in ACCEPTED_CODES.items()
        },
        **{
            ("relationships", name): F.isnotnull(name) & ~F.col(f"{name}_known")
            for name in ROUTE
        },
    }
    results = [
        F.struct(
            F.lit(test).alias("test_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("tested_rows"),
            F.count_if(condition).alias("failing_rows"),
        )
        for (test, column), condition in failure_conditions.items()
    ]
    rows = staged_rows.withColumns(
        {f"{name}_known": is_known_location(name, locations) for name in ROUTE}
    )
    # Aggregate each feed separately instead of grouping, so that empty feeds are reported too.
    feed_results = [
        rows.filter(F.col("taxi_type") == taxi_type)
        .agg(F.array(*results).alias("results"))
        .select(F.lit(taxi_type).alias("taxi_type"), F.inline("results"))
        for taxi_type in TAXI_TYPES
    ]
    status = F.when(F.col("failing_rows") == 0, "pass").otherwise("warn")
    return reduce(DataFrame.union, feed_results).withColumn("status", status)


def profile_columns(staged_rows: DataFrame) -> DataFrame:
    """Return exact row and null counts and approximate cardinality per file and staged column."""

    def profile_column(name: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), COLUMN_SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles = staged_rows.groupBy(*FILE_KEY).agg(
        F.array(*map(profile_column, STAGED_COLUMNS)).alias("each")
    )
    return profiles.select(*FILE_KEY, F.inline("each"))


def sketch_trips(staged_rows: DataFrame) -> DataFrame:
    """Return each file's row count and a mergeable HLL sketch of its trips (at most 256 KB)."""
    sketch = F.hll_sketch_agg(_trip_hash(), TRIP_SKETCH_BITS)
    return staged_rows.groupBy(*FILE_KEY).agg(
        F.count("*").alias("raw_rows"), sketch.alias("sketch")
    )


def estimate_distinct_trips(summaries: DataFrame) -> DataFrame:
    """Estimate distinct trips per file and cumulatively per feed, using only the sketches."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("taxi_type").orderBy("file_month")
    )
    return summaries.select(
        *FILE_KEY,
        "raw_rows",
        F.hll_sketch_estimate("sketch").alias("approx_trips"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_trips_so_far"),
    )


def _trip_hash() -> Column:
    # xxhash64 skips nulls, so without the null flags (1, null) and (null, 1) would collide.
    return F.xxhash64(*STAGED_COLUMNS, *map(F.isnull, STAGED_COLUMNS))
