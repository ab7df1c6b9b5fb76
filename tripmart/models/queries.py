"""Standalone models, each computed directly from a source directory.

Staging and intermediate models are registered as temp views. Dimensions and reports are published
as fully overwritten tables and read back. They are written to `<out_dir>/models`, separate from the
star schema, whose keys may differ. The fact table needs all dimensions: see `tripmart.plans`.

If `warehouse` is given, reports read trips from its published star schema instead of the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import format_time
from tripmart.models import dimensions, reports
from tripmart.models.staging import STAGED_COLUMNS
from tripmart.models.views import TripViews, register_view, get_standalone_warehouse
from tripmart.sources.feeds import GREEN, YELLOW, Feed


def stg_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a view of all yellow rows, valid or not, in the common staging schema."""
    staged_df = TripViews(spark, source_dir, [YELLOW]).staged_rows
    return register_view("stg_yellow", staged_df.select(*STAGED_COLUMNS))


def stg_green(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a view of all green rows, valid or not, in the common staging schema."""
    staged_df = TripViews(spark, source_dir, [GREEN]).staged_rows
    return register_view("stg_green", staged_df.select(*STAGED_COLUMNS))


def all_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a view of both feeds' deduplicated trips, valid or not, with feed and duration.

    Publishers duplicate rows within a file and in the next one, which would be double-counted.
    """
    return register_view("all_trips", TripViews(spark, source_dir).distinct_trips)


def filtered_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a view of the valid trips, from which the dimensions and fact table are built."""
    return register_view("filtered_trips", TripViews(spark, source_dir).valid_trips)


def combined_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a view of date dimension members: valid trips' distinct pickup and dropoff dates."""
    dates = dimensions.DATE.members(TripViews(spark, source_dir).valid_rows)
    return register_view("combined_dates", dates.toDF("date_ts"))


def combined_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register a view of time dimension members: valid trips' distinct pickup and dropoff times."""
    times = dimensions.TIME.members(TripViews(spark, source_dir).valid_rows)
    return register_view(
        "combined_times", times.select(format_time(F.col("member")).alias("time_ts"))
    )


def dim_date(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the dates in use, keyed in order, with their month, quarter, week and weekday."""
    return _publish_dimension(spark, source_dir, out_dir, dimensions.DATE).orderBy(
        "date"
    )


def dim_time(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the times in use at microsecond precision, keyed in order, with their day period."""
    return _publish_dimension(spark, source_dir, out_dir, dimensions.TIME)


def dim_payment(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the payment types of valid trips, keyed in order, with their labels."""
    return _publish_dimension(spark, source_dir, out_dir, dimensions.PAYMENT)


def dim_ratecode(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the rate codes of valid trips, keyed in order, with their labels."""
    return _publish_dimension(spark, source_dir, out_dir, dimensions.RATECODE)


def dim_trip_type(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the trip types of valid trips; the null member, for missing values, comes last."""
    return _publish_dimension(spark, source_dir, out_dir, dimensions.TRIP_TYPE)


def dim_vendors(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the meter vendors of valid trips, keyed in order, with their names."""
    return _publish_dimension(spark, source_dir, out_dir, dimensions.VENDOR)


def dim_location(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every zone in the lookup, used or not, keyed by its id and with quotes stripped."""
    locations = TripViews(spark, source_dir).locations
    return get_standalone_warehouse(spark, out_dir).replace(
        dimensions.LOCATION_TABLE, locations
    )


def monthly_revenue(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the dashboard's revenue table: one row per pickup month, pivoted by feed.

    Late-arriving rows count toward their pickup month. A feed with no fact trips in a month gets 0.
    """
    views = TripViews(spark, source_dir, warehouse=warehouse)
    report = reports.monthly_revenue(reports.to_trip_metrics(views.fact_trips))
    published = get_standalone_warehouse(spark, out_dir).replace(
        "monthly_revenue", report
    )
    return published.orderBy(*reports.REVENUE_MONTH)


def peak_hours(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the dashboard's demand table: fact trip counts per pickup hour, pivoted by feed."""
    views = TripViews(spark, source_dir, warehouse=warehouse)
    report = reports.peak_hours(reports.to_trip_metrics(views.fact_trips))
    return (
        get_standalone_warehouse(spark, out_dir)
        .replace("peak_hours", report)
        .orderBy("hour_of_day")
    )


def top_green_zones(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the top ten pickup zone names by green fact trip count, in descending order."""
    return _publish_top_zones(spark, source_dir, out_dir, warehouse, GREEN)


def top_yellow_zones(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the top ten pickup zone names by yellow fact trip count, in descending order."""
    return _publish_top_zones(spark, source_dir, out_dir, warehouse, YELLOW)


def revenue_by_month_type(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return trip count and revenue per pickup month and feed, in long format for charting."""
    metrics = reports.to_trip_metrics(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )
    return reports.roll_up_metrics(metrics, *reports.REVENUE_MONTH, "taxi_type")


def trips_by_hour_type(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return trip count and revenue per pickup hour and feed, in long format for charting."""
    metrics = reports.to_trip_metrics(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )
    return reports.roll_up_metrics(metrics, "hour_of_day", "taxi_type")


def zone_counts(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return trip count and revenue for every pickup zone name and feed, not only the top ten."""
    views = TripViews(spark, source_dir, warehouse=warehouse)
    return reports.aggregate_by_zone(
        reports.to_trip_metrics(views.fact_trips), views.locations
    )


def _publish_dimension(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None,
    dimension: dimensions.Dimension,
) -> DataFrame:
    dim_df = dimension.build(TripViews(spark, source_dir).valid_rows)
    return get_standalone_warehouse(spark, out_dir).replace(dimension.table, dim_df)


def _publish_top_zones(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None,
    warehouse: str | None,
    feed: Feed,
) -> DataFrame:
    views = TripViews(spark, source_dir, [feed], warehouse)
    metrics = reports.to_trip_metrics(views.fact_trips)
    report = reports.top_zones(metrics, views.locations, feed.taxi_type)
    published = get_standalone_warehouse(spark, out_dir).replace(
        f"top_{feed.taxi_type}_zones", report
    )
    return published.orderBy(reports.zone_sort_order())
