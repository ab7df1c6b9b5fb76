"""Analytics queries over fact trips from a source directory or a published `warehouse`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import export, periods, places, routes
from tripmart.models.views import TripViews
from tripmart.storage.scratch import resolve_output_folder


def trips_wide_export(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Export all fact trips as a denormalized table for tools that don't support joins.

    The export has a fixed path, is partitioned by taxi type and pickup month, and is fully
    overwritten.
    """
    views = TripViews(spark, source_dir, warehouse=warehouse)
    views = views
    export_root = f"{resolve_output_folder(spark, out_dir)}/export"
    return export.write_export(views.fact_trips, views.locations, export_root)


def role_playing_dates(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate fact trips by pickup and dropoff date, showing those that cross midnight."""
    views = TripViews(spark, source_dir, warehouse=warehouse)
    return periods.aggregate_by_date_pair(views.valid_trips, views.locations)


def role_playing_times(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate trips and mean duration by taxi type, weekday, and pickup and dropoff period."""
    return periods.aggregate_by_weekday_period(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )


def role_playing_locations(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate trips, passengers and revenue by taxi type, pickup borough and dropoff borough."""
    views = TripViews(spark, source_dir, warehouse=warehouse)
    return places.aggregate_borough_flows(views.fact_trips, views.locations)


def trip_type_mix(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate trips and revenue by taxi type, month and trip type (null key if missing)."""
    views = TripViews(spark, source_dir, warehouse=warehouse)
    return periods.aggregate_monthly_trip_types(views.valid_trips, views.locations)


def revenue_rollup(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Roll up trips and revenue for drill-down: total, taxi type, year, month, pickup borough."""
    views = TripViews(spark, source_dir, warehouse=warehouse)
    return places.roll_up_revenue(views.fact_trips, views.locations)


def daily_revenue_trend(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute daily revenue per taxi type, with windowed sums that smooth day-of-week effects.

    One sum covers the trailing seven calendar days and the other the month to date.
    """
    return periods.compute_revenue_trend(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )


def payment_tip_mix(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute trip share and tip-to-fare ratio by taxi type, month and payment type."""
    return periods.aggregate_monthly_payments(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )


def zone_month_ranking(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank zones by monthly pickups, with the previous month's rank for comparison."""
    views = TripViews(spark, source_dir, warehouse=warehouse)
    return places.rank_zones_by_month(views.fact_trips, views.locations)


def trips_in_progress(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute peak concurrent trips per taxi type and clock hour, for fleet sizing."""
    return periods.compute_peak_concurrency(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )


def route_duration_stats(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each route's exact median and 90th percentile duration, and count its slow trips."""
    return routes.compute_route_duration_stats(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )


def approx_trip_quantiles(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of duration, distance and total amount.

    Returns one row per taxi type, pickup hour and measure. Unlike means, quantiles are robust to
    meter errors that pass validation. Each is an observed value with a rank error of at most 0.2%.
    """
    return periods.estimate_hourly_quantiles(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )


def approx_heavy_routes(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find the routes that account for at least 0.2% of their taxi type's trips."""
    return routes.find_heavy_hitter_routes(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )


def zone_flow_rank(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each zone's PageRank on the route graph, weighted by trip count.

    Unlike an arrival count, this favours zones that receive trips from other busy zones.
    """
    views = TripViews(spark, source_dir, warehouse=warehouse)
    return routes.compute_location_pagerank(views.fact_trips, views.locations)


def zone_fastest_paths(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate travel times between zones, including pairs with few or no direct trips.

    Returns one row per connected pair, with the shortest path weighted by median route duration.
    """
    return routes.find_fastest_paths(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )
