"""Queries that fit models on trips from a source directory or a published `warehouse`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import day_start
from tripmart.learning.anomalies import score_trips
from tripmart.learning.demand import forecast_week
from tripmart.learning.duration import DurationModel
from tripmart.learning.rhythms import cluster_zones
from tripmart.learning.tariff import fit_tariffs, is_plausible_ride
from tripmart.models.trips import ROUTE
from tripmart.models.views import TripViews

FIRST_PREDICTED_DAY = date(2024, 4, 1)
FIRST_FORECAST_DAY = date(2024, 4, 24)


def fare_regression(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit a regression on standard-rate metered fares for comparison with the official tariff.

    Returns one row per taxi type with the base fare, price per mile, price per minute and RMSE.
    """
    return fit_tariffs(TripViews(spark, source_dir, warehouse=warehouse).fact_trips)


def trip_duration_model(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FIRST_PREDICTED_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict trip duration from features available at pickup time.

    Trains on plausible trips before `first_day`. Returns one row per plausible trip on or after
    that day, with its actual and predicted duration.
    """
    trips = TripViews(spark, source_dir, warehouse=warehouse).fact_trips.filter(
        is_plausible_ride()
    )
    is_training = F.col("pu_timestamp") < day_start(F.lit(first_day))
    model = DurationModel.fit(trips.filter(is_training))
    return trips.filter(~is_training).select(
        "taxi_type",
        "pu_timestamp",
        *ROUTE,
        "trip_distance_in_miles",
        "trip_duration_seconds",
        model.predicted_seconds().alias("predicted_seconds"),
    )


def zone_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FIRST_FORECAST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Forecast hourly pickups per zone for the week from `first_day`, to guide fleet positioning.

    Each row also includes the actual count and, as a baseline, the count one week earlier.
    """
    views = TripViews(spark, source_dir, warehouse=warehouse)
    return forecast_week(views.fact_trips, views.locations, first_day)


def zone_demand_clusters(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Group zones into four clusters by hourly demand profile, such as commuter or nightlife."""
    return cluster_zones(TripViews(spark, source_dir, warehouse=warehouse).fact_trips)


def trip_anomaly_scores(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Detect meter errors that pass validation by comparing each trip with similar trips.

    Returns one row per valid trip with a robust z-score for each metric, relative to its route and
    hour. `anomaly_score` is the largest score, and `cause` names the corresponding metric.
    """
    views = TripViews(spark, source_dir, warehouse=warehouse)
    return score_trips(views.valid_trips, views.locations)
