"""Forecast one week of hourly pickups for each zone.

Most zones have only a few pickups per hour, so the previous week's count is mostly noise. Instead,
the forecast allocates the expected citywide volume top-down, using shares estimated from many more
trips:

    citywide volume * zone share * hour share within the zone * day share within that hour

The last two shares are smoothed toward citywide priors, which matter less as a zone's trip count
grows.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import add_hours, day_start
from tripmart.storage.scratch import materialize

HOURS_PER_WEEK = 7 * 24

# Volume changes quickly with the time of year, while hourly and daily patterns change slowly.
VOLUME_HALF_LIFE_WEEKS = 2
SEASONALITY_HALF_LIFE_WEEKS = 12

# Weights of the citywide priors, as trip pseudocounts. Zones differ far more by hour than by day.
HOUR_PRIOR_TRIPS = 24.0
DAY_PRIOR_TRIPS = 700.0


def forecast_week(
    fact_trips: DataFrame, locations: DataFrame, first_day: date
) -> DataFrame:
    """Return actual, baseline and forecast hourly pickups per zone for the week from `first_day`.

    The baseline is the count seven days earlier. The forecast uses only trips before `first_day`.
    """
    hour = F.datediff(F.to_date("pu_timestamp"), F.lit(first_day)) * 24 + F.hour(
        "pu_timestamp"
    )
    counts = materialize(
        fact_trips.filter(hour < HOURS_PER_WEEK)
        .groupBy(
            F.col("pu_location_id").alias("location_key"),
            F.floor(hour / HOURS_PER_WEEK).alias("week"),
            F.pmod(hour, F.lit(HOURS_PER_WEEK)).alias("week_hour"),
        )
        .agg(F.count("*").alias("pickups"))
    )
    history = counts.filter(F.col("week") < 0)
    hour_prior, day_prior = _citywide_seasonality(history)

    hour_of_day = F.col("week_hour") % 24
    zone_total = F.sum("habit").over(Window.partitionBy("location_key"))
    zone_hour_total = F.sum("habit").over(
        Window.partitionBy("location_key", hour_of_day)
    )
    zone_share = F.try_divide(
        zone_total, history.select(F.sum(_seasonality_weight())).scalar()
    )
    zone_hour_share = _smoothed_share(
        zone_hour_total, zone_total, hour_prior, HOUR_PRIOR_TRIPS
    )
    zone_day_share = _smoothed_share(
        F.col("habit"), zone_hour_total, day_prior, DAY_PRIOR_TRIPS
    )
    forecast = _weekly_volume(history) * zone_share * zone_hour_share * zone_day_share
    return _build_zone_hour_grid(counts, locations).select(
        "location_key",
        add_hours(day_start(F.lit(first_day)), F.col("week_hour")).alias("hour_start"),
        "actual_pickups",
        "baseline_pickups",
        F.coalesce(forecast, F.lit(0.0)).alias("forecast_pickups"),
    )


def _build_zone_hour_grid(counts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per location and hour of the week, filling missing counts with zero."""
    week_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    zero_counts = locations.select("location_key", F.lit(0), week_hours, F.lit(0))
    week, pickups = F.col("week"), F.col("pickups")
    return (
        counts.union(zero_counts)
        .groupBy("location_key", "week_hour")
        .agg(
            F.sum(F.when(week == 0, pickups).otherwise(0)).alias("actual_pickups"),
            F.sum(F.when(week == -1, pickups).otherwise(0)).alias("baseline_pickups"),
            F.sum(F.when(week < 0, _seasonality_weight()).otherwise(0)).alias("habit"),
        )
    )


def _weekly_volume(history: DataFrame) -> Column:
    """Return the mean weekly pickup count, weighting each week by its time-decayed trip count.

    Weighting by trips keeps data gaps and occasional outlier dates from biasing the mean downward.
    """
    weekly = history.groupBy("week").agg(F.sum("pickups").alias("pickups"))
    weight = _decayed_pickups(VOLUME_HALF_LIFE_WEEKS)
    return weekly.select(
        F.try_divide(F.sum(weight * F.col("pickups")), F.sum(weight))
    ).scalar()


def _citywide_seasonality(history: DataFrame) -> tuple[Column, Column]:
    """Return the citywide hour-of-day share and day-within-hour share for a row's `week_hour`."""
    pickups = np.ones(HOURS_PER_WEEK)
    for week_hour, weight in (
        history.groupBy("week_hour").agg(F.sum(_seasonality_weight())).collect()
    ):
        pickups[week_hour] += weight
    by_hour = pickups.reshape(7, 24).sum(axis=0)
    hour_shares = by_hour / by_hour.sum()
    day_shares = pickups / np.tile(by_hour, 7)
    week_hour = F.col("week_hour")
    return F.get(F.lit(hour_shares), week_hour % 24), F.get(
        F.lit(day_shares), week_hour
    )


def _smoothed_share(
    count: Column, total: Column, prior_share: Column, prior_trips: float
) -> Column:
    return (count + prior_trips * prior_share) / (total + prior_trips)


def _seasonality_weight() -> Column:
    return _decayed_pickups(SEASONALITY_HALF_LIFE_WEEKS)


def _decayed_pickups(half_life_weeks: float) -> Column:
    return F.col("pickups") * F.pow(2.0, F.col("week") / half_life_weeks)
