"""The tariff that meters actually charge, as a least-squares fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.models.codes import STANDARD_RATE

# Beyond these a reading is a meter error, and one would outweigh thousands of sound trips.
MAX_MILES = 100
MAX_SECONDS = 10_800
MAX_FARE = 1_000

# What is left of a variance after subtracting nearly all of it is rounding noise below this share.
_EPSILON = 1e-12


def is_plausible_ride() -> Column:
    """Whether distance and duration are within the limits. NaN exceeds every limit."""
    miles = F.col("trip_distance_in_miles")
    seconds = F.col("trip_duration_seconds")
    return (miles <= MAX_MILES) & (seconds <= MAX_SECONDS)


def fit_tariffs(fact_trips: DataFrame) -> DataFrame:
    """Per feed: base fare, price per mile and price per minute at the standard rate, and the error.

    With two features the solution is a closed form of the means and covariances, which one
    aggregation gives. Where it isn't unique, as with a single distance, the fit is null.
    """
    is_standard = (F.col("ratecode_id") == STANDARD_RATE) & (
        F.col("fare_amount") <= MAX_FARE
    )
    rides = fact_trips.filter(is_standard & is_plausible_ride()).selectExpr(
        "taxi_type",
        "trip_distance_in_miles AS miles",
        "trip_duration_seconds / 60 AS minutes",
        "fare_amount AS fare",
    )
    miles_spread = F.var_pop("miles")
    minutes_spread = F.var_pop("minutes")
    shared = F.covar_pop("miles", "minutes")
    miles_fare = F.covar_pop("miles", "fare")
    minutes_fare = F.covar_pop("minutes", "fare")

    determinant = miles_spread * minutes_spread - shared * shared
    both_vary = (F.min("miles") < F.max("miles")) & (
        F.min("minutes") < F.max("minutes")
    )
    is_unique = both_vary & (determinant > _EPSILON * miles_spread * minutes_spread)
    divisor = F.when(is_unique, determinant)

    per_mile = (miles_fare * minutes_spread - minutes_fare * shared) / divisor
    per_minute = (minutes_fare * miles_spread - miles_fare * shared) / divisor
    base_fare = (
        F.avg("fare") - per_mile * F.avg("miles") - per_minute * F.avg("minutes")
    )
    unexplained = F.var_pop("fare") - per_mile * miles_fare - per_minute * minutes_fare
    rmse = F.when(
        unexplained > _EPSILON * F.var_pop("fare"), F.sqrt(unexplained)
    ).otherwise(0.0)
    return rides.groupBy("taxi_type").agg(
        F.count("*").alias("trips"),
        base_fare.alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.when(is_unique, rmse).alias("rmse"),
    )
