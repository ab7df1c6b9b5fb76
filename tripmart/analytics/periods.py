"""Demand, revenue and payment aggregations by day, hour and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import day_period, month_start
from tripmart.models import codes
from tripmart.models.dimensions import DATE, TRIP_TYPE
from tripmart.models.fact import look_up_keys
from tripmart.models.reports import sum_by_pickup_month
from tripmart.models.trips import KNOWN_ZONES, flag_known_zones
from tripmart.operators.intervals import hourly_peak_overlap
from tripmart.operators.quantiles import sketched_quantiles
from tripmart.storage.scratch import materialize

TRAILING_DAYS = 7

QUANTILE_MEASURES = ("trip_duration_seconds", "trip_distance_in_miles", "total_amount")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000


def aggregate_by_date_pair(valid_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate fact trips and revenue by pickup and dropoff date, with both date keys.

    Key assignment also covers the dates of trips in unknown zones. All valid trips are therefore
    aggregated once, and the date dimension is built from that small result to avoid a second scan.
    """
    date_columns = [F.to_date(column).alias(column) for column in DATE.roles.values()]
    date_pairs = materialize(
        flag_known_zones(valid_trips, locations)
        .groupBy(KNOWN_ZONES, *date_columns)
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    return look_up_keys(
        date_pairs.filter(KNOWN_ZONES), DATE, DATE.build(date_pairs)
    ).select(
        F.col("pu_timestamp").alias("pickup_date"),
        F.col("do_timestamp").alias("dropoff_date"),
        *DATE.roles,
        F.datediff("do_timestamp", "pu_timestamp").alias("nights"),
        "trips",
        "revenue",
    )


def aggregate_by_weekday_period(fact_trips: DataFrame) -> DataFrame:
    """Aggregate trips and mean duration by taxi type, weekday, and pickup and dropoff period."""
    return fact_trips.groupBy(
        "taxi_type",
        F.dayname(F.to_date("pu_timestamp")).alias("day_of_week"),
        day_period(F.hour("pu_timestamp")).alias("pickup_time_of_day"),
        day_period(F.hour("do_timestamp")).alias("dropoff_time_of_day"),
    ).agg(
        F.count("*").alias("trips"),
        F.avg("trip_duration_seconds").alias("avg_duration_seconds"),
    )


def aggregate_monthly_trip_types(
    valid_trips: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate fact trips and revenue by taxi type, month and trip type key (null if no type)."""
    monthly_totals = materialize(
        sum_by_pickup_month(
            flag_known_zones(valid_trips, locations),
            [KNOWN_ZONES, "taxi_type", "trip_type"],
            trips=F.count("*"),
            revenue=F.sum("total_amount"),
        )
    )
    return look_up_keys(
        monthly_totals.filter(KNOWN_ZONES), TRIP_TYPE, TRIP_TYPE.build(monthly_totals)
    ).select(
        "taxi_type",
        "pickup_month",
        TRIP_TYPE.key,
        codes.label("trip_type", codes.TRIP_TYPES).alias("trip_type"),
        "trips",
        "revenue",
    )


def aggregate_monthly_payments(fact_trips: DataFrame) -> DataFrame:
    """Compute trip share and tip-to-fare ratio by taxi type, month and payment type."""
    monthly_totals = sum_by_pickup_month(
        fact_trips,
        ["taxi_type", "payment_type"],
        trips=F.count("*"),
        tipped_trips=F.count_if(F.col("tip_amount") > 0),
        tips=F.sum("tip_amount"),
        fares=F.sum("fare_amount"),
    )
    monthly_trip_count = F.sum("trips").over(
        Window.partitionBy("taxi_type", "pickup_month")
    )
    return monthly_totals.select(
        "taxi_type",
        "pickup_month",
        "payment_type",
        codes.label("payment_type", codes.PAYMENT_TYPES).alias("payment_desc"),
        "trips",
        (F.col("trips") / monthly_trip_count).alias("trip_share"),
        "tipped_trips",
        "tips",
        (F.col("tips") / F.col("fares")).alias("tip_rate"),
    )


def compute_revenue_trend(fact_trips: DataFrame) -> DataFrame:
    """Compute daily, rolling seven-calendar-day and month-to-date revenue per taxi type."""
    daily_totals = fact_trips.groupBy(
        "taxi_type", F.to_date("pu_timestamp").alias("pickup_date")
    ).agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    epoch_day = F.unix_date("pickup_date")
    rolling_window = (
        Window.partitionBy("taxi_type")
        .orderBy(epoch_day)
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    mtd_window = Window.partitionBy("taxi_type", month_start("pickup_date")).orderBy(
        epoch_day
    )
    return daily_totals.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(rolling_window),
            "revenue_month_to_date": F.sum("revenue").over(mtd_window),
        }
    )


def compute_peak_concurrency(fact_trips: DataFrame) -> DataFrame:
    """Count pickups and peak concurrent trips per taxi type for each clock hour with a pickup."""
    peaks = hourly_peak_overlap(
        fact_trips, ["taxi_type"], "pu_timestamp", "do_timestamp"
    )
    return peaks.withColumnsRenamed({"starts": "pickups", "peak": "peak_in_progress"})


def estimate_hourly_quantiles(fact_trips: DataFrame) -> DataFrame:
    """Estimate quantiles of duration, distance and total amount by taxi type and pickup hour."""
    sketches = [
        sketched_quantiles(
            F.col(name), list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias(name)
        for name in QUANTILE_MEASURES
    ]
    grouped_trips = fact_trips.groupBy(
        "taxi_type", F.hour("pu_timestamp").alias("hour_of_day")
    )
    unpivoted = grouped_trips.agg(F.count("*").alias("trips"), *sketches).unpivot(
        ["taxi_type", "hour_of_day", "trips"],
        list(QUANTILE_MEASURES),
        "measure_name",
        "estimates",
    )
    quantile_columns = (
        F.col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)
    )
    return unpivoted.select(
        "taxi_type", "hour_of_day", "measure_name", "trips", *quantile_columns
    )
