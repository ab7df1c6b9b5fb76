"""Demand by zone and borough.

Trips are pre-aggregated by location ID before joining the zone names. This avoids skew: even the
busiest zone shuffles only one row per task, and windows run over zone aggregates, never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start
from tripmart.models.reports import (
    REVENUE_MONTH,
    sum_by_pickup_month,
    roll_up_metrics,
    to_trip_metrics,
)
from tripmart.models.trips import ROUTE
from tripmart.operators.joins import broadcast_if_small

ROLLUP_COLUMNS = ("taxi_type", *REVENUE_MONTH, "pickup_borough")


def add_location_names(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Join the pickup and dropoff borough and zone names (`pickup_borough`, `dropoff_zone`, ...)."""
    for role, join_key in zip(("pickup", "dropoff"), ROUTE):
        location_names = broadcast_if_small(locations).selectExpr(
            f"location_key AS {join_key}",
            f"borough AS {role}_borough",
            f"zone AS {role}_zone",
        )
        df = df.join(location_names, join_key)
    return df


def aggregate_borough_flows(fact_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and revenue by borough pair, with its share of outbound trips."""
    route_totals = fact_trips.groupBy("taxi_type", *ROUTE).agg(
        F.count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
    )
    flows = (
        add_location_names(route_totals, locations)
        .groupBy("taxi_type", "pickup_borough", "dropoff_borough")
        .agg(*(F.sum(name).alias(name) for name in ("trips", "passengers", "revenue")))
    )
    outbound_trips = F.sum("trips").over(
        Window.partitionBy("taxi_type", "pickup_borough")
    )
    return flows.withColumn("outbound_share", F.col("trips") / outbound_trips)


def roll_up_revenue(fact_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and active zones at each rollup `depth` (0 is the grand total).

    `depth` also distinguishes a null borough, which is its own group, from the monthly subtotal.
    """
    zone_totals = roll_up_metrics(
        to_trip_metrics(fact_trips), "taxi_type", *REVENUE_MONTH, "location_key"
    )
    boroughs = locations.select(
        "location_key", F.col("borough").alias("pickup_borough")
    )
    subtotals = (
        zone_totals.join(boroughs, "location_key")
        .rollup(*ROLLUP_COLUMNS)
        .agg(
            (len(ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct("location_key").alias("active_zones"),
        )
    )
    return subtotals.select(
        "depth", *ROLLUP_COLUMNS, "trips", "revenue", "active_zones"
    )


def rank_zones_by_month(fact_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank zone names by trips per taxi type and month, with the prior month's count and rank."""
    counts_by_id = sum_by_pickup_month(
        fact_trips, ["taxi_type", "pu_location_id"], trips=F.count("*")
    )
    counts_by_name = (
        counts_by_id.join(locations, F.col("pu_location_id") == F.col("location_key"))
        .groupBy("taxi_type", "pickup_month", "zone")
        .agg(F.sum("trips").alias("trips"))
    )
    rank_window = Window.partitionBy("taxi_type", "pickup_month").orderBy(
        F.desc("trips")
    )
    ranked = counts_by_name.withColumn(
        "place", F.rank().over(rank_window).cast("bigint")
    )

    # `lag` returns the zone's last month with trips, which may not be the previous calendar month.
    month = month_start("pickup_month")
    zone_window = Window.partitionBy("taxi_type", "zone").orderBy(month)
    is_consecutive = F.add_months(F.lag(month).over(zone_window), 1) == month
    return ranked.withColumns(
        {
            "previous_trips": F.when(
                is_consecutive, F.lag("trips").over(zone_window)
            ).otherwise(0),
            "previous_place": F.when(is_consecutive, F.lag("place").over(zone_window)),
        }
    )
