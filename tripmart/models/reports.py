"""The four dashboard reports.

Each aggregates additive *metrics*: rows with `taxi_type`, `trips`, `revenue` and the report's
grouping attribute, at any grain. Both individual trips and the pre-aggregated fact table fit this
schema, so direct queries, the reporting stage and the streaming jobs share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start, format_month
from tripmart.models.dimensions import DATE, LOCATION_TABLE, TAXI_TYPE_TABLE, TIME
from tripmart.models.fact import FACT_TABLE
from tripmart.sources.feeds import TAXI_TYPES

TOP_ZONES = 10

REVENUE_MONTH = ("revenue_year", "revenue_month")
ZONE_REPORTS = {f"top_{taxi_type}_zones": taxi_type for taxi_type in TAXI_TYPES}
REPORT_TABLES = ("monthly_revenue", "peak_hours", *ZONE_REPORTS)


def to_trip_metrics(trips: DataFrame) -> DataFrame:
    """Convert each trip to a metrics row with a count of 1 and its pickup attributes."""
    return trips.selectExpr(
        "taxi_type",
        "year(pu_timestamp) AS revenue_year",
        "month(pu_timestamp) AS revenue_month",
        "hour(pu_timestamp) AS hour_of_day",
        "pu_location_id AS location_key",
        "1 AS trips",
        "total_amount AS revenue",
    )


def roll_up_metrics(metrics: DataFrame, *keys: str) -> DataFrame:
    """Sum trip counts and revenue to the coarser grain of `keys`."""
    return metrics.groupBy(*keys).agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
    )


def sum_by_pickup_month(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates by `keys` and `pickup_month`, formatted as 'YYYY-MM'."""
    grouped = df.groupBy(*keys, month_start("pu_timestamp").alias("pickup_month"))
    totals = grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return totals.withColumn("pickup_month", format_month("pickup_month"))


def aggregate_by_zone(metrics: DataFrame, locations: DataFrame) -> DataFrame:
    """Sum metrics by feed and zone name. Ids that share a name, including null, form one group."""
    by_location = roll_up_metrics(metrics, "taxi_type", "location_key")
    return roll_up_metrics(
        by_location.join(locations, "location_key"), "zone", "taxi_type"
    )


def monthly_revenue(metrics: DataFrame) -> DataFrame:
    """Return revenue for each month that has trips, with one column per feed."""
    return _pivot_by_feed(metrics, REVENUE_MONTH, "revenue")


def peak_hours(metrics: DataFrame) -> DataFrame:
    """Return trip counts for each hour of the day that has trips, with one column per feed."""
    return _pivot_by_feed(metrics, ["hour_of_day"], "trips")


def top_zones(metrics: DataFrame, locations: DataFrame, taxi_type: str) -> DataFrame:
    """Return the zone names with the most pickups for one feed."""
    zones = aggregate_by_zone(
        metrics.filter(F.col("taxi_type") == taxi_type), locations
    )
    counts = zones.select("zone", "taxi_type", F.col("trips").alias("total_trips"))
    return counts.orderBy(zone_sort_order()).limit(TOP_ZONES)


def zone_sort_order() -> list[Column]:
    """Return the zone report sort order: trip count descending, then zone name, nulls last."""
    return [F.desc("total_trips"), F.asc_nulls_last("zone")]


def aggregate_star_by_day(star: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the stored fact table by feed and pickup date, and join the date attributes."""
    daily = _aggregate_fact(star, "pickup_date_key", DATE.key).join(
        star[DATE.table], DATE.key
    )
    return daily.withColumnsRenamed(dict(zip(("year", "month"), REVENUE_MONTH)))


def pickup_counts(star: Mapping[str, DataFrame]) -> DataFrame:
    """Count trips by feed, hour of the day and pickup location in one scan of the fact table.

    The zone lookup bounds the result size. The time dimension is broadcast, so it must be small.
    The hourly and zone reports don't use `revenue`, so it is set to null to avoid reading it.
    """
    hours = (
        star[TIME.table].select(TIME.key, "hour").toDF("pickup_time_key", "hour_of_day")
    )
    enriched = {
        FACT_TABLE: star[FACT_TABLE].join(F.broadcast(hours), "pickup_time_key", "left")
    }
    metrics = _aggregate_fact(
        {**star, **enriched}, "pickup_location_key", "location_key", "hour_of_day"
    )
    return metrics.withColumn("revenue", F.lit(None).cast("double"))


def build_star_reports(
    star: Mapping[str, DataFrame], pickups: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build all reports, keyed by name, from the stored fact and dimension tables alone.

    If stored `pickup_counts` are given, the hourly and zone reports use them instead of the fact.
    """
    if pickups is None:
        hourly = _aggregate_fact(star, "pickup_time_key", TIME.key).join(
            star[TIME.table], TIME.key
        )
        pickups = _aggregate_fact(star, "pickup_location_key", "location_key")
    else:
        hourly = pickups.filter(F.col("hour_of_day").isNotNull())
    return {
        "monthly_revenue": monthly_revenue(aggregate_star_by_day(star)),
        "peak_hours": peak_hours(hourly.withColumnRenamed("hour", "hour_of_day")),
        **{
            name: top_zones(pickups, star[LOCATION_TABLE], taxi_type)
            for name, taxi_type in ZONE_REPORTS.items()
        },
    }


def _aggregate_fact(
    star: Mapping[str, DataFrame], role: str, key: str, *keep: str
) -> DataFrame:
    """Pre-aggregate the fact by feed, one foreign key and `keep` to shrink the dimension joins."""
    totals = (
        star[FACT_TABLE]
        .groupBy("taxi_type_key", F.col(role).alias(key), *keep)
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    return totals.join(F.broadcast(star[TAXI_TYPE_TABLE]), "taxi_type_key")


def _pivot_by_feed(metrics: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Sum `measure` by `keys` into one column per feed, with 0 where a feed has no trips."""
    aggregates = [
        F.sum(
            F.when(F.col("taxi_type") == taxi_type, F.col(measure)).otherwise(0)
        ).alias(f"{taxi_type}_taxi_{measure}")
        for taxi_type in TAXI_TYPES
    ]
    return metrics.groupBy(*keys).agg(*aggregates)
