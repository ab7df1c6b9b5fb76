"""Statistics and graph analytics for routes between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.models.fact import ROUTE_KEYS
from tripmart.models.trips import ROUTE
from tripmart.operators.graphs import shortest_paths, compute_pagerank
from tripmart.operators.quantiles import histogram_with_percentiles
from tripmart.storage.scratch import materialize

SLOW_FACTOR = 3
MIN_LEG_TRIPS = 3

# A heavy-hitter route accounts for at least 1/500 (0.2%) of its taxi type's trips.
HEAVY_HITTER_DENOMINATOR = 500


def compute_route_duration_stats(fact_trips: DataFrame) -> DataFrame:
    """Compute each route's exact median and 90th percentile duration, and count its slow trips."""
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    histogram = histogram_with_percentiles(
        fact_trips, ROUTE, "trip_duration_seconds", percentiles
    )
    is_slow = F.col("trip_duration_seconds") > SLOW_FACTOR * F.col("median_seconds")
    route_stats = histogram.groupBy(*ROUTE).agg(
        F.sum("frequency").alias("trips"),
        *(F.min(name).alias(name) for name in percentiles),
        F.sum(F.when(is_slow, F.col("frequency")).otherwise(0)).alias("slow_trips"),
    )
    return route_stats.withColumnsRenamed(ROUTE_KEYS)


def find_heavy_hitter_routes(fact_trips: DataFrame) -> DataFrame:
    """Return the routes that account for a large share of their taxi type's trips.

    The zone lookup bounds route cardinality, so a count per route takes no more space than a
    sketch and is exact.
    """
    route_counts = fact_trips.groupBy("taxi_type", *ROUTE).agg(
        F.count("*").alias("approx_trips")
    )
    taxi_type_total = F.sum("approx_trips").over(Window.partitionBy("taxi_type"))
    return (
        route_counts.withColumn("feed_trips", taxi_type_total)
        .filter(F.col("approx_trips") * HEAVY_HITTER_DENOMINATOR >= F.col("feed_trips"))
        .withColumnsRenamed(ROUTE_KEYS)
    )


def compute_location_pagerank(fact_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each location's departures, arrivals and trip-weighted PageRank score."""
    edges = materialize(
        fact_trips.groupBy(*ROUTE).count().toDF("source", "target", "weight")
    )
    zone_scores = compute_pagerank(locations.select("location_key").toDF("node"), edges)
    for endpoint, count_column in (("source", "departures"), ("target", "arrivals")):
        trip_counts = edges.groupBy(endpoint).sum("weight").toDF("node", count_column)
        zone_scores = zone_scores.join(trip_counts, "node", "left").fillna(
            0, [count_column]
        )
    return zone_scores.selectExpr(
        "node AS location_key", "departures", "arrivals", "share AS score"
    )


def find_fastest_paths(fact_trips: DataFrame) -> DataFrame:
    """Return the fastest path for each connected zone pair, with the direct duration if any.

    A leg (graph edge) is a route between distinct zones with enough trips for a meaningful median
    duration.
    """
    pickup, dropoff = ROUTE
    route_stats = compute_route_duration_stats(
        fact_trips.filter(F.col(pickup) != F.col(dropoff))
    )
    eligible_routes = route_stats.filter(F.col("trips") >= MIN_LEG_TRIPS)
    edges = materialize(
        eligible_routes.select(*ROUTE_KEYS.values(), "median_seconds").toDF(
            "source", "target", "weight"
        )
    )
    direct_durations = edges.withColumnRenamed("weight", "direct_seconds")
    paths = shortest_paths(edges).join(direct_durations, ["source", "target"], "left")
    return paths.selectExpr(
        "source AS from_location_key",
        "target AS to_location_key",
        "weight AS fastest_seconds",
        "hops AS legs",
        "direct_seconds",
    )
