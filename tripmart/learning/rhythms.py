"""Cluster zones by their hourly demand profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.storage.scratch import materialize

NUM_CLUSTERS = 4

# A profile with fewer trips than hourly bins is too sparse to be informative.
MIN_PICKUPS = 24

_MAX_STARTS = 20
_MAX_ITERATIONS = 500


def build_hourly_profiles(fact_trips: DataFrame) -> DataFrame:
    """Return the pickup count, peak hour and `profile` of 24 hourly shares for each pickup zone.

    Zones with fewer than `MIN_PICKUPS` pickups are excluded.
    """
    hours = fact_trips.select(
        F.col("pu_location_id").alias("location_key"),
        F.hour("pu_timestamp").alias("hour"),
    )
    counts = F.array(*(F.expr(f"count_if(hour = {hour})") for hour in range(24)))
    zones = hours.groupBy("location_key").agg(
        F.count("*").alias("pickups"), counts.alias("counts")
    )
    return zones.filter(F.col("pickups") >= MIN_PICKUPS).select(
        "location_key",
        "pickups",
        (F.array_position("counts", F.array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform("counts", lambda count: count / F.col("pickups")).alias("profile"),
    )


def cluster_zones(fact_trips: DataFrame, k: int = NUM_CLUSTERS) -> DataFrame:
    """Return each zone's k-means cluster and the distance from its profile to the centroid.

    Produces `k` non-empty clusters, or one per distinct profile if there are fewer than `k`.
    """
    # Sort so that the seeded initialization doesn't depend on input row order.
    zones = materialize(
        build_hourly_profiles(fact_trips).sortWithinPartitions("location_key")
    )
    assigned = _assign_clusters(
        zones, zones.select("profile").distinct().limit(k).count()
    )
    mean_profile = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in range(24)))
    centroids = assigned.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(F.broadcast(centroids), "cluster_no").select(
        "location_key",
        "pickups",
        "peak_hour",
        "cluster_no",
        distance.alias("centre_distance"),
    )


def _assign_clusters(zones: DataFrame, k: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    if k < 2:
        return zones.withColumn("cluster_no", F.lit(0))
    zones = zones.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=k,
        predictionCol="cluster_no",
        initSteps=k - 1,
        maxIter=_MAX_ITERATIONS,
        tol=1e-9,
    )
    for seed in range(_MAX_STARTS):
        model = kmeans.setSeed(seed).fit(zones)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(f"k-means didn't settle in {_MAX_ITERATIONS} iterations")
        if all(model.summary.clusterSizes):
            return model.transform(zones)
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts")
