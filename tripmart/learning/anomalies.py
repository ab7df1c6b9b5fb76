"""Anomaly scoring for valid trips, to detect meter errors that pass rule-based validation.

Errors such as a missing decimal point or a meter left running are multiplicative, so measures are
log-transformed. The baseline for the trip's route and rate code is subtracted, and the residual is
converted to a robust z-score against trips in the same hour of the day. Medians and quartiles keep
outliers from skewing the baselines.

One shrinkage formula covers both frequent and rare routes. A trip is one of the n samples behind
its route's median, so that median gets weight (n - 1) / n and the pickup zone's median replaces
the trip's own contribution. The spread widens by the same fraction, from the hourly spread towards
the zone's. Unknown zones are pooled into one group and have no route baselines.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.models.trips import ROUTE, filter_known_zones, is_known_location
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.quantiles import histogram_with_percentiles
from tripmart.session import in_parallel
from tripmart.storage.scratch import materialize

ANOMALY_THRESHOLD = 6.0

# Floor for low-variance groups such as flat fares, so a 5% difference still counts as normal.
MIN_STDDEV = 0.05

SCORED_COLUMNS = (
    "taxi_type",
    "vendor_id",
    "pu_timestamp",
    "do_timestamp",
    *ROUTE,
    "ratecode_id",
    "trip_distance_in_miles",
    "trip_duration_seconds",
    "fare_amount",
    "total_amount",
)

_MEASURED_COLUMNS = {
    "distance": "trip_distance_in_miles",
    "duration": "trip_duration_seconds",
    "fare": "fare_amount",
    "total": "total_amount",
}
_MEASURES = (*_MEASURED_COLUMNS, "speed")
_ROUTE_GROUP_KEYS = [*ROUTE, "ratecode_id"]
_QUARTILES = {"low": 25, "middle": 50, "high": 75}

# Log values are binned in 4% steps, so the full range of doubles needs fewer than 40,000 bins.
_BIN_WIDTH = 0.04
_STANDARD_NORMAL_IQR = 1.349


def score_trips(valid_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each trip with a signed score per measure, an `anomaly_score` and its `cause`.

    `anomaly_score` is the largest absolute score. The baselines have one row per route or zone and
    rate code (bounded by the zone lookup), and one per hour. The trips are materialized once and
    only scanned after that.
    """
    known_location_id = F.when(
        is_known_location("pu_location_id", locations), F.col("pu_location_id")
    )
    zone_key = F.struct(known_location_id.alias("location_key"), "ratecode_id")
    materialized_trips = materialize(
        valid_trips.select(*SCORED_COLUMNS, zone_key.alias("zone"))
    )
    trips = materialized_trips.withColumns(_log_measures())

    zone_quartiles = {
        f"zone_{name}": percentile for name, percentile in _QUARTILES.items()
    }
    route_baselines = _compute_baselines(
        filter_known_zones(trips, locations), _ROUTE_GROUP_KEYS, {"route": 50}
    )
    zone_baselines = _compute_baselines(trips, ["zone"], zone_quartiles).drop("peers")
    route_baselines, zone_baselines = in_parallel(
        trips.sparkSession, materialize, [route_baselines, zone_baselines]
    )
    residuals = (
        trips.join(broadcast_if_small(zone_baselines), "zone")
        .join(broadcast_if_small(route_baselines), _ROUTE_GROUP_KEYS, "left")
        .withColumn("hour", F.hour("pu_timestamp"))
        .withColumn("route_weight", 1 - 1 / F.coalesce("peers", F.lit(1)))
        .withColumns({name: F.col(name) - _blend_baseline(name) for name in _MEASURES})
    )

    hourly_baselines = _compute_baselines(residuals, ["hour"], _QUARTILES).drop("peers")
    scored = residuals.join(F.broadcast(hourly_baselines), "hour").select(
        *SCORED_COLUMNS, "route_weight", *map(_score, _MEASURES)
    )

    abs_scores = {name: F.abs(f"{name}_score") for name in _MEASURES}
    max_score = F.greatest(*abs_scores.values())
    cause = F.coalesce(
        *(F.when(score == max_score, name) for name, score in abs_scores.items())
    )
    return scored.withColumns(
        {
            "anomaly_score": max_score,
            "cause": cause,
            "is_anomaly": max_score > ANOMALY_THRESHOLD,
        }
    )


def _log_measures() -> dict[str, Column]:
    # Validation ensures all four measures are positive. Clamp NaN and infinity to the max double.
    max_double = F.lit(sys.float_info.max)
    log_values = {
        name: F.log(F.least(column, max_double))
        for name, column in _MEASURED_COLUMNS.items()
    }
    return {**log_values, "speed": log_values["distance"] - log_values["duration"]}


def _compute_baselines(
    df: DataFrame, group_keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's row count (`peers`) and per-measure percentiles, such as `route_fare`.

    A histogram is several times faster than a quantile sketch and is independent of row order.
    """
    bins = F.array(
        *(F.rint(F.col(name) / _BIN_WIDTH).cast("int") for name in _MEASURES)
    )
    binned = df.select(*group_keys, F.posexplode(bins).alias("measure", "bin"))
    histogram = histogram_with_percentiles(
        binned, [*group_keys, "measure"], "bin", percentiles
    )
    percentile_columns = {
        f"{percentile}_{name}": F.when(
            F.col("measure") == index, F.col(percentile) * _BIN_WIDTH
        )
        for index, name in enumerate(_MEASURES)
        for percentile in percentiles
    }
    return histogram.groupBy(*group_keys).agg(
        (F.sum("frequency") / len(_MEASURES)).alias("peers"),
        *(F.max(column).alias(name) for name, column in percentile_columns.items()),
    )


def _blend_baseline(name: str) -> Column:
    zone_median = F.col(f"zone_middle_{name}")
    return zone_median + F.col("route_weight") * F.zeroifnull(
        F.col(f"route_{name}") - zone_median
    )


def _robust_variance(name: str, prefix: str = "") -> Column:
    iqr = F.col(f"{prefix}high_{name}") - F.col(f"{prefix}low_{name}")
    return F.greatest(iqr / _STANDARD_NORMAL_IQR, F.lit(MIN_STDDEV)) ** 2


def _score(name: str) -> Column:
    between_route_variance = F.greatest(
        _robust_variance(name, "zone_") - _robust_variance(name), F.lit(0)
    )
    stddev = F.sqrt(
        _robust_variance(name)
        + (1 - F.col("route_weight")) ** 2 * between_route_variance
    )
    return ((F.col(name) - F.col(f"middle_{name}")) / stddev).alias(f"{name}_score")
