"""Test the ML models against least-squares baselines, held-out trips and injected anomalies."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import fact_trips
from tests.compare import assert_same_rows, run_reference_sql, collect_sorted
from tests.rows import trip, write_source
from tripmart.learning import queries
from tripmart.learning.anomalies import SCORED_COLUMNS


def plausible_rides(source_dir: str) -> pd.DataFrame:
    predicate = "trip_distance_in_miles <= 100 and trip_duration_seconds <= 10800"
    return fact_trips(source_dir).query(predicate)


def daily_trips(first_pickup: str, num_days: int, **overrides: object) -> list[dict]:
    start = datetime.fromisoformat(first_pickup)
    return [
        trip(str(start + timedelta(days=day)), **overrides) for day in range(num_days)
    ]


def test_fare_regression_matches_least_squares_fit(spark, source):
    trips = plausible_rides(source).query("ratecode_id == 1 and fare_amount <= 1000")
    expected = []
    for taxi_type, group in trips.groupby("taxi_type"):
        minutes = group.trip_duration_seconds / 60
        features = np.column_stack(
            [np.ones(len(group)), group.trip_distance_in_miles, minutes]
        )
        coefficients, [sse], *_ = np.linalg.lstsq(
            features, group.fare_amount, rcond=None
        )
        fit = [
            pytest.approx(value)
            for value in (*coefficients, math.sqrt(sse / len(group)))
        ]
        expected.append((taxi_type, len(group), *fit))
    assert collect_sorted(queries.fare_regression(spark, source)) == expected


def test_fare_regression_returns_null_for_collinear_features(spark, tmp_path):
    constant_distance = [trip(seconds=60 * n, trip_distance=0.1) for n in range(1, 8)]
    constant_speed = [
        trip(seconds=70 * n, trip_distance=0.3 * n, fare_amount=n) for n in range(1, 8)
    ]
    fit_df = queries.fare_regression(
        spark, write_source(tmp_path, constant_distance, constant_speed)
    )
    assert collect_sorted(fit_df) == [
        (taxi_type, 7, None, None, None, None) for taxi_type in ("green", "yellow")
    ]


def test_fare_regression_recovers_coefficients_from_noiseless_data(spark, tmp_path):
    features = [
        (miles / 3, seconds)
        for miles in range(1, 90)
        for seconds in range(100, 9000, 777)
    ]
    rows = [
        trip(seconds=s, trip_distance=m, fare_amount=3 + 3.5 * m + s / 120)
        for m, s in features
    ]
    [(_, _, *fit)] = collect_sorted(
        queries.fare_regression(spark, write_source(tmp_path, rows))
    )
    assert fit == pytest.approx([3, 3.5, 0.5, 0], abs=1e-9)


def test_every_held_out_trip_gets_a_positive_predicted_duration(spark, source):
    predictions = queries.trip_duration_model(spark, source).toArrow().to_pandas()
    holdout = plausible_rides(source).query("pu_timestamp >= '2024-04-01'")
    input_columns = list(predictions.columns.drop("predicted_seconds"))
    assert Counter(predictions[input_columns].itertuples(False)) == Counter(
        holdout[input_columns].itertuples(False)
    )
    assert predictions.predicted_seconds.between(0, math.inf, inclusive="neither").all()


def test_duration_model_beats_linear_baseline_on_held_out_trips(spark, sample):
    train = plausible_rides(sample).query("pu_timestamp < '2024-04-01'")
    baseline = np.poly1d(
        np.polyfit(train.trip_distance_in_miles, train.trip_duration_seconds, 1)
    )
    holdout = queries.trip_duration_model(spark, sample).toArrow().to_pandas()
    model_mae = (holdout.predicted_seconds - holdout.trip_duration_seconds).abs().mean()
    baseline_mae = (
        (baseline(holdout.trip_distance_in_miles) - holdout.trip_duration_seconds)
        .abs()
        .mean()
    )
    assert model_mae <= 0.95 * baseline_mae


def test_held_out_trips_do_not_leak_into_training(spark, tmp_path):
    train = daily_trips("2024-03-01 08:00:00", 30)
    normal_holdout = [trip("2024-04-25 08:00:00")]
    outlier_holdout = [
        trip("2024-04-25 08:00:00", seconds=9000 + n, total_amount=99.0)
        for n in range(40)
    ]
    sources = [
        write_source(tmp_path / "a", train + normal_holdout),
        write_source(tmp_path, train + outlier_holdout),
    ]
    durations = (
        queries.trip_duration_model(spark, source_dir) for source_dir in sources
    )
    assert_same_rows(*(df.select("predicted_seconds").distinct() for df in durations))
    forecasts = (
        queries.zone_demand_forecast(spark, source_dir) for source_dir in sources
    )
    assert_same_rows(*(df.drop("actual_pickups") for df in forecasts))


def test_forecast_covers_every_zone_and_hour_and_beats_seasonal_naive_baseline(
    spark, source
):
    trips = fact_trips(source)
    counts = Counter(zip(trips.pu_location_id, trips.pu_timestamp.dt.floor("h")))
    zones = sorted(
        run_reference_sql("dim_location", source)["location_key"].to_pylist()
    )
    hours = [datetime(2024, 4, 24) + timedelta(hours=hour) for hour in range(168)]
    rows = collect_sorted(queries.zone_demand_forecast(spark, source))
    assert [row[:4] for row in rows] == [
        (zone, hour, counts[zone, hour], counts[zone, hour - timedelta(days=7)])
        for zone in zones
        for hour in hours
    ]
    actual, baseline, forecast = np.array([row[2:] for row in rows], dtype=float).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if actual.sum() >= 100:
        assert ((forecast - actual) ** 2).sum() <= 0.9 * (
            (baseline - actual) ** 2
        ).sum()


def assert_clusters_converged(spark, source: str) -> None:
    """Assert that zones with 24+ pickups get their nearest centroid and no cluster is empty."""
    by_zone = fact_trips(source).groupby("pu_location_id").hour_of_day
    counts = {
        zone: np.bincount(hours, minlength=24)
        for zone, hours in by_zone
        if len(hours) >= 24
    }
    rows = collect_sorted(queries.zone_demand_clusters(spark, source))
    assert [row[:3] for row in rows] == [
        (zone, n.sum(), n.argmax()) for zone, n in counts.items()
    ]

    profiles = np.array(
        [hourly_counts / hourly_counts.sum() for hourly_counts in counts.values()]
    )
    labels = np.array([row[3] for row in rows])
    assert set(labels) == set(range(min(4, len(np.unique(profiles, axis=0)))))
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    for profile, (*_, cluster, distance) in zip(profiles, rows):
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        assert distance <= distances.min() + 0.001


def test_zones_are_assigned_to_nearest_centroid(spark, source):
    assert_clusters_converged(spark, source)


@pytest.mark.parametrize("hours", [(8, 8, 8, 8), (8, 8, 20, 20), (1, 2, 3, 4)])
def test_cluster_count_is_capped_at_distinct_profile_count(spark, tmp_path, hours):
    zone_hours = enumerate(hours, start=1)
    rows = [
        daily_trips(f"2024-01-01 {hour:02d}:00", 24, pulocationid=zone)
        for zone, hour in zone_hours
    ]
    assert_clusters_converged(spark, write_source(tmp_path, sum(rows, [])))


def test_every_valid_trip_gets_a_finite_score(spark, source):
    scored = queries.trip_anomaly_scores(spark, source).toArrow()
    valid_trips = run_reference_sql("filtered_trips", source)
    assert_same_rows(scored.select(SCORED_COLUMNS), valid_trips.select(SCORED_COLUMNS))
    assert np.isfinite(scored["anomaly_score"].to_numpy()).all()


def test_only_injected_meter_errors_are_flagged_as_anomalies(spark, tmp_path):
    rng = random.Random(5)

    def make_trip(miles: float, dolocationid: int, **overrides: float) -> dict:
        miles *= rng.uniform(0.9, 1.1)
        defaults = {
            "seconds": 240 * miles * rng.uniform(0.8, 1.2),
            "trip_distance": miles,
        }
        defaults |= {"fare_amount": 3 + 3 * miles, "total_amount": 5 + 3 * miles}
        return trip(dolocationid=dolocationid, **defaults | overrides)

    normal_trips = [
        make_trip(miles, zone) for miles, zone in ((2, 2), (20, 3)) for _ in range(100)
    ]
    anomalies = [
        make_trip(2, 2, vendorid=2, fare_amount=63.0),
        make_trip(20, 3, vendorid=2, total_amount=11.0),
    ]
    scored_df = queries.trip_anomaly_scores(
        spark, write_source(tmp_path, normal_trips + anomalies)
    )
    assert collect_sorted(scored_df.where("is_anomaly"), "vendor_id", "cause") == [
        (2, "fare"),
        (2, "total"),
    ]


def test_detects_distance_and_duration_anomalies_on_low_volume_routes(spark, tmp_path):
    rng = random.Random(6)

    def make_trip(
        zone: int, miles: float, distance_factor: float = 1, duration_factor: float = 1
    ) -> dict:
        miles *= rng.uniform(0.9, 1.1)
        measurements = {
            "seconds": duration_factor * 240 * miles,
            "trip_distance": distance_factor * miles,
        }
        charges = {"fare_amount": 3 + 3 * miles, "total_amount": 5 + 3 * miles}
        return trip(
            dolocationid=zone,
            vendorid=1 + (distance_factor != duration_factor),
            **measurements,
            **charges,
        )

    normal_trips = [make_trip(2, 2) for _ in range(100)] + [
        make_trip(zone, 2.4) for zone in (3, 3, 3, 4, 4, 4)
    ]
    anomalies = [
        make_trip(3, 2.4, distance_factor=10),
        make_trip(4, 2.4, duration_factor=10),
    ]
    scored_df = queries.trip_anomaly_scores(
        spark, write_source(tmp_path, normal_trips + anomalies)
    )
    flagged_df = scored_df.where("is_anomaly").selectExpr(
        "vendor_id",
        "do_location_id",
        "route_weight",
        "distance_score > 6",
        "duration_score > 6",
    )
    assert collect_sorted(flagged_df) == [
        (2, 3, 0.75, True, False),
        (2, 4, 0.75, False, True),
    ]
