"""Test approximate aggregates against their error bounds and zone graphs against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.brute_force import exact_shortest_paths, exact_pagerank, fact_trips
from tests.compare import assert_same_rows, run_reference_sql, collect_sorted
from tripmart.analytics import queries as analytics
from tripmart.analytics.periods import QUANTILE_MEASURES
from tripmart.models.trips import ROUTE
from tripmart.quality import queries as quality


def assert_estimates(
    actual, expected, keys: list[str], approx_columns: list[str], rel_tol: float
) -> None:
    """Assert that `approx_columns` are within tolerance and all other columns match exactly.

    The tolerance is `max(2, rel_tol * exact)`, or zero when the exact value is zero.
    """
    sort_keys = [(key, "ascending") for key in keys]
    actual = actual.toArrow().sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    assert_same_rows(
        actual.drop_columns(approx_columns), expected.drop_columns(approx_columns)
    )
    for column in approx_columns:
        for estimate, exact in zip(
            actual[column].to_pylist(), expected[column].to_pylist()
        ):
            assert abs(estimate - exact) <= (max(2, rel_tol * exact) if exact else 0)


def test_distinct_values_are_within_five_percent(spark, source):
    profile_df = quality.approx_column_profile(spark, source)
    expected = run_reference_sql("exact_column_profile", source)
    keys = ["taxi_type", "file_month", "column_name"]
    assert_estimates(profile_df, expected, keys, ["approx_distinct"], 0.05)


def test_distinct_trips_are_within_one_percent(spark, source):
    estimates_df = quality.approx_distinct_trips(spark, source)
    expected = run_reference_sql("exact_distinct_trips", source)
    approx_columns = ["approx_trips", "approx_trips_so_far"]
    assert_estimates(
        estimates_df, expected, ["taxi_type", "file_month"], approx_columns, 0.01
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    groups = dict(list(fact_trips(source).groupby(["taxi_type", "hour_of_day"])))
    rows = collect_sorted(analytics.approx_trip_quantiles(spark, source))
    expected = [(*group, measure) for group in groups for measure in QUANTILE_MEASURES]
    assert [row[:3] for row in rows] == sorted(expected)
    for taxi_type, hour, measure, trip_count, *estimates in rows:
        values = np.sort(groups[taxi_type, hour][measure].to_numpy(float))
        assert trip_count == len(values)
        tolerance = 0.002 * trip_count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = values.searchsorted(estimate) + 1
            max_rank = values.searchsorted(estimate, "right")
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * trip_count
                <= max_rank + tolerance
            )


def test_zone_flow_rank_matches_exact_pagerank(spark, source):
    routes = list(fact_trips(source)[list(ROUTE)].itertuples(index=False))
    zones = sorted(
        run_reference_sql("dim_location", source)["location_key"].to_pylist()
    )
    exact_ranks = exact_pagerank(zones, [(*route, 1) for route in routes], 0.85)
    pickups = [route[0] for route in routes]
    dropoffs = [route[1] for route in routes]
    assert collect_sorted(analytics.zone_flow_rank(spark, source)) == [
        (
            zone,
            pickups.count(zone),
            dropoffs.count(zone),
            pytest.approx(exact_ranks[zone], abs=1e-11),
        )
        for zone in zones
    ]


def test_fastest_paths_use_median_durations_as_edge_weights(spark, source):
    edge_weights = {
        (start, end): sorted(seconds)[math.ceil(len(seconds) / 2) - 1]
        for (start, end), seconds in fact_trips(source)
        .groupby(list(ROUTE))
        .trip_duration_seconds
        if start != end and len(seconds) >= 3
    }
    paths = exact_shortest_paths(
        [(*route, seconds) for route, seconds in edge_weights.items()]
    )
    expected = [(*path, edge_weights.get(path[:2])) for path in paths]
    assert collect_sorted(analytics.zone_fastest_paths(spark, source)) == expected
