"""Tests that deterministic queries match their reference SQL on generated, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_reference_sql
from tripmart.catalog import all_queries

QUERIES = all_queries()

# Queries that SQL can't fully specify; each has dedicated tests, here or in another module.
QUERIES_WITHOUT_SQL = {
    "fct_trips",
    "stream_star_refresh",
    "cast_failures",
    "approx_column_profile",
    "approx_distinct_trips",
    "approx_trip_quantiles",
    "zone_flow_rank",
    "zone_fastest_paths",
    "fare_regression",
    "trip_duration_model",
    "zone_demand_forecast",
    "zone_demand_clusters",
    "trip_anomaly_scores",
}


@pytest.fixture(scope="module")
def running(request, spark):
    """Submit all selected tests' queries up front; running them serially leaves most cores idle."""

    def run_query(name: str, source_dir: str) -> pa.Table:
        return QUERIES[name](spark, source_dir).toArrow()

    tests = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in tests if "result" in item.fixturenames]
    query_args = [
        (case["name"], request.getfixturevalue(case["source"])) for case in cases
    ]
    pool = ThreadPoolExecutor(4)
    yield {args: pool.submit(run_query, *args) for args in query_args}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name, source) -> pa.Table:
    return running[name, source].result()


@pytest.mark.parametrize("name", ["fct_trips", "stream_star_refresh"])
def test_fact_has_expected_keys_and_measures(name, source, result):
    assert sorted(result["trip_key"].to_pylist()) == list(range(1, result.num_rows + 1))
    assert_same_rows(
        result.drop_columns("trip_key"),
        run_reference_sql("fact_without_trip_key", source),
    )


@pytest.mark.parametrize("name", ["cast_failures"])
def test_all_cast_failures_are_reported(name, source, result):
    expected = run_reference_sql("cast_failures_without_values", source)
    assert_same_rows(result.drop_columns("raw_value"), expected)
