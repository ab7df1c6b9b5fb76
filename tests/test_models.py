"""Edge-case tests for the data models, with explicit expected rows."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, collect_sorted
from tests.rows import make_staged_df, trip, write_source
from tripmart.analytics.queries import trips_wide_export
from tripmart.catalog import all_queries
from tripmart.models import dimensions, queries, trips
from tripmart.models.fact import FACT_TABLE, build_fact, read_facts_for_month
from tripmart.models.trips import VALID_TRIPS_TABLE
from tripmart.plans.queries import fct_trips
from tripmart.plans.star import STAR_TABLES


def test_deduplicates_within_but_not_across_taxi_types(spark, tmp_path):
    duplicates = [
        trip(),
        trip(file_month="2024-02"),
        trip(store_and_fwd_flag="Y"),
        trip(extra=-0.0),
    ]
    source = write_source(
        tmp_path, duplicates, [*duplicates, trip(congestion_surcharge=-2.75)]
    )
    assert collect_sorted(queries.all_trips(spark, source), "taxi_type") == [
        ("green",),
        ("yellow",),
    ]


def test_nan_passes_filter_even_though_parquet_statistics_omit_it(spark, tmp_path):
    rows = [
        trip(fare_amount=-1.0, tip_amount=-1.0),
        trip(fare_amount=math.nan, tip_amount=-0.0),
    ]
    assert queries.filtered_trips(spark, write_source(tmp_path, rows)).count() == 1


def test_date_dimension_uses_iso_weeks_at_year_end(spark):
    dates_df = dimensions.DATE.build(
        make_staged_df(spark, [trip("2024-12-29 23:59:00")])
    )
    assert collect_sorted(dates_df) == [
        (1, date(2024, 12, 29), 2024, 4, 12, "Dec", 52, 29, "Sun"),
        (2, date(2024, 12, 30), 2024, 4, 12, "Dec", 1, 30, "Mon"),
    ]


def test_time_dimension_distinguishes_fractional_seconds(spark):
    times_df = dimensions.TIME.build(
        make_staged_df(spark, [trip("2024-03-10 02:30:00", seconds=0.25)])
    )
    assert collect_sorted(times_df) == [
        (1, "02:30:00.000000", 2, 30, 0, "night"),
        (2, "02:30:00.250000", 2, 30, 0, "night"),
    ]


def test_surrogate_keys_are_assigned_only_to_codes_from_valid_trips(spark):
    staged_df = make_staged_df(
        spark, [trip(payment_type=2), trip(payment_type=4), trip(seconds=0)]
    )
    payments_df = dimensions.PAYMENT.build(trips.valid_rows(staged_df))
    assert collect_sorted(payments_df) == [(1, 2, "Cash"), (2, 4, "Dispute")]


def test_null_trip_type_sorts_last_and_is_never_referenced_by_fact(
    spark, tmp_path, out, warehouse
):
    green_trips = [trip(trip_type=9), trip(trip_type=2, pulocationid=77)]
    fact_df = fct_trips(spark, write_source(tmp_path, [trip()], green_trips), out)
    assert collect_sorted(fact_df, "taxi_type_key", "trip_type_key") == [
        (1, 2),
        (2, None),
    ]
    expected = [(1, 2, "Dispatch"), (2, 9, None), (3, None, None)]
    assert collect_sorted(warehouse.read(dimensions.TRIP_TYPE.table)) == expected


def test_fact_is_unchanged_when_time_dimension_exceeds_broadcast_limit(
    spark, odd, out, warehouse
):
    fct_trips(spark, odd, out)
    tables = warehouse.read_together([VALID_TRIPS_TABLE, *STAR_TABLES])
    split_join_df = build_fact(
        tables[VALID_TRIPS_TABLE], tables, max_time_bytes=0, max_busy_times=10
    )
    assert_same_rows(split_join_df.drop("shelf"), tables[FACT_TABLE])


def test_single_month_read_prunes_other_month_partitions(
    spark, tmp_path, out, warehouse
):
    rows = [trip(f"2024-0{month}-10", total_amount=month) for month in (1, 2, 3)]
    rows += [
        trip("2024-02-11", file_month="2024-04"),
        trip("2009-01-01", file_month="2024-02"),
    ]
    fact_df = fct_trips(spark, write_source(tmp_path, rows), out)
    assert collect_sorted(fact_df, "trip_key") == [(key,) for key in range(1, 6)]
    february_df = read_facts_for_month(warehouse, "2024-02")
    assert collect_sorted(february_df, "total_amount") == [(2,), (10,)]
    partitions = {
        path.split("/")[-2] for path in february_df.inputFiles() if FACT_TABLE in path
    }
    assert partitions == {"shelf=2024-02", "shelf=strays"}


def test_top_zones_breaks_ties_by_name_with_nulls_last(spark, tmp_path):
    names = [None, '"b"', '"B"', '""', '"z"', "z"]
    zones = [(zone_id, None, name, None) for zone_id, name in enumerate(names)]
    source = write_source(
        tmp_path, green=[trip(pulocationid=n) for n in range(6)], zones=zones
    )
    report = queries.top_green_zones(spark, source).drop("taxi_type").collect()
    assert report == [("z", 2), ("", 1), ("B", 1), ("b", 1), (None, 1)]


@pytest.mark.parametrize("name", ["dim_date", "monthly_revenue", "peak_hours"])
def test_results_are_sorted_by_leading_columns(spark, odd, name):
    result_df = all_queries()[name](spark, odd)
    sort_columns = result_df.columns[:2]
    assert [row[:2] for row in result_df.collect()] == collect_sorted(
        result_df, *sort_columns
    )


@pytest.mark.parametrize(
    "name",
    [
        "stg_yellow",
        "stg_green",
        "all_trips",
        "filtered_trips",
        "combined_dates",
        "combined_times",
    ],
)
def test_staging_and_intermediate_models_are_views(spark, odd, name):
    assert all_queries()[name](spark, odd).sameSemantics(spark.table(name))


@pytest.mark.parametrize(
    "name, home, table",
    [
        ("dim_vendors", "models", "dim_vendors"),
        ("dim_location", "models", "dim_location"),
        ("top_yellow_zones", "models", "top_yellow_zones"),
        ("rejected_trips", "warehouse", "rejected_trips"),
        ("source_quality_tests", "warehouse", "source_test_results"),
    ],
)
def test_tables_are_fully_overwritten(
    spark, odd, tmp_path, out, request, name, home, table
):
    query = all_queries()[name]
    small_source = write_source(tmp_path, [trip(), trip(seconds=0)])
    query(spark, odd, out)
    query(spark, small_source, out)
    assert_same_rows(
        request.getfixturevalue(home).read(table), query(spark, small_source)
    )


def test_export_removes_stale_partitions(spark, odd, tmp_path, out):
    trips_wide_export(spark, odd, out)
    assert trips_wide_export(spark, write_source(tmp_path, [trip()]), out).count() == 1
    export_dir = Path(out, "export", "trips_wide")
    assert list(export_dir.glob("*=*/*=*")) == [
        export_dir / "taxi_type=yellow" / "pickup_month=2024-01"
    ]
