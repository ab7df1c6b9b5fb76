"""Tests that refreshes avoid redundant scans of the trips without changing the results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import locations, make_staged_df, trip, write_source
from tests.test_task_sizes import collect_stage_metrics
from tripmart.models import reports
from tripmart.models.dimensions import LOCATION_TABLE
from tripmart.models.fact import FACT_TABLE
from tripmart.models.views import TripViews
from tripmart.plans import dealing, queries, star
from tripmart.sources.feeds import YELLOW
from tripmart.storage.warehouse import Warehouse

TRIP_COUNT = 5000


@pytest.fixture(scope="module")
def busy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Source with many yellow trips, low-cardinality dimensions and a redelivered green month."""
    yellow = [
        trip(trip_distance=1.0 + i, seconds=1 + i % 10) for i in range(TRIP_COUNT)
    ]
    redeliveries = [trip(total_amount=25.0, delivery_no=1)]
    return write_source(tmp_path_factory.mktemp("busy"), yellow, [trip()], redeliveries)


@pytest.fixture(scope="module")
def busy_star(spark, busy, tmp_path_factory) -> dict[str, DataFrame]:
    out = str(tmp_path_factory.mktemp("mart"))
    queries.fct_trips(spark, busy, out)
    return Warehouse.below(spark, out).read_together(star.STAR_TABLES)


def test_green_redelivery_does_not_reprocess_yellow_feed(spark, busy, out, warehouse):
    stages = collect_stage_metrics(
        spark, lambda: queries.refresh_after_redelivery(spark, busy, out)
    )
    assert sum(stage.shuffleWriteRecords() >= TRIP_COUNT for stage in stages) == 1
    assert warehouse.read("monthly_revenue").collect() == [
        (2024, 1, 10.0 * TRIP_COUNT, 25.0)
    ]


@pytest.mark.parametrize(("old_ids", "new_ids"), [(4, 4), (3, 4), (4, 3)])
def test_reused_trips_match_full_rebuild(spark, warehouse, old_ids, new_ids):
    old_zones, zones = (
        locations(spark).filter(f"location_key <= {n}") for n in (old_ids, new_ids)
    )
    rows = [
        trip(),
        trip(file_month="2024-02"),
        trip(pickup=None),
        trip(pulocationid=None),
    ]
    yellow = make_staged_df(spark, [*rows, trip(dolocationid=4)], YELLOW)
    before = yellow.union(make_staged_df(spark, [*rows, trip("2023-12-01 10:00:00")]))
    # There are no published trips to reuse yet.
    first = star.write_valid_trips(warehouse, before, old_zones, [YELLOW])
    warehouse.publish([first, warehouse.write(LOCATION_TABLE, old_zones)])

    after = yellow.union(make_staged_df(spark, rows[1:]))
    second = star.write_valid_trips(warehouse, after, zones, [YELLOW])
    rebuilt = star.write_valid_trips(warehouse, after, zones)
    assert_same_rows(warehouse.load(second), warehouse.load(rebuilt))
    assert set(first.folders).isdisjoint(second.folders) == (old_ids != new_ids)


def test_repartition_by_month_plans_partitions_in_one_scan(spark, busy):
    staged_df = TripViews(spark, busy).staged_rows
    stages = collect_stage_metrics(
        spark, lambda: dealing.repartition_by_month(staged_df, staged_df)
    )
    assert sum(stage.inputRecords() for stage in stages) == staged_df.count()


@pytest.mark.parametrize("hot", [trip(), trip(pickup=None, dropoff=None)])
def test_repartition_by_month_deduplicates_only_hot_keys(spark, monkeypatch, hot):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 1000)
    other_rows = [trip("2024-02-01 00:00:00", 1 + i) for i in range(300)] + [
        trip(pickup=None)
    ]
    staged_df = make_staged_df(spark, other_rows * 2 + [hot] * 1000)
    repartitioned_df = dealing.repartition_by_month(staged_df, staged_df)
    assert_same_rows(
        repartitioned_df.drop(dealing.TASK),
        make_staged_df(spark, other_rows * 2 + [hot]),
    )
    assert repartitioned_df.distinct().count() == len(other_rows) + 1
    assert dealing.repartition_by_month(
        staged_df.limit(0), staged_df.limit(0)
    ).isEmpty()


def test_hour_and_zone_reports_share_one_fact_scan(spark, busy_star, warehouse):
    stages = collect_stage_metrics(
        spark, lambda: star.write_reports(warehouse, busy_star)
    )
    # The second scan aggregates revenue.
    assert (
        2 * TRIP_COUNT
        < sum(stage.inputRecords() for stage in stages)
        < 2.1 * TRIP_COUNT
    )


@pytest.mark.parametrize("facts", [300, 0])
def test_shared_scan_reports_match_individually_built_reports(
    busy_star, warehouse, facts
):
    null_intervals = zip(
        ("pickup_date_key", "pickup_time_key", "pickup_location_key"), (2, 3, 5)
    )
    nullable_keys = {
        name: F.when(F.col("trip_key") % n > 0, F.col(name))
        for name, n in null_intervals
    }
    fact = (
        busy_star[FACT_TABLE]
        .filter(F.col("trip_key") <= facts)
        .withColumns(nullable_keys)
    )
    tables = busy_star | {FACT_TABLE: fact.union(fact)}
    written = warehouse.load_all(star.write_reports(warehouse, tables))
    for name, report in reports.build_star_reports(tables).items():
        assert_same_rows(written[name], report)


def test_reports_do_not_broadcast_large_time_dimension(
    busy_star, warehouse, monkeypatch
):
    monkeypatch.setattr(star, "is_small", lambda table: False)
    monkeypatch.setattr(
        star, "pickup_counts", lambda tables: pytest.fail("times were broadcast")
    )
    written = warehouse.load_all(star.write_reports(warehouse, busy_star))
    assert written["peak_hours"].collect() == [(10, TRIP_COUNT, 1)]
