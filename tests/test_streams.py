"""Tests for streaming jobs under crashes, batch replays, and arbitrary file order and batching."""

from __future__ import annotations

import os
from datetime import date
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, collect_sorted
from tests.rows import (
    LEGACY_SCHEMA,
    to_legacy_row,
    make_feed_table,
    locations,
    raw,
    make_staged_df,
    trip,
    write_source,
)
from tripmart.models.fact import FACT_TABLE
from tripmart.models.staging import stage
from tripmart.plans.deliveries import DELIVERY
from tripmart.plans.refresh import landed_rows
from tripmart.sources.feeds import GREEN, YELLOW
from tripmart.sources.landing import Delivery
from tripmart.sources.queries import land_monthly_files
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming.dedup import BoundedDedup, Dedup
from tripmart.streaming.ingest import Ingest, chunk_deliveries
from tripmart.streaming.job import Arrivals
from tripmart.streaming.queries import stream_ingest, stream_star_refresh
from tripmart.streaming.replacements import LatestDeliveryDailyTotals
from tripmart.streaming.star import StarRefresh
from tripmart.streaming.totals import MonthlyRevenue, ZoneHourlyDemand

JANUARY, FEBRUARY, MARCH = (trip(f"2024-0{month}-10 10:00:00") for month in (1, 2, 3))


@pytest.fixture
def land(spark, landing):
    """Return a helper that lands green trips under the given file month."""

    def land_rows(file_month: str, *rows: dict) -> None:
        month_rows = [row | {"file_month": file_month} for row in rows]
        landing.land([(GREEN, raw(spark, GREEN, month_rows))])

    return land_rows


def test_rerun_without_new_files_appends_no_rows(spark, odd, out):
    assert (
        stream_ingest(spark, odd, out).count() == stream_ingest(spark, odd, out).count()
    )


def test_relanding_unchanged_months_adds_no_rows(spark, tmp_path, out):
    source = write_source(tmp_path, [JANUARY, JANUARY], [FEBRUARY])
    assert stream_ingest(spark, source, out).count() == 3
    land_monthly_files(spark, source, out)
    assert stream_ingest(spark, source, out).count() == 3


def test_month_is_replaced_once_when_its_files_span_batches(spark, landing, land, out):
    job = Ingest.below(out, Arrivals(landing, bytes_per_batch=1))
    land("2024-01", JANUARY, JANUARY)
    land("2024-02", FEBRUARY)
    job.catch_up()
    corrected = [JANUARY | {"tip_amount": tip} for tip in (1.0, 2.0, 3.0)]
    landing.land(
        [(GREEN, raw(spark, GREEN, corrected).repartitionByRange(3, "tip_amount"))]
    )
    job.catch_up()
    assert collect_sorted(job.rows(), "tip_amount") == [(0,), (1,), (2,), (3,)]


def test_stream_matches_batch_scan_for_float_counts_and_backfilled_archive(
    spark, landing, out
):
    job = Ingest.below(out, Arrivals(landing))
    fractional_row = FEBRUARY | {"passenger_count": 0.5}
    float_count_df = raw(spark, YELLOW, [fractional_row], passenger_count=pa.float64())
    landing.land([(YELLOW, raw(spark, YELLOW, [JANUARY])), (YELLOW, float_count_df)])
    job.catch_up()
    legacy_rows = [
        to_legacy_row(JANUARY, passenger_count=2.5),
        to_legacy_row(JANUARY, pickup="junk"),
    ]
    landing.backfill(YELLOW, raw(spark, YELLOW, legacy_rows, **LEGACY_SCHEMA))
    job.catch_up()
    assert_same_rows(job.rows(), landed_rows(landing))
    assert collect_sorted(job.rows(), "passenger_count") == [(1,), (1,), (1,), (3,)]


def test_multi_month_delivery_chunks_fit_in_one_batch():
    sizes = [3, 4, 5, 30, 1, 1, 1]
    deliveries = [
        Delivery(GREEN, f"2024-0{n}", 0, "", size) for n, size in enumerate(sizes, 1)
    ]
    chunk_sizes = [
        [delivery.size for delivery in chunk]
        for chunk in chunk_deliveries(deliveries, max_bytes=10)
    ]
    assert chunk_sizes == [[3, 4], [5], [30], [1, 1], [1]]


def test_ingests_file_with_old_mtime_and_int64_column(landing, land, out):
    job = Ingest.below(out, Arrivals(landing))
    land("2024-02", FEBRUARY)
    job.catch_up()
    external_file = Path(landing.root, "raw/green_tripdata/2024/01")
    pq.write_table(
        make_feed_table(GREEN, [JANUARY], file_month=None, vendorid=pa.int64()),
        external_file,
    )
    os.utime(external_file, (1e9, 1e9))
    job.catch_up()
    rows = collect_sorted(job.rows(), "file_month", "vendor_id")
    assert rows == [("2024-01", 1), ("2024-02", 1)]


def test_deduplicates_across_single_file_batches(landing, land, out):
    null_pickup_trip = JANUARY | {"pickup": None}
    land("2024-03", MARCH, JANUARY, null_pickup_trip)
    land("2024-01", JANUARY, MARCH)
    land("2024-02", null_pickup_trip)
    job = Dedup.below(out, Arrivals(landing, bytes_per_batch=1))
    job.catch_up()
    assert job.warehouse.release().batches[job.name] >= 2
    assert job.trips().count() == 3


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_on_crash_before_or_after_publish(
    spark, landing, land, out, monkeypatch, published
):
    job = MonthlyRevenue.below(out, Arrivals(landing), locations(spark))
    land("2024-01", JANUARY)
    job.catch_up()

    publish = Warehouse.publish if published else Mock()

    def publish_and_crash(*args) -> None:
        publish(*args)
        raise OSError("the machine is gone")

    land("2024-02", FEBRUARY, JANUARY, JANUARY | {"total_amount": 5.0})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "publish", publish_and_crash)
        job.catch_up()
    job.catch_up()
    assert collect_sorted(job.report()) == [(2024, 1, 0.0, 15.0), (2024, 2, 0.0, 10.0)]
    assert job.warehouse.release().number == 2


def test_stream_fails_on_rewound_checkpoint(spark, landing, out):
    job = Dedup.below(out, Arrivals(landing))
    job.apply_batch(make_staged_df(spark, [JANUARY]), 5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.apply_batch(make_staged_df(spark, [MARCH]), 0)


def test_demand_table_rewrites_only_changed_month_partitions(spark, landing, out):
    job = ZoneHourlyDemand.below(out, Arrivals(landing), locations(spark))
    job.apply_batch(make_staged_df(spark, [JANUARY, FEBRUARY]), 0)
    january_dir, february_dir = job.warehouse.release().tables[job.name].folders
    job.apply_batch(make_staged_df(spark, [MARCH, FEBRUARY | {"tip_amount": 1.0}]), 1)
    partition_dirs = job.warehouse.release().tables[job.name].folders
    assert january_dir in partition_dirs and february_dir not in partition_dirs
    assert [
        row[1] for row in collect_sorted(job.report(), "hour_start", "pickups")
    ] == [1, 2, 1]


def test_earlier_date_rekeys_stored_trips(spark, landing, out):
    job = StarRefresh.below(out, Arrivals(landing), locations(spark))
    columns = ("total_amount", "pickup_date_key", "payment_key")
    job.apply_batch(
        make_staged_df(spark, [MARCH | {"payment_type": 2, "total_amount": 30.0}]), 0
    )
    assert collect_sorted(job.warehouse.read(FACT_TABLE), *columns) == [(30, 1, 1)]
    job.apply_batch(make_staged_df(spark, [JANUARY]), 1)
    assert collect_sorted(job.warehouse.read(FACT_TABLE), *columns) == [
        (10, 1, 1),
        (30, 2, 2),
    ]


def test_batch_without_key_changes_does_not_rewrite_fact_files(spark, landing, out):
    job = StarRefresh.below(out, Arrivals(landing), locations(spark))
    job.apply_batch(make_staged_df(spark, [JANUARY]), 0)
    before = job.warehouse.release().tables
    job.apply_batch(make_staged_df(spark, [MARCH | {"trip_type": 2}, JANUARY]), 1)
    after = job.warehouse.release().tables
    assert set(before[FACT_TABLE].folders) < set(after[FACT_TABLE].folders)
    assert before["dim_time"] == after["dim_time"]
    keys = collect_sorted(
        job.warehouse.read(FACT_TABLE), "trip_key", "pickup_date_key", "trip_type_key"
    )
    assert keys == [(1, 1, None), (2, 2, 1)]


def test_bounded_dedup_retains_two_months_of_state_regardless_of_event_time(
    spark, landing, out
):
    job = BoundedDedup.below(out, Arrivals(landing))
    future_trip = trip("2098-01-01 00:00:00", file_month="2024-01")
    late_duplicate = FEBRUARY | {"file_month": "2024-03"}
    batches = [
        [JANUARY, future_trip, future_trip],
        [FEBRUARY],
        [MARCH],
        [late_duplicate],
    ]
    for batch_id, rows in enumerate(batches):
        job.apply_batch(make_staged_df(spark, rows), batch_id)
    state_df = job.warehouse.read("remembered_trips")
    assert collect_sorted(state_df, "shelf") == [("2024-02",), ("2024-03",)]
    assert collect_sorted(job.account().drop("taxi_type")) == [
        ("2024-01", 1, 0, 2),
        ("2024-02", 1, 0, 0),
        ("2024-03", 1, 1, 0),
    ]
    with pytest.raises(ValueError, match="later month"):
        job.apply_batch(make_staged_df(spark, [JANUARY]), len(batches))


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_totals_use_latest_delivery_regardless_of_order_and_batching(
    spark, landing, out, order
):
    removed_trip = trip("2024-01-01 01:00:00")
    duplicated_trip = trip("2024-01-31 23:00:00")
    initial_rows = [
        removed_trip,
        duplicated_trip,
        duplicated_trip | {"file_month": "2024-02"},
    ]
    batches = [
        (0, initial_rows),
        (2, [JANUARY]),
        (2, [JANUARY, JANUARY | {"total_amount": 5.0}]),
    ]
    job = LatestDeliveryDailyTotals.below(out, Arrivals(landing), locations(spark))
    for batch_id, (delivery_no, rows) in enumerate(batches[i] for i in order):
        delivery_df = raw(
            spark, GREEN, [row | {"delivery_no": delivery_no} for row in rows]
        )
        job.apply_batch(stage(delivery_df, GREEN, DELIVERY), batch_id)
    totals = collect_sorted(job.warehouse.read(job.name))
    assert totals == [(date(2024, 1, 10), 2, 15.0), (date(2024, 1, 31), 1, 10.0)]


def test_large_backlog_rekeys_stored_trips_only_once(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(
        "tripmart.sources.landing.Delivery",
        lambda *fields: Delivery(*fields[:-1], size=1 << 30),
    )
    descending_hour_trips = [
        trip(f"2024-0{month}-10 0{9 - month}:00:00") for month in range(1, 6)
    ]
    fact = stream_star_refresh(
        spark, write_source(tmp_path, descending_hour_trips), out
    )
    keys = collect_sorted(fact, "pickup_date_key", "pickup_time_key")
    assert keys == [(1, 9), (2, 7), (3, 5), (4, 3), (5, 1)]
    assert len(list(Path(out, "streams/star", FACT_TABLE).glob("version=*"))) == 2
