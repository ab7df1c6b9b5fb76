"""End-to-end load tests: reruns, failure recovery and incremental monthly loads."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tests.compare import assert_same_rows, run_reference_sql, collect_sorted
from tests.rows import locations, payload, make_staged_df, trip, write_source
from tripmart.catalog import specification
from tripmart.models.dimensions import DATE, LOCATION_TABLE
from tripmart.models.fact import FACT_TABLE
from tripmart.models.queries import dim_date
from tripmart.models.trips import TRIP_COLUMNS, valid_rows
from tripmart.operators.sifting import BLOOM_FILTER_CAPACITY
from tripmart.plans import incremental, queries, refresh, steps, zone_editions
from tripmart.plans.listings import audit_keys
from tripmart.plans.merging import MERGED_TRIPS_TABLE
from tripmart.plans.star import STAR_TABLES, refresh_reports
from tripmart.plans.trip_store import TripStore
from tripmart.sources.feeds import YELLOW
from tripmart.sources.published import open_source
from tripmart.storage.files import FileStore


def test_full_run_overwrites_previous_run_and_registers_every_model(
    spark, odd, tmp_path, out
):
    queries.elt_full_run(
        spark, write_source(tmp_path, [trip("2024-01-02 03:04:05")]), out
    )
    run_summary = queries.elt_full_run(spark, odd, out).toArrow()
    assert_same_rows(run_summary, run_reference_sql("elt_full_run", odd))
    for model in filter(specification, run_summary["model"].to_pylist()):
        assert_same_rows(spark.table(model), run_reference_sql(model, odd))
    assert collect_sorted(spark.table("dim_taxi_type")) == [(1, "green"), (2, "yellow")]


def test_failed_run_publishes_nothing_and_can_be_resumed(
    spark, tmp_path, out, warehouse, monkeypatch
):
    source = write_source(tmp_path / "first", [trip()])
    failing_write = Mock(side_effect=OSError)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "write_reports", failing_write)
        patch.setattr(steps, "time", Mock())
        queries.elt_full_run(spark, source, out)
    assert failing_write.call_count == 2
    assert not warehouse.release().tables

    updated_source = write_source(tmp_path / "second", [trip(total_amount=99.0)])
    queries.elt_full_run(spark, updated_source, out, resume=True)
    assert collect_sorted(warehouse.read("monthly_revenue")) == [(2024, 1, 10.0, 0.0)]
    assert not warehouse.retired_folders()


def test_standalone_dimension_build_leaves_star_schema_unchanged(
    spark, tmp_path, out, warehouse
):
    march_trip = trip("2024-03-10 10:00:00")
    queries.fct_trips(spark, write_source(tmp_path / "first", [march_trip]), out)
    dim_date(spark, write_source(tmp_path / "second", [trip(), march_trip]), out)
    refresh_reports(warehouse)
    assert collect_sorted(warehouse.read("monthly_revenue")) == [(2024, 3, 10.0, 0.0)]


def test_key_audit_detects_orphaned_foreign_keys(spark, tmp_path, out, warehouse):
    queries.fct_trips(spark, write_source(tmp_path, [trip("2024-01-10 23:59:00")]), out)
    tables = warehouse.read_together(STAR_TABLES)
    tables[DATE.table] = tables[DATE.table].filter("date_key = 1")
    orphans_df = audit_keys(tables).filter("orphan_keys > 0")
    assert collect_sorted(orphans_df, "key_column", "orphan_keys") == [
        ("dropoff_date_key", 1)
    ]


def test_incremental_merge_is_idempotent(spark, odd, out, warehouse):
    queries.incremental_month_merge(spark, odd, out)
    rerun_df = queries.incremental_month_merge(spark, odd, out)
    assert rerun_df.filter("inserted > 0 OR already_present != valid_trips").isEmpty()
    merged_df = warehouse.read(MERGED_TRIPS_TABLE).select(*TRIP_COLUMNS)
    assert_same_rows(merged_df, run_reference_sql("filtered_trips", odd))


@pytest.mark.parametrize("length", [4, 12])
def test_monthly_loads_read_only_their_partition_and_clean_up_temp_files(spark, length):
    months = [f"2023-{month:02d}" for month in range(1, length + 1)]
    staged_df = make_staged_df(
        spark, [trip(f"{month}-01 00:00:00") for month in reversed(months)]
    )
    with incremental.monthly_loads(staged_df) as loads:
        for load, month in zip(loads, months, strict=True):
            [temp_file] = load.rows.inputFiles()
            assert f"file_month={month}/" in temp_file and collect_sorted(
                load.rows, "file_month"
            ) == [(month,)]
    assert not FileStore(spark, temp_file).exists(temp_file)


@pytest.mark.parametrize("limit", [BLOOM_FILTER_CAPACITY, 2, 0])
def test_deduplicates_against_existing_rows_in_any_partition(spark, warehouse, limit):
    store = TripStore(warehouse, "trips", valid_rows, filter_capacity=limit)
    days = ("2019-05-05", "2023-12-31", "2024-01-10", "2024-03-10")
    first_batch = [trip(f"{day} 10:00:00", file_month="2024-01") for day in days]
    stored = store.write_unseen(make_staged_df(spark, first_batch), None)
    second_batch = [
        row | {"file_month": "2024-03", "tip_amount": tip}
        for row in first_batch
        for tip in (0, 1)
    ]
    inserted_df = warehouse.load(
        store.write_unseen(make_staged_df(spark, second_batch), stored)
    )
    partitions = ("2024-03", "strays-2019", "strays-2023", "strays-2024")
    assert collect_sorted(inserted_df, "shelf", "tip_amount") == [
        (partition, 1) for partition in partitions
    ]


@pytest.mark.parametrize("history", [200, 2000])
def test_duplicate_candidates_do_not_grow_with_history_size(spark, warehouse, history):
    store = TripStore(warehouse, "trips", valid_rows)
    days = ("2009-01-01", "2024-01-10", "2002-02-02")
    rows = [
        trip(day, 1 + i, file_month="2024-01") for i in range(history) for day in days
    ]
    stored = store.write_unseen(make_staged_df(spark, rows), None)
    candidates_df = store.possible_originals(make_staged_df(spark, rows[:2]), stored)
    assert candidates_df.count() == 2
    assert not any("strays-2002" in path for path in candidates_df.inputFiles())


def test_monthly_append_preserves_existing_rows_and_surrogate_keys(spark, warehouse):
    rows = [trip(), trip(file_month="2024-02", dolocationid=77)]
    rows += [
        trip(file_month="2024-03"),
        trip("2024-01-05 09:00:00", file_month="2024-03"),
    ]

    def append_batch(batch: list[dict]) -> None:
        with incremental.monthly_loads(make_staged_df(spark, batch)) as loads:
            for load in loads:
                incremental.append_to_star(warehouse, load, locations(spark))

    append_batch(rows[:1])
    before = warehouse.release()
    append_batch(rows[1:])
    after = warehouse.release()

    for name, table in before.tables.items():
        assert set(table.folders) <= set(after.tables[name].folders)
    assert collect_sorted(warehouse.read(DATE.table), "date_key", "day") == [
        (1, 10),
        (2, 5),
    ]
    keys = ("trip_key", "pickup_date_key", "pickup_time_key", "vendor_key")
    assert collect_sorted(warehouse.read(FACT_TABLE), *keys) == [
        (1, 1, 1, 1),
        (2, 2, 3, 1),
    ]

    append_batch(rows[:1])
    assert warehouse.release() == after


def test_json_records_are_loaded_alongside_landed_months(spark, tmp_path, out, landing):
    june_payloads = [
        payload(YELLOW, row) for row in (trip("2024-06-01 12:00:00"), trip())
    ]
    records = [("raw/yellow_tripdata/2024/06", text) for text in (*june_payloads, None)]
    source = write_source(tmp_path, [trip()], records=records)
    landing.land(open_source(spark, source).originals())
    reconciliation_df = queries.land_typed_records(spark, source, out)
    columns = ("file_month", "raw_rows", "repeated_rows", "invalid_trips", "fact_trips")
    assert collect_sorted(reconciliation_df, *columns) == [
        ("2024-01", 1, 0, 0, 1),
        ("2024-06", 3, 1, 1, 1),
    ]


def test_new_zone_impact_counts_only_trips_with_both_zones_known(spark, tmp_path):
    rows = [trip(), trip(dolocationid=77), trip(pulocationid=78, dolocationid=77)]
    lines = ["header", "1,North,Renamed,Boro Zone", "77,North,New,Boro Zone"]
    impact_df = queries.zone_edition_impact(
        spark, write_source(tmp_path, rows, zone_lines=lines)
    )
    assert collect_sorted(impact_df) == [
        (1, "updated", "Zone 1", "Renamed", 2, 1, 10.0),
        (77, "inserted", None, "New", 1, 1, 10.0),
    ]


def test_zone_lookup_upsert_is_idempotent(spark, odd, out, models):
    first_run_df = queries.upsert_zone_lookup(spark, odd, out)
    rerun_df = zone_editions.apply_edition(models, open_source(spark, odd).zone_lines())
    assert set(collect_sorted(rerun_df, "change_type")) == {("kept",), ("unchanged",)}
    assert_same_rows(models.read(LOCATION_TABLE), first_run_df.drop("change_type"))
