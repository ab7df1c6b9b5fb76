"""Tests for task memory, partition sizes and shuffle volume in an untuned Spark session."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import takewhile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.rows import make_staged_df, trip, write_source
from tripmart import session
from tripmart.catalog import all_queries
from tripmart.models.trips import valid_rows
from tripmart.models.views import TripViews
from tripmart.plans import dealing, incremental
from tripmart.plans.trip_store import TripStore

TRIP_COUNT = 20_000


@pytest.fixture
def plain(spark: SparkSession) -> SparkSession:
    return spark.newSession()


@pytest.fixture
def narrow(plain: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """Session that defaults to one partition, with a per-task byte limit far too small for `many`."""
    monkeypatch.setattr(session, "TRIP_BYTES_PER_TASK", 32 << 10, raising=False)
    plain.conf.set("spark.sql.files.minPartitionNum", 1)
    plain.conf.set("spark.sql.shuffle.partitions", 1)
    plain.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return plain


@pytest.fixture(scope="module")
def many(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Source with distinct yellow trips in a single Parquet file with small row groups."""
    rows = [trip(seconds=1 + i) for i in range(TRIP_COUNT)]
    source_dir = write_source(tmp_path_factory.mktemp("many"), rows)
    path = f"{source_dir}/yellow_tripdata.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=500)
    return source_dir


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return metrics for the Spark stages it submits from any thread."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return (stages.apply(i) for i in range(stages.size()))

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    action()
    return list(
        takewhile(
            lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
        )
    )


def peak_write_memory(spark: SparkSession, query_name: str, source: str) -> int:
    """Return the highest peak execution memory among the query's write stages."""
    stages = collect_stage_metrics(
        spark, lambda: all_queries()[query_name](spark, source)
    )
    return max(stage.peakExecutionMemory() for stage in stages if stage.outputRecords())


def max_rows_per_merge_task(spark: SparkSession, query_name: str, source: str) -> float:
    """Return the highest average rows read per task among stages that use execution memory."""
    stages = collect_stage_metrics(
        spark, lambda: all_queries()[query_name](spark, source).toArrow()
    )
    return max(
        (stage.inputRecords() + stage.shuffleReadRecords()) / stage.numTasks()
        for stage in stages
        if stage.peakExecutionMemory()
    )


def test_stream_ingest_writes_without_buffering(plain, odd):
    assert peak_write_memory(plain, "stream_ingest", odd) == 0


def test_stream_mixed_layouts_writes_without_buffering(plain, odd):
    assert peak_write_memory(plain, "stream_mixed_layouts", odd) == 0


def test_monthly_files_are_landed_without_buffering(plain, odd):
    assert peak_write_memory(plain, "land_monthly_files", odd) == 0


def test_extensionless_files_are_landed_without_buffering(plain, odd):
    assert peak_write_memory(plain, "scan_yellow", odd) == 0


def test_load_reconciliation_has_bounded_task_size(narrow, many):
    assert max_rows_per_merge_task(narrow, "load_reconciliation", many) < TRIP_COUNT / 4


def test_archive_backfill_has_bounded_task_size(narrow, many):
    assert (
        max_rows_per_merge_task(narrow, "backfill_archive_months", many)
        < TRIP_COUNT / 4
    )


def test_duplicate_count_has_bounded_task_size(narrow, many):
    assert max_rows_per_merge_task(narrow, "duplicate_trips", many) < TRIP_COUNT / 4


def test_deduplication_has_bounded_task_size(narrow, many):
    assert max_rows_per_merge_task(narrow, "all_trips", many) < TRIP_COUNT / 4


def test_trip_store_shuffles_each_trip_once(plain, many, warehouse):
    store = TripStore(warehouse, "trips", valid_rows)
    staged_df = TripViews(plain, many).staged_rows
    stages = collect_stage_metrics(plain, lambda: store.write_unseen(staged_df, None))
    assert (
        TRIP_COUNT
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < 1.1 * TRIP_COUNT
    )


def test_trip_store_limits_file_count_and_avoids_hot_key_skew(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tripmart.plans.dealing.ROWS_PER_TASK", 500)
    months = [f"2024-0{month}-11 00:00:00" for month in range(1, 7)]
    trips = [trip(start, 1 + i) for start in months for i in range(200)]
    store = TripStore(warehouse, "trips", valid_rows)
    staged_df = make_staged_df(spark, trips + [trip()] * 2800)
    stages = collect_stage_metrics(
        spark, lambda: warehouse.publish([store.write_unseen(staged_df, None)])
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2800
    stored_df, task_count = warehouse.read("trips"), 8
    assert stored_df.count() == len(trips) + 1
    assert task_count <= len(stored_df.inputFiles()) < task_count + len(months)


def test_duplicates_with_nulls_and_signed_zeros_share_a_partition(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tripmart.plans.dealing.ROWS_PER_TASK", 10)
    trips = [trip(seconds=1 + i, fare_amount=float("nan")) for i in range(20)]
    trips += [row | {"pickup": None} for row in trips]
    staged_df = make_staged_df(
        spark, [row | {"tip_amount": zero} for row in trips for zero in (0.0, -0.0)]
    )
    version = TripStore(warehouse, "trips", lambda df: df).write_unseen(staged_df, None)
    assert warehouse.load(version).count() == len(trips)


@pytest.mark.parametrize(
    ("months", "files", "in_place"),
    [(4, 4, True), (4, 2, True), (4, 1, False), (25, 25, False)],
)
def test_monthly_loads_copies_source_only_for_mixed_files_or_many_months(
    spark, out, months, files, in_place
):
    file_months = [f"{2020 + i // 12}-{1 + i % 12:02d}" for i in range(months)]
    staged_df = make_staged_df(
        spark, [trip(f"{month}-11 00:00:00") for month in file_months]
    )
    staged_df.coalesce(1).write.option("maxRecordsPerFile", months // files).parquet(
        out
    )
    read_session = spark.newSession()
    read_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    with incremental.monthly_loads(read_session.read.parquet(out)) as loads:
        assert [load[:2] for load in loads] == [
            (month, ["green"]) for month in file_months
        ]
        assert [row.file_month for row in loads[1].rows.collect()] == [file_months[1]]
        assert {out in path for path in loads[1].rows.inputFiles()} == {in_place}


def test_new_month_is_shuffled_once_and_deduplicated_against_out_of_month_trips(
    plain, many, warehouse
):
    store = TripStore(warehouse, "trips", valid_rows)
    staged_df = TripViews(plain, many).staged_rows
    existing = store.write_unseen(
        staged_df.limit(1).replace("2024-01", "2020-01"), None
    )
    stages = collect_stage_metrics(
        plain, lambda: warehouse.publish([store.write_unseen(staged_df, existing)])
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * TRIP_COUNT
    assert warehouse.read("trips").count() == TRIP_COUNT - 1


def test_partition_count_rounds_up_to_multiple_of_cores(plain, many, monkeypatch):
    cores = plain.sparkContext.defaultParallelism
    staged_df = TripViews(plain, many).staged_rows
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", TRIP_COUNT // cores - 1)
    monkeypatch.setattr(dealing, "_MIN_ROWS_PER_TASK", 10)
    assert (
        dealing.repartition_by_month(staged_df, staged_df).rdd.getNumPartitions()
        == 2 * cores
    )


def test_incremental_load_extracts_dates_and_codes_in_one_scan(plain, many, warehouse):
    views = TripViews(plain, many)
    load = incremental.MonthlyLoad("2024-01", ["yellow"], views.staged_rows)
    stages = collect_stage_metrics(
        plain, lambda: incremental.append_to_star(warehouse, load, views.locations)
    )
    # Three scans store the trips, two extract dimension members, and two write the fact table.
    assert sum(stage.inputRecords() == TRIP_COUNT for stage in stages) <= 7
