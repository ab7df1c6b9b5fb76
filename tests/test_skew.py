"""Tests that hot keys do not skew partitions, even with AQE and auto broadcast joins disabled."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import trip, write_source
from tripmart.models.fact import build_fact
from tripmart.models.trips import VALID_TRIPS_TABLE, flag_known_zones
from tripmart.models.views import TripViews
from tripmart.plans.queries import fct_trips
from tripmart.plans.star import STAR_TABLES
from tripmart.storage.warehouse import Warehouse

ROWS_PER_THIRD = 1000
TASK_COUNT = 12


@pytest.fixture(scope="module")
def static(spark: SparkSession) -> SparkSession:
    """Session without AQE or auto broadcasts that splits even small files into many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", TASK_COUNT)
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    return session


@pytest.fixture(scope="module")
def skewed(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Single-route source in equal thirds: exact duplicates, same pickup time, same dropoff time."""
    rng = random.Random(6)
    hot_time = datetime(2024, 1, 10, 10, 0, 0, 500_000)
    offsets = [timedelta(seconds=rng.uniform(1, 3600)) for _ in range(ROWS_PER_THIRD)]
    rows = [trip()] * ROWS_PER_THIRD
    rows += [trip(pickup=hot_time, dropoff=hot_time + offset) for offset in offsets]
    rows += [trip(pickup=hot_time - offset, dropoff=hot_time) for offset in offsets]
    return write_source(tmp_path_factory.mktemp("skewed"), rows)


def max_partition_rows(df: DataFrame) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_zone_lookup_join_avoids_skew_on_hot_zone(static, skewed):
    views = TripViews(static, skewed)
    assert max_partition_rows(views.fact_rows) < ROWS_PER_THIRD / 2
    assert (
        max_partition_rows(flag_known_zones(views.valid_trips, views.locations))
        < ROWS_PER_THIRD / 2
    )


def test_large_time_dimension_join_avoids_skew_on_hot_time(static, skewed, out):
    fct_trips(static, skewed, out)
    tables = Warehouse.below(static, out).read_together(
        [VALID_TRIPS_TABLE, *STAR_TABLES]
    )
    fact = build_fact(
        tables[VALID_TRIPS_TABLE], tables, max_time_bytes=0, max_busy_times=100
    )
    assert max_partition_rows(fact) < ROWS_PER_THIRD / 2
    assert_same_rows(
        fact.drop("trip_key", "shelf"),
        run_reference_sql("fact_without_trip_key", skewed),
    )
