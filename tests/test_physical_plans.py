"""Check physical plans for optimizations that matter at scale but are visible on small inputs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows, run_reference_sql
from tripmart.catalog import all_queries
from tripmart.models import reports
from tripmart.models.dimensions import TIME
from tripmart.models.fact import build_fact
from tripmart.models.trips import VALID_TRIPS_TABLE
from tripmart.models.views import TripViews
from tripmart.plans.star import STAR_TABLES
from tripmart.session import (
    MAX_SHUFFLE_PARTITIONS,
    shuffle_partitions,
    apply_default_settings,
)
from tripmart.sources import records
from tripmart.storage.warehouse import Warehouse


def plan_nodes(df: DataFrame, prefix: str = "") -> list[str]:
    """Return the descriptions of the physical operators whose name starts with `prefix`."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    nodes = re.split(r"\n\n+\(\d+\) ", explain_output.getvalue())[1:]
    return [node for node in nodes if node.startswith(prefix)]


def trip_shuffles(df: DataFrame) -> list[str]:
    """Return the shuffles of full trip rows, identified by a column that no aggregate includes."""
    return [node for node in plan_nodes(df, "Exchange") if "mta_tax" in node]


@pytest.fixture(scope="module")
def published(spark, odd, tmp_path_factory) -> Warehouse:
    """Return a warehouse with the star schema built from the edge-case dataset."""
    output_dir = str(tmp_path_factory.mktemp("mart"))
    all_queries()["fct_trips"](spark, odd, output_dir)
    return Warehouse.below(spark, output_dir)


def test_validation_filters_are_pushed_down_and_flag_column_is_pruned(spark, sample):
    scans = plan_nodes(TripViews(spark, sample).valid_trips, "Scan")
    assert len(scans) == 2
    for scan in scans:
        assert (
            "In(vendorid, [1,2])" in scan and "GreaterThan(passenger_count,0)" in scan
        )
        assert "store_and_fwd_flag" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "all_trips",
        "duplicate_trips",
        "load_reconciliation",
        "redelivery_diff",
        "revenue_rollup",
        "reversed_charges",
        "route_duration_stats",
        "trips_in_progress",
        "zone_month_ranking",
    ],
)
def test_trips_are_shuffled_once_and_never_sorted(spark, sample, name):
    result_df = all_queries()[name](spark, sample)
    [shuffle] = trip_shuffles(result_df)
    assert "hashpartitioning(pu_timestamp" in shuffle
    for operator in ("Sort", "ObjectHashAggregate", "Window", "BroadcastExchange"):
        assert not any("mta_tax" in node for node in plan_nodes(result_df, operator))
    assert not plan_nodes(result_df, "CartesianProduct") + plan_nodes(
        result_df, "BroadcastNestedLoop"
    )


def test_time_dimension_avoids_trip_deduplication_and_single_partition_numbering(
    spark, sample
):
    times_df = TIME.build(TripViews(spark, sample).valid_rows)
    assert not trip_shuffles(times_df)
    [exchange] = [
        node for node in plan_nodes(times_df, "Exchange") if "SinglePartition" in node
    ]
    assert "member" not in exchange


def test_fact_build_avoids_trip_shuffle_and_reports_prune_columns(published):
    tables = published.read_together([VALID_TRIPS_TABLE, *STAR_TABLES])
    assert not trip_shuffles(build_fact(tables[VALID_TRIPS_TABLE], tables))
    for report_df in reports.build_star_reports(tables).values():
        [scan] = [
            node for node in plan_nodes(report_df, "Scan") if "/fct_trips/" in node
        ]
        columns_read = re.search(r"ReadSchema: struct<(.*)>", scan)[1].split(",")
        assert len(columns_read) in (1, 2)


def test_fact_build_scans_each_trip_once_with_large_time_dimension(published):
    tables = published.read_together([VALID_TRIPS_TABLE, *STAR_TABLES])
    fact_df = build_fact(tables[VALID_TRIPS_TABLE], tables, max_time_bytes=0)
    scans = [node for node in plan_nodes(fact_df, "Scan") if "mta_tax" in node]
    filter_negations = [
        re.search(r"PartitionFilters: .*, (NOT )?has_fraction", scan)[1]
        for scan in scans
    ]
    assert filter_negations == ["NOT ", None]


@pytest.mark.parametrize(
    "name", ["revenue_rollup", "trip_type_mix", "zone_counts", "total_amount_mismatch"]
)
def test_queries_on_published_star_schema_skip_deduplication(
    spark, odd, published, name
):
    result_df = all_queries()[name](
        spark, "no source is needed", warehouse=published.root
    )
    assert not trip_shuffles(result_df)
    assert_same_rows(result_df, run_reference_sql(name, odd))


@pytest.mark.parametrize("job", [records.type_records, records.failing_records])
def test_payloads_are_parsed_once_and_not_shuffled(spark, sample, job):
    result_df = job(TripViews(spark, sample).source.records())
    assert "".join(plan_nodes(result_df)).count("regexp_extract_all(CASE") == 1
    assert not plan_nodes(result_df, "Exchange")


def test_default_settings_do_not_override_cluster_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.minPartitionNum"
    apply_default_settings(
        session, {"spark.sql.shuffle.partitions": 999, config_key: 3}
    )
    assert (
        session.conf.get("spark.sql.shuffle.partitions"),
        session.conf.get(config_key),
    ) == ("8", "3")


def test_shuffle_partitions_scale_with_input_size():
    assert shuffle_partitions(10**6, cores=8) == 8
    assert shuffle_partitions(1 << 40, cores=4000) == 16_384
    assert shuffle_partitions(10**14, cores=4000) == MAX_SHUFFLE_PARTITIONS
