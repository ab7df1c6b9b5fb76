"""Test the generic DataFrame operators against brute-force reference results."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import exact_shortest_paths, exact_pagerank
from tests.compare import collect_sorted
from tripmart.operators import graphs
from tripmart.operators.intervals import hourly_peak_overlap
from tripmart.operators.numbering import (
    MAX_BROADCAST_FILES,
    number_stored_rows,
    running_totals,
)
from tripmart.operators.quantiles import histogram_with_percentiles, sketched_quantiles
from tripmart.operators.sifting import apply_bloom_filter
from tripmart.operators.upserts import add_totals, upsert_rows
from tripmart.session import create_local_dataframe
from tripmart.storage.scratch import materialize

EDGE_COLUMNS = "source bigint, target bigint, weight bigint"


def test_running_totals_accumulate_across_buckets(spark):
    values = random.Random(1).sample(range(-500, 500), 300)
    df = create_local_dataframe(spark, [(value,) for value in values], "value int")
    value = F.col("value")
    totals_df = running_totals(
        df, value, F.floor(value / 37), {"place": F.lit(1), "sum": value}
    )
    sorted_values = sorted(values)
    assert collect_sorted(totals_df) == list(
        zip(sorted_values, range(1, 301), accumulate(sorted_values))
    )


@pytest.mark.parametrize("limit", [MAX_BROADCAST_FILES, 0])
def test_stored_row_numbers_are_consecutive_and_deterministic(spark, limit):
    stored_df = materialize(spark.range(1000, numPartitions=7))
    numbered_rows = collect_sorted(number_stored_rows(stored_df, "number", 11, limit))
    assert [row_number for row_number, _ in numbered_rows] == list(range(11, 1011))
    assert numbered_rows == collect_sorted(
        number_stored_rows(stored_df, "number", 11).repartition(3)
    )


def test_bloom_filter_keeps_all_matching_and_exempt_rows(spark):
    keys_df = spark.range(0, 20_000, 7)
    is_exempt = F.col("id") < 10
    filtered_df = apply_bloom_filter(
        spark.range(20_000), keys_df, F.xxhash64("id"), unless=is_exempt
    )
    assert collect_sorted(filtered_df) == [
        (i,) for i in range(20_000) if i % 7 == 0 or i < 10
    ]


def test_percentiles_are_exact_for_skewed_groups(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.choices(range(20), k=size)) for size in (1, 2, 9, 10, 11, 900)
    }
    pairs = [(size, value) for size, values in groups.items() for value in values]
    df = create_local_dataframe(spark, pairs, "key int, value int")
    histogram_df = histogram_with_percentiles(
        df, ["key"], "value", {"p50": 50, "p90": 90}
    )
    assert set(collect_sorted(histogram_df, "key", "p50", "p90")) == {
        (size, values[math.ceil(size / 2) - 1], values[math.ceil(9 * size / 10) - 1])
        for size, values in groups.items()
    }


def test_sketched_quantiles_sort_nan_above_infinity(spark):
    values = [1.0] * 60 + [math.inf] * 20 + [math.nan] * 20
    random.Random(3).shuffle(values)
    df = spark.createDataFrame(pa.table({"value": values}))
    quantiles = sketched_quantiles(F.col("value"), [0.5, 0.7, 0.9], 1000)
    p50, p70, p90 = df.select(quantiles).first()[0]
    assert (p50, p70) == (1.0, math.inf) and math.isnan(p90)


def test_hourly_peak_overlap_matches_brute_force(spark):
    rng, day = random.Random(4), datetime(2024, 3, 10)
    starts = [day + timedelta(seconds=450 * rng.randrange(200)) for _ in range(150)]
    intervals = [
        (ts, ts + timedelta(seconds=rng.choice([0.5, 450, 40_050]))) for ts in starts
    ]
    starts_by_hour = {}
    for start in starts:
        starts_by_hour.setdefault(start.replace(minute=0, second=0), []).append(start)
    expected = [
        (
            hour,
            len(start_times),
            max(sum(a <= ts < b for a, b in intervals) for ts in [hour, *start_times]),
        )
        for hour, start_times in sorted(starts_by_hour.items())
    ]
    df = create_local_dataframe(
        spark, intervals, "opens timestamp_ntz, closes timestamp_ntz"
    )
    assert collect_sorted(hourly_peak_overlap(df, [], "opens", "closes")) == expected


def test_upsert_reports_change_type_for_each_row(spark):
    target_df = create_local_dataframe(
        spark, [(1, "a"), (2, "b"), (3, None)], "id int, text string"
    )
    source_df = create_local_dataframe(
        spark, [(2, None), (3, None), (4, None)], "id int, text string"
    )
    assert collect_sorted(upsert_rows(target_df, source_df, "id")) == [
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, None, "unchanged"),
        (4, None, "inserted"),
    ]


def test_add_totals_matches_null_keys(spark):
    totals_df = create_local_dataframe(
        spark, [("a", 1), (None, 2)], "key string, total bigint"
    )
    increments_df = create_local_dataframe(
        spark, [("b", 4), (None, 8)], "key string, total bigint"
    )
    assert collect_sorted(add_totals(totals_df, increments_df, ["key"])) == [
        ("a", 1),
        ("b", 4),
        (None, 10),
    ]


def test_pagerank_handles_dangling_nodes_and_self_loops(spark):
    nodes = [-1, 2, 3, 4, 50]
    edges = [(-1, 2, 3), (-1, 3, 1), (2, 2, 5), (2, -1, 1), (3, 4, 2)]
    graph_dfs = (
        create_local_dataframe(spark, [(node,) for node in nodes], "node bigint"),
        create_local_dataframe(spark, edges, EDGE_COLUMNS),
    )
    ranks_df = graphs.compute_pagerank(*graph_dfs)
    assert dict(collect_sorted(ranks_df)) == pytest.approx(
        exact_pagerank(nodes, edges, 0.85), abs=1e-11
    )


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    chain = [(node, node + 1, 1) for node in range(3 * graphs.ITERATIONS_PER_ROUND)]
    edges = [*chain, (0, 2, 2), (0, 5, 9), (5, 0, 1), (3, 3, 1), (70, -80, 4)]
    paths_df = graphs.shortest_paths(create_local_dataframe(spark, edges, EDGE_COLUMNS))
    assert collect_sorted(paths_df) == exact_shortest_paths(edges)
