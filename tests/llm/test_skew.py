"""Test skew-aware lookups, blocked pairwise comparison, connected components and sampling."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tests.llm.corpus import reference_component_ids
from tripmart.llm.components import find_component_roots
from tripmart.llm.samples import hash_sample, labelled_sample
from tripmart.llm.skew import compare_in_blocks, skew_aware_lookup
from tripmart.session import create_local_dataframe
from tripmart.storage.scratch import materialize


def static_session(spark):
    """Create a session without broadcast joins, skew splitting or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_lookup_distributes_matched_unmatched_and_null_hot_keys(spark, large_tables):
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN id WHEN 2 THEN -1 END AS key"
    skewed_df = static_session(spark).range(3000).selectExpr("id", key_expr)
    lookup_df = materialize(
        skewed_df.filter("key >= 0").groupBy("key").agg(F.max("id").alias("last"))
    )
    actual = collect_sorted(
        skew_aware_lookup(skewed_df, lookup_df, "key", "id").select(
            "id", "last", F.spark_partition_id()
        )
    )
    assert [row[1] for row in actual] == [
        (2996, i, None, None)[i % 4] for i in range(3000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 500


def test_skewed_group_pairs_are_compared_once_in_bounded_blocks(spark):
    def generate_pairs(left: pa.Table, right: pa.Table | None) -> pa.Table:
        left_nodes = left["node"].to_pylist()
        pairs = (
            combinations(left_nodes, 2)
            if right is None
            else product(left_nodes, right["node"].to_pylist())
        )
        rows = [
            {"low": min(pair), "high": max(pair), "size": len(left_nodes)}
            for pair in pairs
        ]
        schema = pa.schema(dict.fromkeys(["low", "high", "size"], "int64"))
        return pa.Table.from_pylist(rows, schema)

    nodes_df = spark.range(70).selectExpr(
        "id AS node", "greatest(id div 5, 11) AS group"
    )
    actual = collect_sorted(
        compare_in_blocks(
            nodes_df, generate_pairs, "low bigint, high bigint, size bigint", 10
        )
    )
    groups = (range(60), range(60, 65), range(65, 70))
    assert [row[:2] for row in actual] == [
        pair for group in groups for pair in combinations(group, 2)
    ]
    assert max(row[2] for row in actual) < 20


def test_components_span_partitions_chains_and_hubs(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(150)), *pairwise(rng.sample(range(150, 300), 150))]
    edges += [(399, spoke) for spoke in range(300, 399)] + [(400, 400)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    edges_df = create_local_dataframe(
        static_session(spark), edges, "node bigint, root bigint"
    ).repartition(8)
    expected = enumerate(reference_component_ids(range(600), edges))
    assert collect_sorted(find_component_roots(edges_df)) == [
        (node, root) for node, root in expected if node != root
    ]


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted(hash_sample(spark.range(0, 5000, 1, n), "id", 40))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 40


def test_labelled_sample_returns_distinct_untruncated_texts_within_byte_limit(spark):
    texts = [(i, f"{i // 2:010d}") for i in range(200)] + [
        (200, "far too long to be drawn")
    ]
    docs_df = create_local_dataframe(spark, texts, "doc_id bigint, text string")
    labels_df = spark.range(201).selectExpr("id AS doc_id", "id % 2 AS good")
    sample = collect_sorted(
        labelled_sample(docs_df, labels_df, ["good"], 1000, 645), "text", "targets"
    )
    assert len(dict(sample)) == len(sample) == 64
    assert all(len(text) == 10 and targets == [0.5] for text, targets in sample)
