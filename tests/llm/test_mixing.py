"""Tests that every prefix of a mixed stream stays within one block of its target weights."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.compare import collect_sorted
from tests.llm.corpus import sort_rows, edge_case_documents, table
from tripmart.llm import mixing, pfair

COLUMNS = "doc_id bigint, text string, source string"


def make_corpus(spark, **sizes: int):
    sources = enumerate(Counter(sizes).elements())
    return table(
        spark, [(doc_id, "text", source) for doc_id, source in sources], COLUMNS
    )


def assert_fair(stream: list, weights: dict) -> None:
    total, counts = sum(weights.values()), Counter()
    for num_slots, source in enumerate(stream, start=1):
        counts[source] += 1
        assert all(
            abs(counts[s] * total - num_slots * weight) < total
            for s, weight in weights.items()
        )


@pytest.mark.parametrize("seed", range(25))
def test_schedule_stays_within_one_block_of_target_weights(seed):
    rng = random.Random(seed)
    weights = [rng.choice([1, 1, 2, 3, 7, 40, 173]) for _ in range(1 + seed)]
    schedule = pfair.schedule_span(weights, [0] * len(weights), 0, sum(weights))
    stream = [(slot, source) for source, *_, slot in schedule]
    assert [slot for slot, _ in stream] == list(range(sum(weights)))
    assert_fair([source for _, source in stream], dict(enumerate(weights)))


@pytest.mark.parametrize("seed", range(8))
def test_distributed_schedule_matches_sequential_schedule(spark, seed):
    rng = random.Random(seed)
    weights = [rng.choice([1, 1, 2, 5, 37, 400, 1733]) for _ in range(1 + 5 * seed)]
    period = sum(weights)
    block_counts = [0] * len(weights)
    expected = []
    for slot in range(period + 7):
        deadline, source, release = min(
            (-(-(block + 1) * period // weight), source, block * period // weight)
            for source, (block, weight) in enumerate(zip(block_counts, weights))
            if block * period // weight <= slot
        )
        expected.append((source, block_counts[source], release, deadline, slot))
        block_counts[source] += 1
    assert collect_sorted(
        pfair.build_schedule(spark, weights, len(expected))
    ) == sorted(expected)


def test_blocks_are_scheduled_within_windows_until_source_is_exhausted(spark):
    docs = make_corpus(spark, web=2000, books=400, code=300, unwanted=50)
    scheduled = mixing.schedule_sources(
        docs, {"web": 0.5, "books": 0.3, "code": 0.2}, block_docs=4
    )
    rows = collect_sorted(
        scheduled.select("slot", "doc.source", "release", "deadline", "in_mix")
    )
    assert len(rows) == 2700
    for slot, _, release, deadline, in_mix in rows:
        assert (
            release <= slot < deadline
            if in_mix
            else {slot, release, deadline} == {None}
        )
    blocks = Counter(row[:2] for row in rows if row[-1])
    assert set(blocks.values()) == {4} and [slot for slot, _ in blocks] == list(
        range(len(blocks))
    )
    stream = [source for _, source in blocks]
    assert_fair(stream, {"web": 5, "books": 3, "code": 2})
    assert stream.count("books") == 100


def test_small_source_is_upsampled_in_full_epochs(spark):
    docs = make_corpus(spark, rare=10, web=100)
    mixed = mixing.mix_sources(docs, {"rare": 1, "web": 2}, max_epochs=3).toArrow()
    assert mixed.column_names == docs.columns
    assert_fair(mixed["source"].to_pylist(), {"rare": 1, "web": 2})
    doc_counts = Counter(mixed["doc_id"].to_pylist())
    assert all(
        count == (3 if doc_id < 10 else 1) for doc_id, count in doc_counts.items()
    )


def test_default_weights_downsample_only_dominant_source(spark):
    docs = make_corpus(spark, hot=900, mid=99, tiny=1)
    baseline, repartitioned = (
        mixing.mix_sources(df).toArrow() for df in (docs, docs.repartition(7))
    )
    assert baseline["doc_id"].to_pylist() == repartitioned["doc_id"].to_pylist()
    assert Counter(baseline["source"].to_pylist()) == pytest.approx(
        {"hot": (900 * 1000 / 3) ** 0.5, "mid": 99, "tiny": 1}, rel=0.02
    )


def test_tiny_source_is_included_without_truncating_mix(spark):
    mixed = mixing.mix_sources(
        make_corpus(spark, a=300, b=300, tiny=1), {"a": 300, "b": 300, "tiny": 1}
    )
    assert mixed.count() == 601


def test_small_sources_are_fully_retained_in_large_corpus(spark):
    source_expr = "if(id < 300, concat('small ', id div 3), concat('large ', id % 7 div 3)) AS source"
    docs = spark.range(160_001).selectExpr("id AS doc_id", source_expr)
    scheduled = mixing.schedule_sources(docs, mixing.count_docs_by_source(docs))
    summary = scheduled.selectExpr(
        "count_if(in_mix)", "count(DISTINCT slot)", "max(slot)"
    )
    assert tuple(summary.first()) == (160_001, 160_001, 160_000)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_mix_matches_weights_with_very_long_period(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    weights = {"a": 2**0.5, "b": 1 / 3, "c": 1e-30}
    mixed = mixing.mix_sources(
        make_corpus(spark, a=500, b=500, c=500), weights
    ).toArrow()
    stream = mixed["source"].to_pylist()
    assert_fair(stream, weights)
    assert stream.count("a") == 500


def test_edge_case_rows_get_unique_positions(spark):
    rows = [
        (*row, [None, "", "web"][i % 3])
        for i, row in enumerate(edge_case_documents() * 2)
    ]
    scheduled = mixing.schedule_sources(table(spark, rows, COLUMNS))
    actual = collect_sorted(
        scheduled.select("doc.doc_id", "doc.text", "doc.source", "position")
    )
    assert [row[:3] for row in actual] == sort_rows(rows)
    assert len({row[3] for row in actual}) == len(rows)


def test_preserves_columns_that_conflict_with_schedule_columns(spark):
    names = ("doc", "turn", "slot", "block", "released", "number", "weight")
    conflicting_columns = (f"'{name}' AS {name}" for name in names)
    docs = make_corpus(spark, a=4, b=4).selectExpr(
        "doc_id", "source", *conflicting_columns
    )
    assert collect_sorted(mixing.mix_sources(docs), "doc_id", *names) == [
        (i, *names) for i in range(8)
    ]


def test_null_ids_do_not_skew_partitions(spark):
    rows = [(None, f"text {i}", "web") for i in range(400)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    scheduled = mixing.schedule_sources(table(session, rows, COLUMNS))
    assignments = scheduled.selectExpr("position", "spark_partition_id() AS task")
    positions, partition_ids = zip(*collect_sorted(assignments))
    assert positions == tuple(range(400)) and max(Counter(partition_ids).values()) < 100


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        mixing.mix_sources(make_corpus(spark, a=1, b=1, c=1))
