"""Tests that packing preserves all tokens, respects capacity, and matches naive first-fit."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import collect_sorted
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.llm.test_tokens import reference_token_ids
from tripmart.llm import packing
from tripmart.llm.packing import first_fit, pack_documents, build_padded_sequences

END, PAD, CAPACITY = 1, 7, 512


@pytest.mark.parametrize("count", [0, 1, 2, 64, 65, 500])
def test_tournament_tree_first_fit_matches_linear_scan(count):
    lengths = random.Random(count).choices(range(1, 101), k=count)
    bin_loads, expected = [0] * count, []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 100)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(first_fit(lengths, 100)) == expected


def test_edge_case_documents_pack_densely_without_token_loss(spark, vocabulary):
    rows = edge_case_documents() + [
        (100 + i, random_text(i, 1 + i % 150)) for i in range(600)
    ]
    pieces = pack_documents(
        documents(spark, rows), vocabulary, END, CAPACITY, group_bytes=200_000
    )

    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(vocabulary, [text for _, text in rows])
    ):
        for start in range(0, len(ids) + 1, CAPACITY):
            expected[
                doc_id, start, len(ids) + 1, (*ids, END)[start : start + CAPACITY]
            ] += 1
    actual, sequences = Counter(), defaultdict(list)
    for piece in pieces.toArrow().sort_by("offset").to_pylist():
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        sequence = sequences[piece["sequence_id"]]
        assert (piece["offset"], piece["length"]) == (len(sequence), len(ids))
        sequence += ids
        actual[piece["doc_id"], piece["start"], piece["doc_tokens"], tuple(ids)] += 1

    assert actual == expected
    lengths = list(map(len, sequences.values()))
    assert max(lengths) == CAPACITY and np.mean(lengths) > 0.98 * CAPACITY
    for sequence_id, ids, piece_lengths in collect_sorted(
        build_padded_sequences(pieces, PAD, CAPACITY)
    ):
        padded = sequences[sequence_id] + [PAD] * (CAPACITY - sum(piece_lengths))
        assert np.frombuffer(ids, "<u4").tolist() == padded


def test_duplicate_rows_are_distributed_across_all_groups(spark, vocabulary):
    docs = documents(spark, [(5, "x" * 36)] * 1000)
    pieces = collect_sorted(
        pack_documents(docs, vocabulary, END, group_bytes=10_000), "sequence_id"
    )
    group_sizes = Counter(sequence_id >> 32 for (sequence_id,) in pieces)
    assert (
        group_sizes.total() == 1000
        and len(group_sizes) == 10
        and max(group_sizes.values()) < 200
    )


def test_packing_is_independent_of_partitioning(spark, vocabulary):
    docs = documents(spark, [(i, random_text(i % 40, 30)) for i in range(200)])
    baseline, repartitioned = (
        collect_sorted(
            pack_documents(df, vocabulary, END, CAPACITY, group_bytes=20_000)
        )
        for df in (docs, docs.repartition(5))
    )
    assert baseline == repartitioned


def test_worker_arrow_batch_size_is_bounded(spark, vocabulary, monkeypatch):
    original_cut = packing._cut

    def cut_with_size_check(vocabulary, end_id, capacity, batches):
        batches = list(batches)
        if max(batch.nbytes for batch in batches) > 4 << 20:
            raise MemoryError("a batch is too large")
        return original_cut(vocabulary, end_id, capacity, batches)

    monkeypatch.setattr(packing, "_cut", cut_with_size_check)
    range_df = spark.newSession().range(400, numPartitions=1)
    docs = range_df.selectExpr("id AS doc_id", "repeat('some words ', 2000) AS text")
    [ids] = reference_token_ids(vocabulary, ["some words " * 2000])
    pieces = pack_documents(docs, vocabulary, END)
    assert collect_sorted(pieces.selectExpr("sum(length) AS tokens")) == [
        (400 * (len(ids) + 1),)
    ]
