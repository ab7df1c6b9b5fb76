"""Test the MultiIndex and PrefixForest vector indexes against brute-force search."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import collect_sorted
from tests.llm.corpus import embeddings, reference_component_ids
from tripmart.llm.embedding_dedup import COSINE_THRESHOLD, cluster_near_duplicates
from tripmart.llm.multi_index import MultiIndex
from tripmart.llm.neighbours import find_nearest_neighbours
from tripmart.llm.prefix_forest import PrefixForest
from tripmart.llm.recall import link_recall, neighbour_recall
from tripmart.storage.scratch import materialize

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def random_unit_vectors(count: int, dimensions: int = 32, seed: int = 0) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    orthogonal = random_unit_vectors(*vectors.shape, seed)
    orthogonal -= vectors * (vectors * orthogonal).sum(1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def exact_components(unit_vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (unit_vectors @ unit_vectors.T >= COSINE_THRESHOLD) & (
        labels[:, None] == labels
    )
    component_ids = reference_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return list(
        zip(range(len(unit_vectors)), (adjacency.sum(1) - 1).tolist(), component_ids)
    )


def make_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )


def test_traversal_visits_cells_within_margin_nearest_first():
    vectors = random_unit_vectors(300, 9)
    index = replace(
        MultiIndex.fit(vectors, 7, COSINE_THRESHOLD, 0.9, seed=0), margin=0.5
    )
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    cells, counts = index.visits(vectors)
    for vector, visited in zip(vectors, np.split(cells, np.cumsum(counts))):
        distances = ((centroids - vector) ** 2).sum(1)
        num_within_margin = (distances <= distances.min() + index.margin).sum()
        assert visited.tolist() == distances.argsort()[:num_within_margin].tolist()


def test_skewed_cluster_with_duplicates_and_chains_matches_brute_force(
    spark, large_tables
):
    chain = [random_unit_vectors(20, seed=1)]
    for step in range(5):
        chain.append(rotate_to_cosine(chain[-1], 0.97, seed=10 + step))
    cluster = rotate_to_cosine(
        random_unit_vectors(1, seed=2).repeat(150, 0), 0.985, seed=3
    )
    vectors = np.concatenate(
        [*chain, cluster, cluster[:10], cluster[:4], random_unit_vectors(160)]
    )
    labels = np.arange(len(vectors)) % 2
    clusters_df = cluster_near_duplicates(
        make_embeddings_df(spark, vectors, labels),
        target_recall=1.0,
        cell_rows=16,
        block_rows=40,
    )
    assert collect_sorted(clusters_df) == exact_components(vectors, labels)


def test_edges_at_threshold_meet_target_recall_without_false_positives(spark):
    base = random_unit_vectors(1500)
    vectors = np.concatenate(
        [
            base,
            rotate_to_cosine(base[:1000], 0.93001, 4),
            rotate_to_cosine(base[1000:], 0.92999, 5),
        ]
    )
    labels = np.zeros(len(vectors), int)
    embeddings_df = make_embeddings_df(spark, vectors, labels)
    clusters_df = materialize(cluster_near_duplicates(embeddings_df, cell_rows=8))
    actual_degrees, exact_degrees = np.array(
        [collect_sorted(clusters_df), exact_components(vectors, labels)]
    )[..., 1]
    assert (
        actual_degrees <= exact_degrees
    ).all() and actual_degrees.sum() >= 0.98 * exact_degrees.sum() == 0.98 * 2000
    assert link_recall(
        clusters_df, embeddings_df, COSINE_THRESHOLD, 3000
    ) == pytest.approx(actual_degrees.sum() / 2000)


def test_clustering_handles_edge_case_vectors_labels_and_ids(spark):
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(31, [1.0, 0.0], 1), (31, [1.0, -0.0], 1), (30, [1e300, 1e299], 1)]
    rows += [
        (None, [1e-300, 0.0], 1),
        (40, [1.0, 0.0, 0.0], 1),
        (41, [2.0, 0.0, 0.1], 1),
    ]
    singletons = [(vec_id, 0, vec_id) for vec_id in (*range(12), 20, 21, 22)]
    clustered = [
        (30, 3, 30),
        (31, 3, 30),
        (31, 3, 30),
        (40, 1, 40),
        (41, 1, 40),
        (None, 3, 30),
    ]
    assert (
        collect_sorted(cluster_near_duplicates(embeddings(spark, rows)))
        == singletons + clustered
    )


def test_neighbours_across_shards_and_blocks_meet_target_recall_with_exact_scores(
    spark,
):
    vectors = random_unit_vectors(4000)
    embeddings_df = make_embeddings_df(
        spark, vectors * np.arange(1, 4001)[:, None], np.zeros(4000, int)
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbours_df = materialize(
        find_nearest_neighbours(
            queries_df, embeddings_df, 5, shard_rows=2000, block_queries=120
        )
    )
    neighbours_by_query = defaultdict(list)
    for query, rank, neighbour, score in collect_sorted(neighbours_df):
        neighbours_by_query[query].append(neighbour)
        assert rank == len(neighbours_by_query[query]) and neighbour != query
        assert score == pytest.approx(vectors[query] @ vectors[neighbour], abs=1e-14)
    ground_truth = {
        query: np.argsort(-vectors @ vectors[query])[1:6]
        for query in range(0, 4000, 20)
    }
    recall = np.mean(
        [
            np.isin(ground_truth[query], neighbours_by_query[query])
            for query in ground_truth
        ]
    )
    assert recall >= 0.95 and set(map(len, neighbours_by_query.values())) == {5}
    assert neighbour_recall(
        neighbours_df, queries_df, embeddings_df, 5
    ) == pytest.approx(recall)


def test_forest_search_terminates_early_for_query_in_cluster(monkeypatch):
    vectors = rotate_to_cosine(random_unit_vectors(200).repeat(20, 0), 0.99, seed=6)
    forest = PrefixForest(vectors, trees=16, seed=0)
    visited = set()
    original_ascend = forest._ascend

    def ascend_spy(keys):
        for depth, members in original_ascend(keys):
            visited.update(members.tolist())
            yield depth, members

    monkeypatch.setattr(forest, "_ascend", ascend_spy)
    [(top_k, _)] = forest.search(vectors[:1], [slice(0, 1)], k=3, recall=0.999)
    assert (
        top_k.tolist() == np.argsort(-vectors @ vectors[0])[1:4].tolist()
        and len(visited) < 100
    )


def test_neighbour_search_excludes_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    rows = [(100 + i, vector, None) for i, vector in enumerate(INVALID_VECTORS)]
    rows += [(vec_id, [3.0, 4.0], None) for vec_id in (9, 3, 3, 5, 7, None)]
    rows += [(1, [1.0], None), (2, [-2.0], None)]
    embeddings_df = embeddings(spark, rows)
    actual = collect_sorted(
        find_nearest_neighbours(
            embeddings_df.filter("vec_id NOT IN (5, 7)"), embeddings_df, 2, shard_rows=4
        )
    )
    assert [row[:3] for row in actual] == [
        *[(1, 1, 2), (2, 1, 1)],
        *[(3, 1, 5), (3, 2, 7), (9, 1, 3), (9, 2, 5)],
    ]
    assert [row[3] for row in actual] == pytest.approx([-1, -1, 1, 1, 1, 1])
