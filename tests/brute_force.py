"""Single-machine reference implementations for results that can't be expressed in SQL."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tests.compare import run_reference_sql

Edge = tuple[int, int, int]


def fact_trips(source_dir: str) -> pd.DataFrame:
    """Compute the `fact_trips` table for a source directory without Spark."""
    return run_reference_sql("fact_trips", source_dir).to_pandas()


def exact_pagerank(nodes: Sequence[int], edges: Sequence[Edge], damping: float) -> dict:
    """Compute exact PageRank by solving the linear system for the stationary distribution."""
    num_nodes = len(nodes)
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(num_nodes, (1 - damping) / num_nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(num_nodes) - damping * transitions.T, teleport),
        )
    )


def exact_shortest_paths(edges: Sequence[Edge]) -> list[tuple[int, int, int, int]]:
    """Return (source, target, min distance, min hops) for all reachable pairs, using Dijkstra."""
    adjacency = defaultdict(list)
    for source, target, weight in edges:
        adjacency[source].append((target, weight))
    paths = []
    for origin in list(adjacency):
        shortest, queue = {}, [(0, 0, origin)]
        while queue:
            distance, hops, node = heapq.heappop(queue)
            if node not in shortest:
                shortest[node] = (distance, hops)
                for target, weight in adjacency[node]:
                    heapq.heappush(queue, (distance + weight, hops + 1, target))
        paths += [
            (origin, node, *path) for node, path in shortest.items() if node != origin
        ]
    return sorted(paths)
