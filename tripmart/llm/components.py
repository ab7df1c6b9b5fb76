"""Connected components for grouping near-duplicate pairs into clusters.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with
the small-star step extended to a per-partition union-find. The number of iterations is logarithmic
in the longest path length, and the edge count never increases between iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.skew import skew_aware_lookup
from tripmart.storage.scratch import materialize


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges by vectorized union-find and return the smallest index in each node's component."""
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Root nodes are omitted.

    `edges` has bigint `node` and `root` columns. Edges are undirected and may contain duplicates.
    """
    stars = edges.select("node", "root").mapInArrow(
        _contract_partition_edges, "node bigint, root bigint"
    )
    while True:
        stars = materialize(
            stars.repartition("node").mapInArrow(
                _contract_partition_edges, stars.schema
            )
        )
        unconverged = materialize(_find_unconverged_nodes(stars))
        if unconverged.isEmpty():
            return stars
        stars = skew_aware_lookup(stars, unconverged, "root", "node").select(
            "node", F.coalesce("next_root", "root").alias("root")
        )


def label_components(
    df: DataFrame, groups: DataFrame, edges: DataFrame, key: str
) -> DataFrame:
    """Join each row of `df` to its group's columns, `root` and `component_id`.

    `df` has an `id` column and the join key named by `key`. `groups` has one row per key, with its
    smallest id as `first_id` and the `node` that represents it in `edges`. A component's id is the
    smallest id among its rows.
    """
    roots = find_component_roots(edges)
    with_roots = materialize(
        groups.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("smallest_id"), F.count("*").alias("classes")
    )
    merged_components = materialize(components.filter("classes > 1").drop("classes"))
    labelled = skew_aware_lookup(with_roots, merged_components, "root", "node").select(
        *with_roots.columns, F.coalesce("smallest_id", "first_id").alias("component_id")
    )
    return skew_aware_lookup(df, materialize(labelled.drop("first_id")), key, "id")


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its smallest connected node."""
    if not (buffered := list(batches)):
        return
    endpoints = np.concatenate(
        [col.to_numpy() for col in pa.Table.from_batches(buffered).columns]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[merge_roots(np.arange(len(nodes)), *np.split(indices, 2))]
    is_child = nodes != roots
    yield pa.record_batch({"node": nodes[is_child], "root": roots[is_child]})


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return nodes that point to a root and have another edge, each with its smallest root."""
    outgoing = F.struct(F.col("node").alias("root"), F.col("root").alias("next_root"))
    incoming = F.struct("root", F.lit(None).cast("bigint").alias("next_root"))
    return (
        stars.select(F.inline(F.array(outgoing, incoming)))
        .groupBy("root")
        .agg(F.min("next_root").alias("next_root"), F.count("*").alias("edges"))
        .filter("next_root IS NOT NULL AND edges > 1")
    )
