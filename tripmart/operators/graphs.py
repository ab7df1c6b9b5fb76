"""PageRank and shortest paths over edges with `source`, `target` and `weight` columns.

Both use iterative joins at any graph size. An iteration is one edge join and one aggregation. After
each round of iterations, the state is materialized to shared storage and checked for convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.storage.scratch import materialize

ITERATIONS_PER_ROUND = 6


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute weighted PageRank, returning each `node` with its normalized score as `share`.

    With probability `damping` the random walk follows an edge, chosen by weight. Otherwise, and
    always at a dangling node, it teleports to a random node. The L1 error is below `tolerance`.
    Both endpoints of every edge must be in `nodes`.
    """
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    edge_probs = edges.join(out_weights, F.expr("source = node")).select(
        "node", "target", (damping * F.col("weight") / F.col("outflow")).alias("chance")
    )
    # Zero-probability self-loops keep every node in the state, along with its `dead_end` flag.
    self_loops = nodes.join(out_weights, "node", "left").selectExpr(
        "node", "node AS target", "0D AS chance", "outflow IS NULL AS dead_end"
    )
    materialized = materialize(
        edge_probs.unionByName(self_loops, allowMissingColumns=True)
    )
    transitions = broadcast_if_small(materialized)

    # For any uniform teleport mass, the iterations converge to a multiple of the scores, and each
    # scales the error by `damping`. So the change over a round bounds the remaining error.
    contraction = damping**ITERATIONS_PER_ROUND
    threshold = tolerance * (1 - contraction) / (2 * contraction)
    state = materialized.dropna(subset="dead_end").selectExpr(
        "node", "dead_end", "1D AS visits", "0D AS earlier"
    )
    while True:
        total, teleport, delta = state.select(
            F.sum("visits"),
            F.avg(
                F.col("visits") * F.when(F.col("dead_end"), 1).otherwise(1 - damping)
            ),
            F.sum(F.abs(F.col("visits") - F.col("earlier"))),
        ).first()
        if total is None or delta <= threshold * total:
            return state.select("node", (F.col("visits") / total).alias("share"))
        state = state.withColumn("earlier", F.col("visits"))
        for _ in range(ITERATIONS_PER_ROUND):
            state = _run_pagerank_iteration(state, transitions, teleport)
        state = materialize(state)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the minimum `weight`, then fewest `hops`, for each connected pair of distinct nodes.

    Nodes and weights must be bigints, with positive weights and at most one edge per pair. Each
    iteration extends only the paths improved by the previous one: those with the most hops.
    """
    paths = edges.filter("source != target").selectExpr(
        "source", "target", "weight", "1 AS hops"
    )
    self_loops = paths.selectExpr("target AS source", "target", "0L", "0").distinct()
    next_edges = materialize(
        paths.union(self_loops).toDF("target", "next", "next_weight", "next_hops")
    )
    hops = 1
    while not paths.filter(F.col("hops") == hops).isEmpty():
        for _ in range(ITERATIONS_PER_ROUND):
            paths = _extend_paths(paths, broadcast_if_small(next_edges), hops)
            hops = hops + 1
        paths = materialize(paths)
    return paths


def _run_pagerank_iteration(
    state: DataFrame, transitions: DataFrame, teleport: float
) -> DataFrame:
    contributions = state.drop("dead_end").join(transitions, "node")
    return contributions.groupBy(F.col("target").alias("node")).agg(
        F.max("dead_end").alias("dead_end"),
        (F.expr("sum(visits * chance)") + teleport).alias("visits"),
        F.expr("max(earlier) FILTER (WHERE dead_end IS NOT NULL)").alias("earlier"),
    )


def _extend_paths(paths: DataFrame, next_edges: DataFrame, hops: int) -> DataFrame:
    """Extend paths of length `hops` by one edge, keeping the best new or existing path per pair."""
    candidates = paths.join(next_edges, "target").filter(
        f"source != next AND (next_hops = 0 OR hops = {hops})"
    )
    best_path = F.expr(
        "min(struct(weight + next_weight AS weight, hops + next_hops AS hops)) AS path"
    )
    pairs = candidates.groupBy("source", "next").agg(best_path)
    return pairs.selectExpr("source", "next AS target", "path.*")
