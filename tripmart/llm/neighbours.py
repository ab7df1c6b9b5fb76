"""Approximate nearest neighbour search by cosine similarity, using a sharded LSH forest.

Vectors are hash-partitioned into shards and queries into blocks. Both stay bounded in size
regardless of duplicates. Each task builds the forest for one shard and searches it for one query
block, and the per-shard top-k results are then merged. Cost scales with queries times shards.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tripmart.llm.prefix_forest import PrefixForest
from tripmart.llm.vectors import is_normalizable, normalize_vectors

NUM_TREES = 64
TARGET_RECALL = 0.95

# At 64 dimensions, a shard's vectors and trees use 20 MB, and searching a block takes ten seconds.
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4096

_CANDIDATE_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    trees: int = NUM_TREES,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate k nearest neighbours of each query.

    The output has `query_id`, `rank`, `vec_id` and `score` (the exact cosine similarity).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Every row is indexed, and
    each true neighbour is found with probability at least `target_recall`. Ties are broken by the
    smaller id. If there are fewer than k candidates, all are returned. A query never matches its
    own id.

    Rows with a null id or a vector that cannot be normalized are dropped, and vectors of different
    dimensions are not compared. Rows are deduplicated on id and vector.
    """
    num_shards = max(1, math.ceil(embeddings.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    query_groups = _group_by_task(
        queries, shard=_explode_buckets(num_shards), block=_hash_bucket(num_blocks)
    )
    index_groups = _group_by_task(
        embeddings, shard=_hash_bucket(num_shards), block=_explode_buckets(num_blocks)
    )
    search = partial(_search_shard, k, target_recall, trees, seed)
    candidates = query_groups.cogroup(index_groups).applyInArrow(
        lambda block, shard: search(block, shard), _CANDIDATE_SCHEMA
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _group_by_task(df: DataFrame, shard: Column, block: Column) -> GroupedData:
    # The aliases avoid ambiguous column references when the queries come from the indexed table.
    return (
        df.filter(F.isnotnull("vec_id") & is_normalizable("embedding"))
        .selectExpr("bigint(vec_id) AS vec_id", "embedding AS embedding")
        .distinct()
        .withColumn("row_hash", F.xxhash64("vec_id", "embedding"))
        .withColumns(
            {"dimensions": F.size("embedding"), "shard": shard, "block": block}
        )
        .groupBy("dimensions", "shard", "block")
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod("row_hash", F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _search_shard(
    k: int, recall: float, trees: int, seed: int, queries: pa.Table, shard: pa.Table
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    query_indices = np.empty(0, np.intp)
    positions = np.empty(0, np.intp)
    cosines = np.empty(0)
    if len(queries) and len(shard):
        forest = PrefixForest(normalize_vectors(shard["embedding"]), trees, seed)
        self_matches = map(
            slice,
            np.searchsorted(ids, query_ids),
            np.searchsorted(ids, query_ids, "right"),
        )
        results = list(
            forest.search(
                normalize_vectors(queries["embedding"]), list(self_matches), k, recall
            )
        )
        query_indices = np.repeat(
            np.arange(len(results)), [len(neighbours) for neighbours, _ in results]
        )
        positions, cosines = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "query_hash": queries["row_hash"].to_numpy()[query_indices],
            "vec_id": ids[positions],
            "score": cosines,
        }
    )
