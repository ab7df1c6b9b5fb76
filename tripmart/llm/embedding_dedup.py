"""Find near-duplicate embeddings using an inverted multi-index and exact verification.

Identical vectors are deduplicated first. Each distinct vector is assigned to its nearest (primary)
cell and probes neighbouring cells. Within a label, the vectors assigned to a cell are compared with
each other and with the vectors that probe it. Tasks return match counts and spanning edges instead
of all pairs, so a dense cluster of n vectors produces only n rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import label_components, merge_roots
from tripmart.llm.multi_index import MultiIndex
from tripmart.llm.samples import hash_sample
from tripmart.llm.skew import compare_in_blocks
from tripmart.llm.vectors import is_normalizable, normalize_vectors
from tripmart.storage.scratch import materialize

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.995

# The index has one cell per CELL_ROWS distinct vectors in the largest label, with at least 9 and at
# most 16 million cells. Smaller cells would need more probes, and shuffling one probe costs as much
# as a thousand comparisons. Oversized cells are compared in blocks, so these limits drop no matches.
CELL_ROWS = 1024
MIN_CODEWORDS = 3
MAX_CODEWORDS = 4096
BLOCK_ROWS = 8192

SAMPLE_ROWS_PER_CODEWORD = 256
MAX_SAMPLE_VALUES = 8 << 20

_TILE_ROWS = 256


def cluster_near_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    target_recall: float = TARGET_RECALL,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows with the same `label` and `embedding` cosine similarity of at least `threshold`.

    Returns each row's `vec_id`, `n_links` (the number of other rows it matches directly) and
    `component_id` (the smallest id in its connected component). Recall is `target_recall` for pairs
    exactly at the threshold, higher for more similar pairs, and 1 for identical vectors. Codebooks
    are fitted on a sample of at most `MAX_SAMPLE_VALUES` values, but every row is indexed.

    Rows with a null label or a vector that can't be normalized have no matches. Vectors of
    different dimensions never match. Matching ignores ids, so duplicate rows match each other.
    Other columns are ignored.
    """
    # Two hashes form a 128-bit key, which makes the risk of collisions negligible.
    key = F.struct(
        *(F.xxhash64(F.lit(salt), "label", "embedding").alias(salt) for salt in "ab")
    )
    keyed = embeddings.select(
        F.col("vec_id").alias("id"),
        F.when(F.isnotnull("label") & is_normalizable("embedding"), key).alias("key"),
        "label",
        "embedding",
    )
    deduped = materialize(
        keyed.filter(F.isnotnull("key"))
        .groupBy("key", "label", "embedding")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    cells = _probe_cells(_fit_index(deduped, threshold, target_recall, cell_rows, seed))
    indexed = deduped.select("node", "label", "embedding", "copies", cells)
    edges = materialize(_find_verified_edges(indexed, threshold, block_rows))

    match_counts = edges.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    n_links = F.coalesce("linked_rows", F.lit(0)) + F.col("copies") - 1
    groups = deduped.join(match_counts, "node", "left").select(
        "key", "node", "first_id", n_links.alias("n_links")
    )
    return label_components(
        materialize(keyed.select("id", "key")), groups, edges, "key"
    ).select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _fit_index(
    deduped: DataFrame,
    threshold: float,
    target_recall: float,
    cell_rows: int,
    seed: int,
) -> MultiIndex | None:
    """Fit an index for the largest label's vector dimension, or return None for empty input."""
    sizes = deduped.groupBy("label", F.size("embedding").alias("dimensions")).count()
    largest = sizes.orderBy(F.desc("count"), "dimensions").first()
    if largest is None:
        return None
    codewords = math.ceil(math.sqrt(largest["count"] / cell_rows))
    codewords = min(max(codewords, MIN_CODEWORDS), MAX_CODEWORDS)
    n_rows = min(
        codewords * SAMPLE_ROWS_PER_CODEWORD,
        MAX_SAMPLE_VALUES // largest.dimensions or 1,
    )
    eligible = deduped.filter(F.size("embedding") == largest.dimensions).select(
        "key", "embedding"
    )
    sample = normalize_vectors(
        hash_sample(eligible, "key", n_rows).toArrow()["embedding"]
    )
    return MultiIndex.fit(sample, codewords, threshold, target_recall, seed)


def _probe_cells(index: MultiIndex | None) -> Column:
    """Return each vector's primary cell followed by the other cells it probes.

    Vectors whose dimension differs from the index's all share one cell.
    """

    @F.arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        is_indexable = np.asarray(vectors.value_lengths()) == (
            index.dimensions if index else 0
        )
        probes = []
        counts = np.ones(len(vectors), np.int32)
        if is_indexable.any():
            probes, counts[is_indexable] = index.visits(
                normalize_vectors(vectors.filter(is_indexable))
            )
        cells = np.zeros(counts.sum(), np.int32)
        cells[np.repeat(is_indexable, counts)] = probes
        return pa.ListArray.from_arrays(
            np.cumsum(np.append(0, counts), dtype=np.int32), cells
        )

    return assign_cells("embedding").alias("cells")


def _find_verified_edges(
    indexed: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    # Use explode_outer so that Spark doesn't evaluate the UDF again to check for an empty array.
    candidates = indexed.withColumn("cell", F.explode_outer("cells")).withColumn(
        "group", F.struct("label", F.size("embedding").alias("dimensions"), "cell")
    )
    return compare_in_blocks(
        candidates.drop("label"),
        partial(_verify_candidates, threshold),
        "node bigint, root bigint, linked_rows bigint",
        block_rows,
        is_visitor=F.col("cell") != F.col("cells")[0],
    )


def _verify_candidates(
    threshold: float, left: pa.Table, right: pa.Table | None
) -> pa.Table:
    """Return a root and the number of matching rows for each vector with a match in this cell."""
    candidates = left if right is None else pa.concat_tables([left, right])
    nodes = candidates["node"].to_numpy()
    copies = candidates["copies"].to_numpy()
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for src, dst in _iter_similar_pairs(
        candidates, threshold, None if right is None else len(left)
    ):
        np.add.at(match_counts, src, copies[dst])
        np.add.at(match_counts, dst, copies[src])
        roots = merge_roots(roots, src, dst)
    edges = pa.table({"node": nodes, "root": nodes[roots], "linked_rows": match_counts})
    return edges.filter(match_counts > 0)


def _iter_similar_pairs(
    candidates: pa.Table, threshold: float, split_index: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching index pairs for the vectors assigned to this cell, one tile at a time.

    If `split_index` is set, only pairs across the two blocks are returned. Vectors that probe each
    other's primary cell are compared twice, so the pair is emitted only in the lower-numbered cell.
    """
    vectors = normalize_vectors(candidates["embedding"])
    cells = candidates["cells"].combine_chunks()
    cell_id = candidates["cell"][0].as_py()
    primary_cells = pc.list_element(cells, 0).to_numpy()
    probe_keys = (
        cells.value_parent_indices().to_numpy() << 32 | cells.flatten().to_numpy()
    )
    blocks = np.split(np.arange(len(vectors)), [split_index] if split_index else [])
    for block, other_block in zip(blocks, reversed(blocks)):
        assigned = block[primary_cells[block] == cell_id]
        other_vectors = vectors[other_block].T
        for start in range(0, len(assigned), _TILE_ROWS):
            tile = assigned[start : start + _TILE_ROWS]
            rows, columns = np.nonzero(vectors[tile] @ other_vectors >= threshold)
            src, dst = tile[rows], other_block[columns]
            should_emit = (primary_cells[dst] != cell_id) | (src < dst)
            lower = np.flatnonzero(primary_cells[dst] < cell_id)
            should_emit[lower] = ~np.isin(
                src[lower] << 32 | primary_cells[dst[lower]], probe_keys
            )
            yield src[should_emit], dst[should_emit]
