"""Near-duplicate detection using SimHash (Charikar, 2002) and exact, tiled comparisons.

Fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared with one
XOR and one bit count, and is skipped if their popcounts differ by more than the Hamming radius.

Comparing all pairs in a corpus would take quadratic time, so tiles are built within candidate
groups. When split into `radius + k` segments, two fingerprints within the radius match on at least
k segments. Each fingerprint is assigned to a group for every combination of k segments, so matching
pairs always share a group and none are missed. Larger corpora use a larger k to keep the groups
small (Manku, Jain and Das Sarma, 2007).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import label_components, merge_roots
from tripmart.llm.skew import compare_in_blocks, skew_aware_lookup
from tripmart.session import limit_arrow_batches
from tripmart.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

# GROUP_ROWS is the target group size. A hot key can make a group larger, and groups that
# exceed BLOCK_ROWS are split into blocks and compared pairwise.
GROUP_ROWS = 8192
BLOCK_ROWS = 131_072
TILE_ROWS = 256

_WINDOW_BYTES = 1 << 16
_SPACE = re.compile(rb"\s")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Word splitting and
    lowercasing use ASCII rules. A text with fewer than `shingle_words` words is a single shingle.
    Null texts and texts without words have a fingerprint of zero.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return compute_fingerprints(text)


def near_copy_classes(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest id).

    Clusters are connected components of rows whose fingerprints differ in at most `radius` bits, so
    all texts without words form one cluster. Ids do not affect matching: rows with null or
    duplicate ids are still clustered by text. `component_id` is null if all ids in the cluster are
    null. Other columns are ignored.
    """
    limit_arrow_batches(docs_df.sparkSession)
    return _assign_clusters(docs_df, shingle_words, radius, group_rows).select(
        F.col("id").alias("doc_id"), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Keep only the row with the smallest id in each `near_copy_classes` cluster, unchanged.

    Ties are broken by the smallest text hash, then arbitrarily if both id and text are equal.
    """
    limit_arrow_batches(docs_df.sparkSession)
    decisions_df = materialize(
        _get_dedup_decisions(
            _assign_clusters(docs_df, shingle_words, radius, group_rows)
        )
    )
    keyed_df = docs_df.select(
        F.struct("*").alias("doc"),
        F.struct(
            F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")
        ).alias("row"),
    )
    joined_df = skew_aware_lookup(keyed_df, decisions_df, "row", "row")
    deduplicated_df = joined_df.filter(F.col("stays").isNull())
    if not decisions_df.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            joined_df.filter("stays").dropDuplicates(["row"])
        )
    return deduplicated_df.select("doc.*")


def find_pairs_by_tile(
    left: np.ndarray, right: np.ndarray, radius: int, tile_rows: int = TILE_ROWS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs within `radius` for each candidate pair of tiles.

    Both arrays must be unsigned and sorted by popcount. If they are the same object, each unordered
    pair of tiles is compared only once.
    """
    left_popcounts, right_popcounts = (
        np.bitwise_count(side).astype(int) for side in (left, right)
    )
    for left_start in range(0, len(left), tile_rows):
        popcounts = left_popcounts[left_start : left_start + tile_rows]
        left_tile = left[left_start : left_start + tile_rows, None]
        start, end = np.searchsorted(
            right_popcounts, [popcounts[0] - radius, popcounts[-1] + radius + 1]
        )
        for right_start in range(
            left_start if left is right else start, end, tile_rows
        ):
            right_tile = right[right_start : min(right_start + tile_rows, end)]
            matches = np.flatnonzero(np.bitwise_count(left_tile ^ right_tile) <= radius)
            yield left_start + matches // len(right_tile), right_start + matches % len(
                right_tile
            )


def key_masks(
    radius: int, num_fingerprints: int, group_rows: int = GROUP_ROWS
) -> list[int]:
    """Return bigint bitmasks such that two fingerprints within `radius` match under at least one.

    Longer keys have fewer collisions but need more masks. The masks are chosen to minimize
    comparisons: at radius 3, four 16-bit keys up to 800 million fingerprints, then ten 25-bit keys.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")

    def estimate_comparisons(num_segments: int) -> float:
        fingerprints_per_key = num_fingerprints / 2 ** (
            64 * (num_segments - radius) / num_segments
        )
        return math.comb(num_segments, radius) * (group_rows + fingerprints_per_key)

    num_segments = min(range(radius + 1, 65), key=estimate_comparisons)
    boundaries = [64 * index // num_segments for index in range(num_segments + 1)]
    segment_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return [
        mask - (mask >> 63 << 64)
        for mask in map(sum, combinations(segment_masks, num_segments - radius))
    ]


def build_fingerprint_edges(
    nodes_df: DataFrame, radius: int, group_rows: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build a sparse edge list connecting materialized fingerprints (`node`) within `radius`."""
    num_fingerprints = nodes_df.count()
    masks = key_masks(radius, num_fingerprints, group_rows)
    num_groups = max(1, math.ceil(len(masks) * num_fingerprints / group_rows))
    blocking_keys = (
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks
    )
    group_ids = F.array_distinct(
        F.array(*(F.pmod(key, F.lit(num_groups)) for key in blocking_keys))
    )
    return compare_in_blocks(
        nodes_df.select("node", F.explode(group_ids).alias("group")),
        partial(_spanning_edges, radius),
        "node bigint, root bigint",
        block_rows,
    )


def _assign_clusters(
    docs_df: DataFrame, shingle_words: int, radius: int, group_rows: int
) -> DataFrame:
    fingerprints_df = materialize(
        docs_df.select(
            F.col("doc_id").alias("id"),
            F.xxhash64("text").alias("text_hash"),
            fingerprint("text", shingle_words).alias("node"),
        )
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("id").alias("first_id"))
    )
    edges_df = build_fingerprint_edges(nodes_df, radius, group_rows)
    return label_components(fingerprints_df, nodes_df, edges_df, "node")


def _get_dedup_decisions(clusters_df: DataFrame) -> DataFrame:
    """Return the row keys to drop and the retained keys with duplicates. Others need no action."""
    grouped = clusters_df.groupBy("root", F.struct("id", "text_hash").alias("row"))
    counts_df = materialize(grouped.agg(F.count("*").alias("repeats")))
    canonical_row = F.min_by("row", F.struct(F.isnull("row.id"), "row")).alias("first")
    canonical_df = (
        counts_df.groupBy("root")
        .agg(canonical_row, F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    return (
        skew_aware_lookup(counts_df, materialize(canonical_df), "root", "row")
        .withColumn("stays", F.col("row") == F.coalesce("first", "row"))
        .filter("NOT stays OR repeats > 1")
        .select("row", "stays")
    )


def _spanning_edges(radius: int, left: pa.Table, right: pa.Table | None) -> pa.Table:
    """Return one edge from each non-root fingerprint to its root, regardless of its match count."""
    sides = [_sort_by_popcount(side) for side in (left, right) if side is not None]
    nodes = np.concatenate(sides).view(np.int64)
    roots = np.arange(len(nodes))
    for left_indices, right_indices in find_pairs_by_tile(sides[0], sides[-1], radius):
        if len(left_indices):
            roots = merge_roots(
                roots, left_indices, right_indices + len(nodes) - len(sides[-1])
            )
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


def _sort_by_popcount(block: pa.Table) -> np.ndarray:
    fingerprints = block["node"].to_numpy().view(np.uint64)
    return fingerprints[np.argsort(np.bitwise_count(fingerprints))]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        # A window has too few words for a 16-bit count to overflow.
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles one window at a time to avoid splitting a long text all at once."""
    words, start, has_shingle = [], 0, False
    while start < len(text):
        separator = _SPACE.search(text, start + _WINDOW_BYTES)
        end = separator.end() if separator else len(text)
        words = words[max(0, len(words) - size + 1) :] + text[start:end].lower().split()
        has_shingle |= len(words) >= size
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
        start = end
    if words and not has_shingle:
        yield iter([b" ".join(words)])
