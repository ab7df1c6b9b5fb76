"""Test SimHash clustering against all-pairs comparison of bit-by-bit reference fingerprints."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.compare import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
    reference_component_ids,
)
from tripmart.llm import simhash
from tripmart.llm.components import find_component_roots
from tripmart.session import create_local_dataframe
from tripmart.storage.scratch import materialize


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def brute_force_pairs(
    fingerprints: list[int], radius: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def make_fingerprint_chains(count: int) -> list[int]:
    """Generate chains that flip up to five bits per step, so some steps exceed the radius."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    return list(dict.fromkeys(fingerprints))


@pytest.fixture(scope="module")
def classed() -> list[tuple]:
    """Return (ID, text, fingerprint, cluster ID) for edge cases, chained edits and a hot duplicate."""
    rows, words = edge_case_documents(), random_text(1, 400).split()
    for i in range(60):
        words[i * 6] = "edited"
        rows.append((200 - i, " ".join(words)))
    rows += [
        (300 + i, random_text(2).upper() if i % 2 else random_text(2))
        for i in range(50)
    ]
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    cluster_ids = reference_component_ids(
        [doc_id for doc_id, _ in rows], brute_force_pairs(fingerprints)
    )
    return [
        (*row, signed(bits), cluster_id)
        for row, bits, cluster_id in zip(rows, fingerprints, cluster_ids)
    ]


def test_clusters_match_brute_force(spark, classed, large_tables):
    clusters_df = simhash.near_copy_classes(documents(spark, classed), group_rows=8)
    assert collect_sorted(clusters_df) == sort_rows(
        (doc_id, bits, cluster_id) for doc_id, _, bits, cluster_id in classed
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark, classed):
    docs_df = documents(spark, classed)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        (doc_id, text)
        for doc_id, text, _, cluster_id in classed
        if doc_id == cluster_id
    }
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(expected)


@pytest.mark.parametrize("size", [1, 5])
def test_custom_shingle_sizes_match_reference_across_window_boundaries(spark, size):
    texts = [random_text(4, 12_000), "a b", "b " + " " * 70_000 + "c"]
    fingerprints_df = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint("text", size)
    )
    expected = [signed(plain_fingerprint(text, size)) for text in texts]
    assert collect_sorted(fingerprints_df) == list(enumerate(expected))


def test_tiling_finds_all_pairs_and_prunes_by_popcount():
    fingerprints = sorted(make_fingerprint_chains(800), key=int.bit_count)
    array = np.array(fingerprints, np.uint64)
    for other in (array, array.copy()):
        tiles = list(simhash.find_pairs_by_tile(array, other, 3, tile_rows=16))
        pairs = {pair for tile in tiles for pair in zip(*tile) if pair[0] < pair[1]}
        assert pairs == set(brute_force_pairs(fingerprints))
        assert len(tiles) < 0.6 * (len(fingerprints) / 16) ** 2


@pytest.mark.parametrize(
    "fingerprints, keys", [(0, 4), (10**8, 4), (10**10, 10), (10**12, 20)]
)
def test_key_masks_scale_with_corpus_and_tolerate_any_three_bit_flips(
    fingerprints, keys
):
    masks = np.array(simhash.key_masks(3, fingerprints)).view(np.uint64)
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)], "u8"
    )
    assert len(masks) == keys and (flip_masks[:, None] & masks == 0).any(1).all()
    assert fingerprints >> int(np.bitwise_count(masks).min()) < simhash.GROUP_ROWS


@pytest.mark.parametrize("radius, keyed_as", [(3, 600), (6, 600), (3, 10**10)])
def test_grouping_and_blocking_preserve_connected_components(
    spark, monkeypatch, radius, keyed_as
):
    masks = simhash.key_masks(radius, keyed_as)
    monkeypatch.setattr(simhash, "key_masks", lambda *_: masks)
    fingerprints = make_fingerprint_chains(600)
    nodes = list(map(signed, fingerprints))
    nodes_df = materialize(
        create_local_dataframe(spark, list(zip(nodes)), "node bigint")
    )
    roots_df = find_component_roots(
        simhash.build_fingerprint_edges(nodes_df, radius, 12, block_rows=24)
    )
    expected = zip(
        nodes, reference_component_ids(nodes, brute_force_pairs(fingerprints, radius))
    )
    assert collect_sorted(roots_df) == sorted(
        (node, root) for node, root in expected if node != root
    )
