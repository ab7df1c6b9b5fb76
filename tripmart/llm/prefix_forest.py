"""LSH forest (Bawa, Condie and Ganesan, 2005) over the unit vectors of one shard.

Each tree is a sorted array with one long hash per vector, where each bit records the side of a
random hyperplane. Vectors that share a hash prefix with a query form a contiguous range of that
array. A search finds the longest matching prefix in each tree, then shortens the prefixes of all
trees in lockstep.

The stopping criterion follows Aumueller et al. (2019): stop once a vector as close as the current
k-th neighbour would have been retrieved with the target probability. The recall guarantee therefore
holds for every query, regardless of the data distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tripmart.llm.buffers import concat_ranges

# The remaining 8 bits of a key hold the tree index, so all trees can be searched in one array.
HASH_BITS = 56
MAX_TREES = 256

_BATCH_ROWS = 512


class PrefixForest:
    """LSH forest index over unit vectors. Similarity ties are broken by the lowest position."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        if not 1 <= trees <= MAX_TREES:
            raise ValueError(f"a forest has 1 to {MAX_TREES} trees")
        shape = vectors.shape[1], trees * HASH_BITS
        self._units, self._trees = vectors, trees
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        keys = np.concatenate(list(self._hash(vectors))).T
        self._members = keys.argsort(1).astype(np.int32).ravel()
        self._keys = np.sort(keys, 1).ravel()

    def search(
        self, queries: np.ndarray, exclusions: list[slice], k: int, recall: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's approximate top-k positions and cosines, skipping its excluded slice."""
        hashes = (keys for batch in self._hash(queries) for keys in batch)
        for query, keys, excluded in zip(queries, hashes, exclusions):
            unseen = np.ones(len(self._units), bool)
            unseen[excluded] = False
            neighbours = np.empty(0, np.intp)
            cosines = np.empty(0)
            for depth, candidates in self._ascend(keys):
                is_candidate = np.zeros(len(unseen), bool)
                is_candidate[candidates] = True
                new_candidates = np.flatnonzero(is_candidate & unseen)
                unseen[new_candidates] = False
                scores = np.einsum(
                    "ij,j->i", self._units.take(new_candidates, 0), query
                )
                neighbours, cosines = _top_k(
                    np.append(neighbours, new_candidates), np.append(cosines, scores), k
                )
                if (
                    len(neighbours) == k
                    and self._chance_to_meet(cosines[-1], depth) >= recall
                ):
                    break
            yield neighbours, cosines

    def _hash(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of hash keys, with one row per vector and one column per tree."""
        for start in range(0, len(vectors), _BATCH_ROWS):
            sign_bits = (
                vectors[start : start + _BATCH_ROWS].astype(np.float32) @ self._planes
                > 0
            )
            keys = np.empty((len(sign_bits), self._trees, 8), np.uint8)
            keys[..., 0] = np.arange(self._trees)
            keys[..., 1:] = np.packbits(sign_bits).reshape(
                len(sign_bits), self._trees, 7
            )
            yield keys.view(">u8")[..., 0].astype(np.uint64)

    def _descend(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query key's insertion point and longest matching prefix length per tree."""
        positions = np.searchsorted(self._keys, keys)
        min_xor = (self._keys.take([positions - 1, positions], mode="clip") ^ keys).min(
            0
        )
        powers = np.uint64(1) << np.arange(HASH_BITS, dtype=np.uint64)
        return positions, HASH_BITS - np.searchsorted(powers, min_xor, "right")

    def _ascend(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each depth from the deepest match up to the roots, with the candidates it adds."""
        lows, depths = self._descend(keys)
        highs = lows.copy()
        for depth in range(depths.max(), -1, -1):
            trees = np.flatnonzero(depths >= depth)
            suffix_mask = np.uint64((1 << HASH_BITS - depth) - 1)
            low = np.searchsorted(self._keys, keys[trees] & ~suffix_mask)
            high = np.searchsorted(self._keys, keys[trees] | suffix_mask, "right")
            starts = np.append(low, highs[trees])
            ends = np.append(lows[trees], high)
            lows[trees], highs[trees] = low, high
            yield depth, self._members[concat_ranges(starts, ends - starts)]

    def _chance_to_meet(self, cosine: float, depth: int) -> float:
        bit_collision_prob = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        return 1 - (1 - bit_collision_prob**depth) ** self._trees


def _top_k(
    positions: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(cosines) > k:
        meets_cutoff = cosines >= np.partition(cosines, -k)[-k]
        positions = positions[meets_cutoff]
        cosines = cosines[meets_cutoff]
    order = np.lexsort((positions, -cosines))[:k]
    return positions[order], cosines[order]
