"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each vector is split into two subvectors, each with its own codebook. A cell is a pair of codewords,
one from each codebook, so two small codebooks define a very large grid of cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

KMEANS_ROUNDS = 12
CALIBRATION_PAIRS = 20_000

_BATCH_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a probe margin, in squared distance beyond that of the nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        codewords: int,
        threshold: float,
        target_recall: float,
        seed: int,
    ) -> MultiIndex:
        """Fit the codebooks with k-means and find the smallest margin that meets `target_recall`.

        Recall is calibrated on the worst case: pairs with cosine similarity exactly `threshold`.
        These are generated by rotating sample vectors towards others, so the sample does not need
        to contain any.
        """
        rng = np.random.default_rng(seed)
        index = cls(
            tuple(
                _fit_kmeans(half, codewords, rng) for half in _split_subvectors(sample)
            )
        )
        margins = [
            index._needed_margins(*_sample_pairs_at_cosine(threshold, sample, rng))
            for _ in range(0, CALIBRATION_PAIRS, _BATCH_ROWS)
        ]
        return replace(
            index, margin=float(np.quantile(margins, target_recall, method="higher"))
        )

    @property
    def dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cells within the margin (flattened, nearest first) and cell count."""
        cells, counts = [], []
        for start in range(0, len(vectors), _BATCH_ROWS):
            steps = self._traverse(vectors[start : start + _BATCH_ROWS])
            rows, probed_cells = map(np.concatenate, zip(*steps))
            cells.append(probed_cells[np.argsort(rows, kind="stable")])
            counts.append(np.bincount(rows))
        return np.concatenate(cells), np.concatenate(counts)

    def _traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence algorithm on a batch, yielding active rows and their next cells.

        With both codebooks sorted by distance, the probed cells form a prefix of each grid row.
        `cursors` holds the prefix lengths, and the next cell is the nearest one on that frontier.
        """
        first_dists, second_dists = self._excesses(vectors)
        first_codes = first_dists.argsort(1)
        second_codes = second_dists.argsort(1)
        first_dists.sort(1)
        second_dists = np.pad(
            np.sort(second_dists, 1), [(0, 0), (0, 1)], constant_values=np.inf
        )
        cursors = np.zeros(first_dists.shape, np.intp)
        rows = np.arange(len(vectors))
        width = 1
        while len(rows):
            frontier = (
                first_dists[rows, :width]
                + second_dists[rows[:, None], cursors[rows, :width]]
            )
            within_margin = frontier.min(1) <= self.margin
            rows = rows[within_margin]
            rank = frontier.argmin(1)[within_margin]
            pair = first_codes[rows, rank], second_codes[rows, cursors[rows, rank]]
            yield rows, pair[0] * len(self.codebooks[1]) + pair[1]
            cursors[rows, rank] += 1
            width = max(width, rank.max(initial=0) + 2)

    def _excesses(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each subvector's squared distances to the codewords, minus their minimum."""
        distances = map(_relative_distances, _split_subvectors(vectors), self.codebooks)
        return [half - half.min(1, keepdims=True) for half in distances]

    def _needed_margins(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the smallest margin at which one vector of a pair probes the other's nearest cell."""
        rows = np.arange(len(left))
        halves = list(zip(self._excesses(left), self._excesses(right)))
        forward = sum(
            left_dists[rows, right_dists.argmin(1)]
            for left_dists, right_dists in halves
        )
        reverse = sum(
            right_dists[rows, left_dists.argmin(1)]
            for left_dists, right_dists in halves
        )
        return np.minimum(forward, reverse)


def _split_subvectors(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, 2, axis=1)


def _relative_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from each row to each centre, minus the row's squared norm."""
    return (centres**2).sum(1) - 2 * rows @ centres.T


def _fit_kmeans(
    rows: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rows[rng.permutation(len(rows))[:num_clusters]]
    batches = np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))
    for _ in range(KMEANS_ROUNDS):
        labels = np.concatenate(
            [_relative_distances(batch, centres).argmin(1) for batch in batches]
        )
        sums = np.zeros_like(centres)
        sizes = np.bincount(labels, minlength=len(centres))
        np.add.at(sums, labels, rows)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _sample_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    anchors, targets = sample[rng.integers(len(sample), size=(2, _BATCH_ROWS))]
    orthogonal = targets + rng.normal(0, 1e-3, targets.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
