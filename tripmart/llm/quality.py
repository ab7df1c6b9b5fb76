"""Byte-level text quality classifier, implemented as a small convolutional network in NumPy.

Each document is split into overlapping chunks. A chunk's one-hot bytes pass through a convolution,
max pooling and a hidden layer. The chunk logits are averaged to produce one probability, so long
documents are neither truncated nor more likely to be rejected than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.buffers import concat_ranges, to_utf8_buffer
from tripmart.llm.logistic import sigmoid
from tripmart.llm.samples import labelled_sample

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_BYTES = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 16

MAX_SAMPLE_ROWS = 8000
MAX_SAMPLE_BYTES = 32 << 20
TRAINING_STEPS = 500
BATCH_TEXTS = 16
LEARNING_RATE = 0.02

# Padding id for texts shorter than a chunk. Ids 0 to 255 are the byte values.
_PAD_ID = 256
_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1

# Sized so that a block's activations fit in the CPU cache.
_BLOCK_CHUNKS = 24
_BATCH_CHUNKS = 4096


class Network(NamedTuple):
    """Model weights. `filters` is indexed by window offset, byte id and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Network:
        weights = (
            rng.normal(0, 0.1, (FILTER_BYTES, _PAD_ID + 1, NUM_FILTERS)),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability for each full text. Null or empty text is one chunk of padding."""
        logits = np.full(len(texts), float(self.output_bias[0]))
        for rows, chunk_weights, byte_ids in _iter_chunk_batches(texts):
            pooled = np.concatenate(
                [block.max(0) for block in self._activations(byte_ids)]
            )
            logits += np.bincount(
                rows, chunk_weights * (self._units(pooled) @ self.output), len(texts)
            )
        return sigmoid(logits)

    def gradient(self, texts: pa.Array, targets: np.ndarray) -> Network:
        """Return the mean log loss gradient. Max pooling backpropagates only to the argmax window."""
        rows, chunk_weights, pooled, windows = map(
            np.concatenate, zip(*self._winners(texts))
        )
        activations = self._units(pooled)
        logits = (
            np.bincount(rows, chunk_weights * (activations @ self.output))
            + self.output_bias
        )
        grad_logits = (sigmoid(logits) - targets) / len(targets)
        grad_chunks = grad_logits[rows] * chunk_weights
        grad_hidden = np.outer(grad_chunks, self.output) * (1 - activations**2)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        flat_indices = windows.transpose(2, 0, 1) * NUM_FILTERS + np.arange(NUM_FILTERS)
        grad_filters = [
            np.bincount(idx.ravel(), grad_pooled, self.filters[0].size)
            for idx in flat_indices
        ]
        return Network(
            np.reshape(grad_filters, self.filters.shape),
            pooled.T @ grad_hidden,
            grad_hidden.sum(0),
            grad_chunks @ activations,
            grad_logits.sum(keepdims=True),
        )

    def _units(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled.astype(np.float64) @ self.hidden + self.hidden_bias)

    def _activations(self, byte_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution output for each block, indexed by position, chunk and filter."""
        for start in range(0, len(byte_ids), _BLOCK_CHUNKS):
            block = np.ascontiguousarray(
                byte_ids[start : start + _BLOCK_CHUNKS].T, np.intp
            )
            total = self.filters[0].take(block[:_POSITIONS], 0)
            for offset in range(1, FILTER_BYTES):
                total += self.filters[offset].take(
                    block[offset : offset + _POSITIONS], 0
                )
            yield total

    def _winners(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Like `_iter_chunk_batches`, but yield each filter's max activation and its byte window."""
        for rows, chunk_weights, byte_ids in _iter_chunk_batches(texts):
            pooled, positions = map(
                np.concatenate, zip(*map(_max_pool, self._activations(byte_ids)))
            )
            chunk_indices = np.arange(len(byte_ids))[:, None, None]
            windows = byte_ids[
                chunk_indices, positions[..., None] + np.arange(FILTER_BYTES)
            ]
            yield rows, chunk_weights, pooled, windows


def train_network(
    docs: DataFrame,
    labels: DataFrame,
    target: str = "quality",
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Network:
    """Train on at most `max_rows` and `max_bytes` of labelled texts (see `labelled_sample`).

    `labels` needs `doc_id` and the `target` column, in [0, 1]. With no labels, every score is 0.5.
    """
    sample = (
        labelled_sample(docs, labels, [target], max_rows, max_bytes)
        .toArrow()
        .sort_by("draw")
    )
    targets = pc.list_flatten(sample["targets"]).to_numpy()
    return fit_network(sample["text"].combine_chunks(), targets, steps, seed)


def fit_network(
    texts: pa.Array, targets: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 0
) -> Network:
    """Fit on random batches of full texts with Adam (Kingma and Ba, 2015) and learning rate decay."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step in range(1, steps + 1 if len(texts) else 0):
        batch = rng.integers(len(texts), size=BATCH_TEXTS)
        gradients = network.gradient(texts.take(batch), targets[batch])
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def quality_score(text: Column | str, network: Network) -> Column:
    """Return the probability that the full text has label 1, based only on its bytes."""

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(network.predict(texts))

    return predict(text)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Return `doc_id` and `score` for every row, without a shuffle.

    Null text is scored as empty text. Rows with null or duplicate ids are scored normally, and
    other columns are ignored.
    """
    return docs.select("doc_id", quality_score("text", network).alias("score"))


def _max_pool(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maxima over all positions and one position for each. Much faster than `argmax`."""
    pooled = activations.max(0)
    positions = np.zeros(pooled.size, np.intp)
    max_positions, flat_indices = np.divmod(
        np.flatnonzero(activations == pooled), pooled.size
    )
    positions[flat_indices] = max_positions
    return pooled, positions.reshape(pooled.shape)


def _iter_chunk_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunk batches as row indices, weights (1 / the row's chunk count) and byte ids.

    The last chunk of each text is shifted back to align with the end of the text.
    """
    data, bounds = to_utf8_buffer(texts)
    data = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(data, CHUNK_BYTES)
    lengths = np.diff(bounds)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 - (-last_starts // CHUNK_STRIDE)
    all_rows = np.repeat(np.arange(len(texts)), counts)
    starts = bounds[all_rows] + np.minimum(
        concat_ranges(0, counts) * CHUNK_STRIDE, last_starts[all_rows]
    )
    for batch_start in range(0, len(starts), _BATCH_CHUNKS):
        batch = slice(batch_start, batch_start + _BATCH_CHUNKS)
        rows = all_rows[batch]
        byte_ids = windows[starts[batch]].astype(np.int16)
        byte_ids[np.arange(CHUNK_BYTES) >= lengths[rows, None]] = _PAD_ID
        yield rows, 1 / counts[rows], byte_ids
