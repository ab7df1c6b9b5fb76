"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic regression model over words, stems and punctuation sequences. The
models run in order, each using the probabilities of the preceding categories as extra features.
During training, those features are out-of-fold predictions, so later models learn how reliable the
earlier ones are on unseen texts.

Term features are binary and are not normalized by text length, so a short insult in a long
document isn't diluted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.buffers import iter_offset_batches, to_utf8_buffer
from tripmart.llm.logistic import SparseRows, fit_logistic, sigmoid
from tripmart.llm.samples import labelled_sample
from tripmart.session import limit_arrow_batches

MAX_SAMPLE_ROWS = 16_000
MAX_SAMPLE_BYTES = 48 << 20
FOLDS = 3
THRESHOLD = 0.5

# Select the terms most strongly associated with each category, using a G-test at the 0.1% level.
MAX_TERMS = 4096
MIN_EVIDENCE = 10.83
REGULARIZATION_STRENGTH = 1.0

# A stem is a fixed-length byte prefix of a word, which keeps stemming language-independent.
STEM_BYTES = 4

_BATCH_BYTES = 1 << 18
_SPACE, _WORD, _SIGN = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if code <= 0x20
            else _WORD if code >= 0x80 or chr(code).isalnum() else _SIGN
        )
        for code in range(256)
    ],
    np.uint8,
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression model for one category.

    `earlier` holds the coefficients for the preceding categories' probabilities and the intercept.
    """

    terms: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """Categories and their classifiers, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        vocabulary = np.unique(np.concatenate([model.terms for model in self.links]))
        rows, terms = _distinct_terms(texts, pa.array(vocabulary))
        matrix = _DocumentTermMatrix(
            len(texts), rows, np.searchsorted(vocabulary, terms), vocabulary
        )
        probabilities = np.empty((len(texts), 0))
        for model in self.links:
            probabilities = np.column_stack(
                [probabilities, matrix.apply(model, probabilities)]
            )
        return probabilities


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    num_folds: int = FOLDS,
) -> ClassifierChain:
    """Fit a chain on at most `max_rows` and `max_bytes` of labelled texts (see `labelled_sample`).

    `labels` has `doc_id` and one column in [0, 1] per category. Identical texts are deduplicated to
    prevent leakage between folds. If there are no labels, every predicted probability is 0.5.
    """

    @F.arrow_udf("array<int>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        rows, terms = _distinct_terms(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), terms)

    sample_df = labelled_sample(docs, labels, categories, max_rows, max_bytes)
    sample = sample_df.select(
        "draw", "targets", extract_terms("text").alias("terms")
    ).toArrow()
    sample = sample.sort_by("draw")
    targets = pc.list_flatten(sample["targets"]).to_numpy().reshape(-1, len(categories))
    fold_ids = sample["draw"].to_numpy() % num_folds
    matrix = _DocumentTermMatrix.of(sample["terms"].combine_chunks())
    # Release the memory of the sample and its copies, which Arrow would retain during training.
    del sample
    pa.default_memory_pool().release_unused()

    models = []
    oof_probs = np.empty((len(targets), 0))
    for target in targets.T:
        models.append(matrix.fit(oof_probs, target, np.ones(len(target), bool)))
        if len(models) < len(categories):
            oof_probs = np.column_stack(
                [oof_probs, matrix.out_of_fold(oof_probs, target, fold_ids)]
            )
    return ClassifierChain(tuple(categories), tuple(models))


def category_probabilities(text: Column | str, chain: ClassifierChain) -> Column:
    """Return the full text's category probabilities in chain order, treating null as empty."""

    @F.arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(chain.links)
        return pa.ListArray.from_arrays(offsets, chain.predict(texts).ravel())

    return predict(F.make_valid_utf8(text))


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_on: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `rejected` and a `<category>_probability` per category, without a shuffle.

    A row is rejected if the probability of any category in `reject_on` exceeds `threshold`. Every
    row is scored, even if its id is null or duplicated. Extra input columns are ignored.
    """
    limit_arrow_batches(docs.sparkSession)
    scored = docs.select(
        "doc_id", category_probabilities("text", chain).alias("probabilities")
    )
    probabilities = F.col("probabilities")
    return scored.select(
        "doc_id",
        _is_rejected(probabilities, chain, reject_on, threshold).alias("rejected"),
        *(
            probabilities[index].alias(f"{category}_probability")
            for index, category in reversed(list(enumerate(chain.categories)))
        ),
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_on: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that `score_toxicity` doesn't reject, unchanged and without a shuffle."""
    limit_arrow_batches(docs.sparkSession)
    return docs.filter(
        ~_is_rejected(
            category_probabilities("text", chain), chain, reject_on, threshold
        )
    )


def _is_rejected(
    probabilities: Column,
    chain: ClassifierChain,
    reject_on: Sequence[str],
    threshold: float,
) -> Column:
    cutoffs = F.lit(
        [threshold if category in reject_on else 1.0 for category in chain.categories]
    )
    return F.array_contains(
        F.zip_with(probabilities, cutoffs, lambda p, cutoff: p > cutoff), True
    )


@dataclass(frozen=True)
class _DocumentTermMatrix:
    """Sparse binary matrix of `count` documents by sorted `terms`, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, term_lists: pa.ListArray) -> _DocumentTermMatrix:
        flat_terms = term_lists.flatten()
        terms = flat_terms.unique().sort()
        rows = np.repeat(
            np.arange(len(term_lists), dtype=np.int32), term_lists.value_lengths()
        )
        return cls(
            len(term_lists),
            rows,
            pc.index_in(flat_terms, terms).to_numpy(),
            terms.to_numpy(),
        )

    def apply(self, model: CategoryClassifier, prev_probs: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(self.terms))
        weights[np.searchsorted(self.terms, model.terms)] = model.weights
        nonzero = (weights != 0)[self.columns]
        logits = np.bincount(
            self.rows[nonzero], weights[self.columns[nonzero]], self.count
        )
        return sigmoid(logits + _add_intercept(prev_probs) @ model.earlier)

    def out_of_fold(
        self, prev_probs: np.ndarray, target: np.ndarray, fold_ids: np.ndarray
    ) -> np.ndarray:
        """Return out-of-fold probabilities, repeating feature selection and fitting per fold."""
        probs = np.empty(self.count)
        for fold in np.unique(fold_ids):
            holdout = fold_ids == fold
            probs[holdout] = self.apply(
                self.fit(prev_probs, target, ~holdout), prev_probs
            )[holdout]
        return probs

    def fit(
        self, prev_probs: np.ndarray, target: np.ndarray, is_train: np.ndarray
    ) -> CategoryClassifier:
        """Fit on the training rows, scaling terms by log-count ratio (Wang and Manning, 2012)."""
        selected, ratios = self._telling_terms(
            is_train & (target >= 0.5), is_train & (target < 0.5)
        )
        column_map = np.full(len(self.terms), -1, np.int32)
        column_map[selected] = np.arange(len(selected))
        mask = (column_map >= 0)[self.columns] & is_train[self.rows]
        rows = (np.cumsum(is_train) - 1)[self.rows[mask]]
        columns = column_map[self.columns[mask]]
        matrix = SparseRows(
            rows, columns, ratios[columns], (int(is_train.sum()), len(selected))
        )
        term_weights, dense_weights = fit_logistic(
            matrix,
            _add_intercept(prev_probs[is_train]),
            target[is_train],
            REGULARIZATION_STRENGTH,
        )
        return CategoryClassifier(
            self.terms[selected], term_weights * ratios, dense_weights
        )

    def _telling_terms(
        self, positive: np.ndarray, negative: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the columns significantly more frequent in positive rows, and their log ratios."""
        sizes = np.array([[positive.sum()], [negative.sum()]])
        counts = np.array([self._counts(positive), self._counts(negative)])
        candidates = np.flatnonzero(counts[0] * sizes[1] > counts[1] * sizes[0])
        counts = counts[:, candidates]
        pooled = _log_likelihood(counts.sum(0), sizes.sum())
        g_statistic = 2 * (_log_likelihood(counts, sizes).sum(0) - pooled)
        selected = np.argsort(-g_statistic, kind="stable")[:MAX_TERMS]
        selected = selected[g_statistic[selected] >= MIN_EVIDENCE]
        smoothed_freqs = (
            counts[:, selected] + sizes / max(sizes.sum(), 1)
        ) / np.maximum(sizes, 1)
        return candidates[selected], np.log(smoothed_freqs[0] / smoothed_freqs[1])

    def _counts(self, row_mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(self.terms), np.int64)
        np.add.at(counts, self.columns[row_mask[self.rows]], 1)
        return counts


def _log_likelihood(hits: np.ndarray, trials: np.ndarray) -> np.ndarray:
    xlogx = [
        count * np.log(np.maximum(count, 1)) for count in (hits, trials - hits, trials)
    ]
    return xlogx[0] + xlogx[1] - xlogx[2]


def _add_intercept(columns: np.ndarray) -> np.ndarray:
    return np.column_stack([columns, np.ones(len(columns))])


def _distinct_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, ...]:
    """Return distinct (row, term) pairs sorted by row, optionally restricted to `vocabulary`."""
    pairs = [np.empty(0, np.int64)]
    for rows, terms in _hash_terms(texts):
        selected = (
            slice(None)
            if vocabulary is None
            else np.asarray(pc.is_in(terms, vocabulary))
        )
        pairs.append(
            _sorted_unique(rows[selected] << 32 | terms[selected].view(np.uint32))
        )
    distinct = _sorted_unique(np.concatenate(pairs))
    return distinct >> 32, distinct.astype(np.int32)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _hash_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and 32-bit hashes of lowercased tokens and their stems.

    A token is a run of non-whitespace bytes of the same class (word or punctuation).
    """
    data, bounds = to_utf8_buffer(pc.utf8_lower(texts))
    for offsets in iter_offset_batches(
        data, bounds, _find_token_boundaries, _BATCH_BYTES
    ):
        is_term = _BYTE_CLASSES[data[offsets[:-1]]] != _SPACE
        runs_per_text = np.diff(np.searchsorted(offsets[:-1], bounds))
        rows = np.repeat(np.arange(len(texts)), runs_per_text)[is_term]
        starts = offsets[:-1][is_term] - offsets[0]
        lengths = np.diff(offsets)[is_term]

        # Hash each token using only its length and its first and last eight bytes.
        padded = np.concatenate([data[offsets[0] : offsets[-1]], np.zeros(8, np.uint8)])
        windows = np.ndarray(len(padded) - 8, "<u8", padded, strides=1)
        mask = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        prefixes = windows[starts] & mask
        suffixes = windows[starts + np.maximum(lengths - 8, 0)] & mask
        yield rows, _fibonacci_hash(
            _fibonacci_hash(prefixes) + suffixes + lengths.view(np.uint64)
        ).astype(np.int32)
        to_stem = np.flatnonzero(lengths > STEM_BYTES)
        yield rows[to_stem], _fibonacci_hash(
            prefixes[to_stem] & _LOW_BYTE_MASKS[STEM_BYTES]
        ).astype(np.int32)


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    byte_classes = _BYTE_CLASSES.take(data)
    return np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1


def _fibonacci_hash(values: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing, then XOR the high 32 bits into the low 32 bits."""
    hashed = values * np.uint64(0x9E3779B97F4A7C15)
    return hashed ^ (hashed >> np.uint64(32))
