"""Token counts and token ids of whole texts, by batch encoding in Arrow functions.

The texts of an Arrow batch are treated as one run of bytes, which is cut at the tokenizer's safe
boundaries and worked off in batches of equal bytes. So the tokenizer never sees a long text whole.
Most parts are words that the task has met before, and only the new ones are encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.buffers import iter_offset_batches, slice_as_binary, to_utf8_buffer
from tripmart.llm.vocabulary import Encoder, Vocabulary

BATCH_BYTES = 4 << 20

# About a million words. A task that has met more forgets them and starts anew.
MAX_REMEMBERED_BYTES = 16 << 20


def token_count(
    text: Column | str, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> Column:
    """The number of tokens of a whole text, without added special tokens; 0 if null or empty.

    Bytes that are no UTF-8 count as replacement characters.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(vocabulary.load(), batch_bytes)
        for texts in batches:
            yield pa.array(encoder.lengths(texts))

    return count(F.make_valid_utf8(text))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """`doc_id`, `n_bytes` (UTF-8) and `n_tokens` of every row, without a shuffle.

    A null text counts as empty. Rows with null or repeated ids are counted like any other, and
    further columns are ignored.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", vocabulary, batch_bytes).alias("n_tokens"),
    )


class BatchEncoder:
    """Encodes the Arrow batches of one task."""

    def __init__(self, encoder: Encoder, batch_bytes: int = BATCH_BYTES):
        self._id_type = np.dtype("<u2" if encoder.size <= 1 << 16 else "<u4")
        self._encoder = encoder
        self._batch_bytes = batch_bytes
        id_lists = pa.list_(pa.from_numpy_dtype(self._id_type))
        self._ids = _BatchCache(lambda parts: encoder.encode(parts).cast(id_lists))
        self._lengths = _BatchCache(lambda parts: encoder.encode(parts).value_lengths())

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text. No id is kept."""
        lengths = np.zeros(len(texts), np.int64)
        for parts, first_parts in self._batches(texts):
            before = np.concatenate(
                [[0], np.cumsum(self._lengths.of(parts).to_numpy())]
            )
            lengths += np.diff(before[first_parts])
        return lengths

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many belong to each."""
        ids = [np.empty(0, self._id_type)]
        lengths = np.zeros(len(texts), np.int64)
        for parts, first_parts in self._batches(texts):
            encoded = self._ids.of(parts)
            ids.append(encoded.flatten().to_numpy())
            lengths += np.diff(encoded.offsets.to_numpy()[first_parts])
        return np.concatenate(ids), lengths

    def _batches(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Batches of parts, each with the positions among them that bound the texts."""
        if self._encoder.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        data, bounds = to_utf8_buffer(texts)
        for cuts in iter_offset_batches(
            data, bounds, self._encoder.safe_cuts, self._batch_bytes
        ):
            yield slice_as_binary(data, cuts), np.searchsorted(cuts[:-1], bounds)


class _BatchCache:
    """The results of a batch function for the parts of text that it has seen lately."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._parts = pa.array([], pa.large_binary())
        self._results: list[pa.Array] = []

    def of(self, parts: pa.Array) -> pa.Array:
        if self._parts.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        # Codes are given in order of appearance, so the known parts keep theirs.
        known = len(self._parts)
        coded = pa.concat_arrays([self._parts, parts]).dictionary_encode()
        self._parts = coded.dictionary
        # Arrow would keep the pages of the hash table, which is several times as large.
        pa.default_memory_pool().release_unused()
        if len(self._parts) > known:
            self._results.append(self._encode(self._parts[known:]))
        return pa.concat_arrays(self._results).take(coded.indices[known:])
