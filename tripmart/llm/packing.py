"""Pack documents into training sequences using first-fit decreasing within randomised groups.

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into groups
of a few million tokens, and each group is packed independently. This is the only shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.buffers import (
    concat_ranges,
    split_batches_by_bytes,
    slice_as_binary,
    to_utf8_buffer,
)
from tripmart.llm.tokens import BatchEncoder
from tripmart.llm.vocabulary import Vocabulary
from tripmart.session import limit_arrow_batches

SEQUENCE_TOKENS = 2048

# About 1,500 sequences of prose, so one half-empty sequence per group wastes under 0.1%.
GROUP_BYTES = 8 << 20

# Encode in small slices, because tokenization uses many times the text's size in memory.
_SLICE_BYTES = 1 << 20

_PIECE_OVERHEAD_BYTES = 64
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and assign every token to one sequence position.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `doc_tokens`, `ids`
    (little-endian uint32), `sequence_id` (unique, not consecutive) and `offset` within the sequence.

    Null or empty text produces only `end_id`. All rows are packed, including those with null or
    duplicate ids. Pieces of equal length are ordered by id. Other columns are ignored.
    """
    limit_arrow_batches(docs.sparkSession)
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
        + _PIECE_OVERHEAD_BYTES
    )
    num_groups = math.ceil(
        (docs.select(F.sum(row_bytes)).first()[0] or 1) / group_bytes
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )

    def pack(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        return _pack_group(
            key[0].as_py(), pieces.drop_columns(["copy", "group"]), sequence_tokens
        )

    tokenize_and_split = partial(_cut, vocabulary, end_id, sequence_tokens)
    piece_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "ids", "copy")
    return (
        texts.mapInArrow(tokenize_and_split, f"{_PIECE_SCHEMA}, copy bigint")
        .withColumn("group", F.pmod(piece_hash, F.lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint")
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, padded `ids` and piece `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def first_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the first bin that fits it, yielding the bin index and offset.

    Bins are the leaves of a tournament tree. Each node stores the maximum free space in its
    subtree, so both search and update take logarithmic time (Johnson, 1974).
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def _cut(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Slices slightly exceed their target size, so allow headroom to encode each in one pass.
    encoder = BatchEncoder(vocabulary.load(), _SLICE_BYTES * 5 // 4)
    seen_counts = Counter()
    for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
        ids, lengths = encoder.ids(batch["text"])
        terminated_ids = np.insert(ids, np.cumsum(lengths), end_id)
        pieces = _split_into_pieces(
            batch["doc_id"], terminated_ids, lengths + 1, capacity
        )
        yield pieces.append_column("copy", _number_duplicates(pieces, seen_counts))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = concat_ranges(0, piece_counts) * capacity
    length = np.minimum(doc_tokens[doc_indices] - start, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": _split_token_ids(ids, length),
        }
    )


def _number_duplicates(pieces: pa.RecordBatch, seen_counts: Counter) -> pa.Array:
    """Number duplicate pieces within a task, as a salt that spreads them across groups."""
    salts = []
    checksums = (zlib.crc32(ids.as_buffer()) for ids in pieces["ids"])
    for key in map(
        hash, zip(pieces["doc_id"].to_pylist(), pieces["start"].to_pylist(), checksums)
    ):
        salts.append(seen_counts[key])
        seen_counts[key] += 1
    return pa.array(salts, pa.int64())


def _pack_group(group_id: int, pieces: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    lengths = pieces["length"].to_numpy()
    bins, offsets = np.array(list(first_fit(lengths.tolist(), capacity))).T

    # Token ids are shuffled in the narrowest type that fits the vocabulary; widen them to uint32.
    id_bytes, _ = to_utf8_buffer(pieces["ids"].combine_chunks())
    ids = id_bytes.view(f"<u{len(id_bytes) // lengths.sum()}").astype("<u4")
    return (
        pieces.drop_columns("ids")
        .append_column("ids", _split_token_ids(ids, lengths))
        .append_column("sequence_id", pa.array((group_id << 32) + bins))
        .append_column("offset", pa.array(offsets))
    )


def _split_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return slice_as_binary(ids, np.concatenate([[0], np.cumsum(lengths)])).cast(
        pa.binary()
    )
