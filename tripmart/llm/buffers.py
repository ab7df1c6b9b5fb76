"""NumPy views of Arrow text columns for vectorized byte-level processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of `data` between consecutive offsets as a zero-copy binary array."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], text_col: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with up to `batch_bytes` of `text_col`, plus at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // batch_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch[start:end]


def iter_offset_batches(
    data: np.ndarray,
    text_offsets: np.ndarray,
    find_boundaries: Callable[[np.ndarray], np.ndarray],
    batch_bytes: int,
) -> Iterator[np.ndarray]:
    """Yield split offsets from text ends and `find_boundaries`, in batches of similar byte size.

    A batch spans many short texts or part of a long one. It starts where the previous batch ended
    and exceeds `batch_bytes` only if there is no boundary within that many bytes.
    """
    start, window_bytes = 0, batch_bytes
    while start < len(data):
        stop = min(start + window_bytes, len(data))
        is_boundary = np.zeros(stop - start + 1, bool)
        is_boundary[0] = True
        is_boundary[find_boundaries(data[start:stop])] = True
        is_boundary[
            text_offsets[(text_offsets >= start) & (text_offsets <= stop)] - start
        ] = True
        offsets = start + np.flatnonzero(is_boundary)
        if len(offsets) == 1:
            window_bytes *= 2
        else:
            yield offsets
            start = int(offsets[-1])
            window_bytes = batch_bytes


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
