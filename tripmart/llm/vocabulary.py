"""Load tokenizer files and find the points where each tokenizer can safely split a text.

A split point is safe if encoding both sides separately gives the same ids as encoding the whole
text. If that can't be determined from a tokenizer's configuration, its texts are not split.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tripmart.llm.buffers import slice_as_binary, to_utf8_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

# Serialized `normalizer_spec { add_dummy_prefix: false }`. Appending it overrides the model's value.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# Non-ASCII whitespace, plus the SentencePiece space marker.
_SPACES = [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "▁"]
_ENCODED_SPACES = [int.from_bytes(space.encode(), "big") for space in _SPACES]

_LINE_BYTES = 256
_TEXTS_PER_CALL = 32
_ID_LISTS = pa.list_(pa.int32())
_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])


@dataclass(frozen=True)
class Encoder:
    """A loaded tokenizer that encodes UTF-8 as lists of ids without adding or dropping tokens.

    If `leading_space` is set, the caller must prepend a space to each non-empty text.
    """

    size: int
    encode: Callable[[pa.Array], pa.ListArray]
    safe_cuts: Callable[[np.ndarray], np.ndarray]
    leading_space: bool = False


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer file contents, serialized with the tasks so executors don't need a local copy."""

    content: bytes
    suffix: str

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a `.json` (tokenizers) or `.model` (SentencePiece) file on the submitting machine.

        Defaults to the byte-level vocabulary in the directory given by `TOKENIZER_DIR`.
        """
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE))
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{file} is neither a .json nor a .model tokenizer")
        return cls(file.read_bytes(), file.suffix)

    def load(self) -> Encoder:
        return (
            _load_json_encoder(self.content)
            if self.suffix == ".json"
            else _load_sentencepiece_encoder(self.content)
        )


def _load_json_encoder(content: bytes) -> Encoder:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab_size = tokenizer.get_vocab_size()
    if not _splits_at_word_ends(tokenizer):
        return Encoder(
            vocab_size, partial(_encode_separately, tokenizer), _no_split_points
        )

    # Byte-level tokens represent each byte as one character.
    widths = np.array(
        [len(tokenizer.id_to_token(token_id)) for token_id in range(vocab_size)]
    )
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        widths[token_id] = len(added_token.content.encode())
    return Encoder(vocab_size, partial(_encode_joined, tokenizer, widths), _word_ends)


def _encode_separately(tokenizer: Tokenizer, parts: pa.Array) -> pa.ListArray:
    texts = parts.cast(pa.large_string())
    id_batches = []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        id_batches.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
    return pa.concat_arrays(id_batches)


def _encode_joined(
    tokenizer: Tokenizer, widths: np.ndarray, parts: pa.Array
) -> pa.ListArray:
    """Concatenate short parts into chunks, encode them, and split the ids by byte offset.

    This is twice as fast as encoding each part. Parts are only joined at safe split points.
    """
    data, bounds = to_utf8_buffer(parts)
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[_word_ends(data)] = True
    is_chunk_start = ~is_safe[bounds] | (np.diff(bounds // _LINE_BYTES, prepend=0) > 0)
    ids = _encode_separately(
        tokenizer, slice_as_binary(data, bounds[is_chunk_start])
    ).flatten()
    offsets = np.searchsorted(np.cumsum(widths[ids.to_numpy()]), bounds, "right")
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE whose added tokens are unaffected by splits at word ends."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or len(_word_ends(np.frombuffer(token.content.encode(), np.uint8)))
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    model = SentencePieceProcessor(model_proto=content)
    pieces = map(model.id_to_piece, range(len(model)))
    only_escapes_spaces = model.normalize("A  ﬁ\t ") == "▁A▁▁ﬁ\t▁"
    can_split = only_escapes_spaces and not any(
        "▁" in piece.lstrip("▁") for piece in pieces
    )
    if can_split:
        # Disable the dummy prefix, which would prepend a space to every part of a split text.
        model = SentencePieceProcessor(model_proto=content + _NO_DUMMY_PREFIX)

    def encode(parts: pa.Array) -> pa.ListArray:
        texts = parts.cast(pa.large_string()).to_pylist()
        return pa.array(model.encode(texts, num_threads=1), _ID_LISTS)

    return Encoder(
        len(model),
        encode,
        _spaces_after_words if can_split else _no_split_points,
        can_split,
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Find spaces and newlines after a word, and periods and commas after a letter or digit."""
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    whitespace = _positions_after_visible_char(
        data, (data == ord(" ")) | (data == ord("\n"))
    )
    return np.concatenate(
        [whitespace, punctuation[_ALPHANUMERIC[data[punctuation - 1]]]]
    )


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    return _positions_after_visible_char(data, data == ord(" "))


def _no_split_points(data: np.ndarray) -> np.ndarray:
    return np.empty(0, np.int64)


def _positions_after_visible_char(data: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the positions set in `mask` that follow a non-whitespace, non-control character."""
    positions = np.flatnonzero(mask[1:] & (data[:-1] > ord(" "))) + 1
    non_ascii = np.flatnonzero(data[positions - 1] >= 0x80)
    ends = positions[non_ascii]
    first, second, third = (
        data.take(ends - lag, mode="clip").astype(int) for lag in (3, 2, 1)
    )
    encoded = np.where(second >= 0xC0, 0, first << 16) | second << 8 | third
    return np.delete(positions, non_ascii[np.isin(encoded, _ENCODED_SPACES)])
