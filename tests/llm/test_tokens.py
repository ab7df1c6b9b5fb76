"""Test that splitting texts and caching their chunks does not change tokenizer output."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import collect_sorted
from tests.llm.corpus import documents, sort_rows, edge_case_documents
from tripmart.llm import tokens
from tripmart.llm.tokens import BatchEncoder, count_tokens
from tripmart.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary

FRAGMENTS = [
    *" \n\t\r.,'-|<>aZ09é😀漢。”»▁\x00\x1f\x85\xa0\u1680\u2003\u2028\u3000\u0301",
    *[
        "  ",
        "\n\n",
        " \n",
        "'s",
        "'ll",
        "word",
        " the",
        "...",
        "1,000.5",
        "<|endoftext|>",
        "<s>",
    ],
]


def reference_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    """Encode the unsplit texts directly with the underlying tokenizer library."""
    full_texts = [text or "" for text in texts]
    if vocabulary.suffix == ".model":
        return SentencePieceProcessor(model_proto=vocabulary.content).encode(full_texts)
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in full_texts]


@pytest.mark.parametrize("batch_bytes", [37, tokens.BATCH_BYTES])
@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_encoding_matches_full_text_encoding(file, batch_bytes, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 2000)
    rng = random.Random(2)
    vocabulary = Vocabulary.read(Path(os.environ[TOKENIZER_DIR_ENV_VAR], file))
    texts = [
        None,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)),
    ]
    expected = reference_token_ids(vocabulary, texts)
    encoder = BatchEncoder(vocabulary.load(), batch_bytes)
    ids, lengths = encoder.ids(pa.array(["sliced off", *texts])[1:])
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected
    assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize("line", ["word{} ", "漢字{}。\n", "{},"])
def test_long_text_is_encoded_in_bounded_batches(vocabulary, line):
    tokenizer, batch_sizes = vocabulary.load(), []

    def encode_spy(chunks: pa.Array) -> pa.Array:
        batch_sizes.append(sum(map(len, chunks.to_pylist())))
        return tokenizer.encode(chunks)

    text = "".join(map(line.format, range(5000)))
    BatchEncoder(replace(tokenizer, encode=encode_spy), 500).lengths(pa.array([text]))
    assert len(batch_sizes) > 10 and max(batch_sizes) <= 500


def test_counts_tokens_for_all_edge_case_documents(spark, vocabulary):
    doc_ids, texts = zip(*edge_case_documents())
    byte_counts = [len((text or "").encode()) for text in texts]
    expected = zip(
        doc_ids, byte_counts, map(len, reference_token_ids(vocabulary, texts))
    )
    assert collect_sorted(
        count_tokens(documents(spark, edge_case_documents()), vocabulary)
    ) == sort_rows(expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, vocabulary):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    [ids] = reference_token_ids(vocabulary, ["a\ufffdb"])
    assert collect_sorted(count_tokens(docs_df, vocabulary)) == [(1, 3, len(ids))]


def test_missing_or_unsupported_tokenizer_raises_descriptive_error(monkeypatch):
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.read("ranks.tiktoken")
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        Vocabulary.read()
