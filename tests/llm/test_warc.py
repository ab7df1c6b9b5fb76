"""Test that WARC archives round-trip exactly and corruption is reported without losing other records.

All pages, URLs and corrupt data are synthetic.
"""

from __future__ import annotations

import base64
import hashlib
import io
import random
import struct
from pathlib import Path

import pytest
import zstandard

from tests.compare import collect_sorted
from tests.llm.corpus import sort_rows, edge_case_documents, random_text, table
from tripmart.llm.warc import archived_pages, read_warc, write_warc
from tripmart.llm.warc_records import read_archive

COLUMNS = "page_id bigint, html string, url string"


def record(block: bytes = b"hello", more: bytes = b"") -> bytes:
    """Build a WARC record as a third-party tool would, with extra headers from `more`."""
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:0>\r\n"
        b"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Target-URI: http://example.org/\r\n"
        b"%bcontent-length: %d\r\n\r\n%b\r\n\r\n" % (more, len(block), block)
    )


def frame(raw: bytes, **settings) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True, **settings).compress(raw)


def uncompressed_frame(raw: bytes) -> bytes:
    block_size = zstandard.BLOCKSIZE_MAX
    parts = [zstandard.FRAME_HEADER, b"\x00\x38"]
    for offset in range(0, len(raw), block_size):
        block = raw[offset : offset + block_size]
        is_last = offset + block_size >= len(raw)
        parts += [(len(block) << 3 | is_last).to_bytes(3, "little"), block]
    return b"".join(parts)


def skippable(magic_variant: int, content: bytes) -> bytes:
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(content)) + content


def read(*parts: bytes) -> list:
    records = read_archive(io.BytesIO(b"".join(parts)), max_record_bytes=1 << 20)
    return [rec.error or rec.payload for rec in records]


def test_edge_case_pages_and_skewed_payloads_round_trip(spark, tmp_path, large_tables):
    pages = edge_case_documents() + [
        (100 + i, random_text(i if i % 3 else 0)) for i in range(300)
    ]
    pages += [(500, "é" * 50), (501, "é" * 50), (502, "x" * 99), (503, "x" * 99)]
    urls = [None, "", "http://example.org/ü b\r\nWARC-Type: forged"]
    rows = [(*page, urls[i % 3]) for i, page in enumerate(pages)]
    output_dir = str(tmp_path / "with space %41")
    assert write_warc(table(spark, rows, COLUMNS), output_dir) == len(pages)

    expected = []
    for page_id, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and page_id not in (None, canonical_id)
        record_fields = (
            ("revisit", canonical_id, b"")
            if is_revisit
            else ("response", None, payload)
        )
        expected.append(
            (page_id, *record_fields, len(payload), hashlib.sha256(payload).hexdigest())
        )
    records_df = read_warc(spark, output_dir)
    assert collect_sorted(archived_pages(records_df).drop("url")) == sort_rows(expected)

    headers = [dict(pairs) for pairs in records_df.toArrow()["headers"].to_pylist()]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert {
        header["warc-refers-to"] for header in headers if "warc-refers-to" in header
    } < response_ids
    assert {header["warc-target-uri"] for header in headers} == {
        "about:blank",
        "http://example.org/%C3%BC%20b%0D%0AWARC-Type:%20forged",
    }
    assert {path.read_bytes()[:4] for path in Path(output_dir).glob("*.zst")} == {
        b"\x5d\x2a\x4d\x18"
    }


def test_write_omits_dictionary_for_single_page_and_rejects_overwrite(spark, out):
    pages_df = table(spark, [(1, "only", None)], COLUMNS)
    write_warc(pages_df, out)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, out)
    assert collect_sorted(read_warc(spark, out), "offset", "payload") == [(0, b"only")]


def test_archived_pages_raises_on_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(frame(record())[:-9])
    with pytest.raises(Exception, match="cut.warc.zst: 0: the archive is cut off"):
        archived_pages(read_warc(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("stored", [bytes, frame])
def test_loads_raw_or_compressed_leading_dictionary(stored):
    blocks = [random_text(seed).encode() for seed in range(200)]
    dictionary = zstandard.train_dictionary(4096, list(map(record, blocks)))
    frames = [frame(record(block), dict_data=dictionary) for block in blocks]
    assert read(skippable(13, stored(dictionary.as_bytes())), *frames) == blocks
    assert all("ictionary" in error for error in read(*frames))


def test_reads_third_party_records():
    digest = b"WARC-Block-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(b"hello").digest()
    )
    long_run = b"a" * 500_000
    assert read(
        frame(record(more=digest + b"\r\nNote: folded\r\n over two lines\r\n")),
        skippable(3, zstandard.FRAME_HEADER),
        frame(record(long_run), write_content_size=False),
        zstandard.compress(record(b"")),
        frame(record(b"\r\n\r\n")),
    ) == [b"hello", long_run, b"", b"\r\n\r\n"]


CHUNKED_BODY = b"3;note=1\r\nhel\r\nA\r\nlo\r\n0\r\n\r\n!\r\n0\r\nTrailer: 1\r\n\r\n"
DECODED_BODY = b"hello\r\n0\r\n\r\n!"


@pytest.mark.parametrize(
    "body, digested, payload",
    [
        (CHUNKED_BODY, DECODED_BODY, DECODED_BODY),
        (CHUNKED_BODY, CHUNKED_BODY, DECODED_BODY),
        (CHUNKED_BODY, b"other", "warc-payload-digest doesn't match"),
        (DECODED_BODY, DECODED_BODY, DECODED_BODY),
        (CHUNKED_BODY[:20], CHUNKED_BODY[:20], CHUNKED_BODY[:20]),
        (b"f" * 40 + b"\r\n", b"f" * 40 + b"\r\n", b"f" * 40 + b"\r\n"),
    ],
)
def test_decodes_chunked_body_and_accepts_digest_of_raw_or_decoded_bytes(
    body, digested, payload
):
    digest = hashlib.sha1(digested).hexdigest().encode()
    extra_headers = (
        b"Content-Type: application/http\r\nWARC-Payload-Digest: sha1:%b\r\n" % digest
    )
    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body
    assert read(frame(record(message, extra_headers))) == [payload]


CORRUPT_ARCHIVES = {
    "Content-Length is 4, not 5": frame(record().replace(b"length: 5", b"length: 4")),
    "Content-Length is 5, not": frame(record() * 2),
    "content-length is repeated": frame(record(more=b"Content-Length: 5\r\n")),
    "warc-date is missing": frame(record().replace(b"WARC-Date", b"Date")),
    "warc-date is no date": frame(record().replace(b"2024-01-01T", b"today at ")),
    "warc-profile is missing": frame(record().replace(b"resource", b"revisit")),
    "unknown version": frame(record().replace(b"1.0", b"9.9")),
    "bad header line": frame(record(more=b"no colon\r\n")),
    "headers don't end": frame(b"WARC/1.0\r\n"),
    "two line breaks": frame(record()[:-2]),
    "digest doesn't match": frame(record(more=b"WARC-Payload-Digest: sha256:00\r\n")),
    "checksum": frame(record())[:-4] + bytes(4),
    "holds over": frame(record(bytes(2 << 20))),
    "no frame begins": b"x" * 200_000,
    "cut off": skippable(0, bytes(9999))[:20],
}


@pytest.mark.parametrize("message", CORRUPT_ARCHIVES)
def test_reports_corruption_and_resumes_at_next_record(message):
    first, error, last = read(
        frame(record(b"first")), CORRUPT_ARCHIVES[message], frame(record(b"last"))
    )
    assert (first, last) == (b"first", b"last") and message in error


def test_truncation_and_byte_flips_never_crash_reader_or_alter_payloads():
    valid_frame = frame(record())
    for offset in range(len(valid_frame)):
        for corrupt_frame in (
            valid_frame[:offset],
            valid_frame[:offset]
            + bytes([valid_frame[offset] ^ 0xFF])
            + valid_frame[offset + 1 :],
        ):
            *preceding, last = read(corrupt_frame, frame(record(b"last")))
            assert last == b"last" and all(
                isinstance(x, str) or x == b"hello" for x in preceding
            )


def edge_case_archive() -> bytes:
    """Build a dictionary-compressed archive with corrupt frames, a large record and nested archives."""
    rng = random.Random(0)
    dictionary = zstandard.train_dictionary(
        4096, [record(random_text(seed).encode()) for seed in range(200)]
    )
    nested_frames = [frame(record(rng.randbytes(9000))) for _ in range(40)]
    blocks = [rng.randbytes(rng.randrange(12_000)) for _ in range(400)]
    blocks[120] = rng.randbytes(400_000)
    frames = [frame(record(block), dict_data=dictionary) for block in blocks]
    frames[50] = uncompressed_frame(record(b"".join(nested_frames)))
    frames[-1] = uncompressed_frame(record(b"".join(nested_frames[:3])))
    frames[200], frames[203] = frames[200][:-30], b"junk"
    frames[300] = skippable(2, nested_frames[1] + b"note")
    return skippable(13, dictionary.as_bytes()) + b"".join(frames)


@pytest.mark.parametrize("size", [7001, 100_000, 1 << 20])
def test_contiguous_splits_return_same_records_and_errors_as_full_read(size):
    archive = edge_case_archive()
    stream = io.BytesIO(archive)
    starts = range(0, len(archive), size)
    splits = [
        list(read_archive(stream, 1 << 20, start, start + size)) for start in starts
    ]
    assert sum(splits, []) == list(read_archive(stream, 1 << 20))
    assert max(map(len, splits)) < 60 + size / 5000


def test_reports_split_starting_at_record_nested_in_skippable_frame():
    first = frame(record(b"first"))
    skippable_frame = skippable(2, frame(record(b"hidden")))
    assert read(first, skippable_frame, first) == [b"first", b"first"]
    _, error_record = read_archive(
        io.BytesIO(first + skippable_frame + first), 1 << 20, 0, len(first)
    )
    assert (
        error_record.offset == len(first) + 8
        and "inside another frame" in error_record.error
    )


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    archive = edge_case_archive()
    (tmp_path / "large.warc.zst").write_bytes(archive)
    (tmp_path / "empty.warc.zst").touch()
    records_df = read_warc(spark, str(tmp_path), split_bytes=400_000)
    actual = collect_sorted(
        records_df.selectExpr(
            "offset", "payload", "error", "spark_partition_id() AS task"
        )
    )
    expected = read_archive(io.BytesIO(archive), 1 << 30)
    assert [row[:3] for row in actual] == [
        (rec.offset, rec.payload, rec.error) for rec in expected
    ]
    assert len({row[3] for row in actual}) >= 6
