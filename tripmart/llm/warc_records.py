"""WARC 1.1 records (ISO 28500) and their Zstandard framing (RFC 8878).

An archive may begin with a skippable frame containing a dictionary, optionally compressed. Each
record is then stored in its own frame. Other skippable frames are ignored.

An archive can be read in byte ranges without an index. The frame magic number may also occur inside
a frame, and may even start a valid record if the payload is a nested archive. However, block
headers interrupt nested content every 128 KB, so a longer run of valid records can't be a payload.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from functools import partial
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
MAX_DICTIONARY_BYTES = 32 << 20

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_NAME = re.compile(r"[!#-'*+.0-9A-Z^-z|~-]+")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_CHUNKED = re.compile(rb"\r\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_RUN_LENGTH_BLOCK = 1
_SCAN_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when archive data is malformed."""


class Record(NamedTuple):
    """A parsed record with lowercased header names and its payload, or a parse error."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_text = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}"
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into headers and payload, validating its length and digests."""
    header_bytes, separator, rest = raw.partition(_BLANK_LINE)
    if not separator:
        raise CorruptArchiveError("the headers don't end")
    headers = _parse_headers(header_bytes.decode(errors="replace"))
    if not rest.endswith(_BLANK_LINE):
        raise CorruptArchiveError("the record doesn't end with two line breaks")
    block = rest[: -len(_BLANK_LINE)]
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptArchiveError(
            f"Content-Length is {headers['content-length']}, not {len(block)}"
        )
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, _, body = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    payload = _decode_chunked_body(body) if _CHUNKED.search(http_headers) else body
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        # The standard hashes the dechunked body, but many crawlers include the chunk framing.
        _check_digest(headers, "warc-payload-digest", payload, body)
    return headers, payload


def read_archive(
    stream: BinaryIO, max_record_bytes: int, start: int = 0, end: float = math.inf
) -> Iterator[Record]:
    """Yield records from a seekable stream, resuming at the next frame after corrupt data.

    `start` and `end` are each advanced to the next confirmed record boundary, so adjacent ranges
    yield every record and error in the archive exactly once. Records nested in a skippable frame
    can be mistaken for a boundary; the preceding range reports this as an error.
    """
    read_records = partial(
        _iter_records, stream, _create_decompressor(stream), max_record_bytes
    )

    def find_record_boundary(position: int, limit: float) -> float:
        boundary, valid_bytes = math.inf, 0
        for record in read_records(_find_next_frame(stream, position), math.inf):
            if record.error:
                boundary, valid_bytes = math.inf, 0
            else:
                boundary = min(boundary, record.offset)
                valid_bytes += stream.tell() - record.offset
            if (
                valid_bytes > zstandard.BLOCKSIZE_MAX
                or min(boundary, record.offset) >= limit
            ):
                break
        return boundary

    if (aligned_start := start and find_record_boundary(start, end)) < end:
        aligned_end = end if end == math.inf else find_record_boundary(end, math.inf)
        yield from read_records(aligned_start, aligned_end)
        if stream.tell() > aligned_end:
            yield Record(
                aligned_end,
                error=f"the records up to {stream.tell()} lie inside another frame",
            )


def _create_decompressor(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the archive's dictionary, if any.

    A corrupt dictionary is ignored here because the first byte range reports it.
    """
    stream.seek(0)
    with suppress(CorruptArchiveError, zstandard.ZstdError):
        if dictionary := _read_skippable(stream, stream.read(4), leads=True):
            return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    return zstandard.ZstdDecompressor()


def _iter_records(
    stream: BinaryIO,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
    start: int,
    end: float,
) -> Iterator[Record]:
    stream.seek(start)
    while (offset := stream.tell()) < end and (magic := stream.read(4)):
        try:
            if magic == zstandard.FRAME_HEADER:
                frame = _read_frame(stream, max_bytes)
                yield Record(
                    offset,
                    *parse_record(_decompress_frame(decompressor, frame, max_bytes)),
                )
            else:
                _read_skippable(stream, magic, leads=offset == 0)
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            yield Record(offset, error=str(error))
            stream.seek(_find_next_frame(stream, offset + 1))


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = _HEADER_FOLD.sub(" ", header_text).split("\r\n")
    if version not in VERSIONS:
        raise CorruptArchiveError(f"unknown version {version[:20]!r}")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if not (colon and _NAME.fullmatch(name)):
            raise CorruptArchiveError(f"bad header line {line[:40]!r}")
        if name in headers and name in MANDATORY_HEADERS:
            raise CorruptArchiveError(f"{name} is repeated")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in (
        *MANDATORY_HEADERS,
        *HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise CorruptArchiveError(f"{name} is missing")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("warc-date is no date")
    return headers


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is malformed or truncated."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[size_match.end() : offset - 2])
    return body


def _check_digest(headers: Mapping[str, str], name: str, *candidates: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digests = (hashlib.new(algorithm, content).digest() for content in candidates)
        if not any(
            expected == d.hex() or expected.rstrip("=") == _base32(d) for d in digests
        ):
            raise CorruptArchiveError(f"{name} doesn't match")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _read(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise CorruptArchiveError("the archive is cut off")
    return data


def _read_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read the frame whose magic number was just consumed, using block headers to find its end."""
    frame = bytearray(zstandard.FRAME_HEADER + _read(stream, 1))
    frame += _read(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        block_type = header >> 1 & 3
        block_size = header >> 3
        frame += _read(stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        _check_size(len(frame), max_bytes)
    return bytes(frame + _read(stream, 4 * has_checksum))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress a frame; `zstandard` validates its declared size and checksum."""
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        _check_size(len(content), max_bytes)
    return bytes(content)


def _read_skippable(stream: BinaryIO, magic: bytes, leads: bool) -> bytes | None:
    """Consume a skippable frame and return its dictionary if it is the leading dictionary frame."""
    frame_type = int.from_bytes(magic, "little")
    if frame_type not in SKIPPABLE_FRAMES:
        raise CorruptArchiveError("no frame begins here")
    size = int.from_bytes(_read(stream, 4), "little")
    if not (leads and frame_type == DICTIONARY_FRAME):
        while size:
            size -= len(_read(stream, min(size, _SCAN_BYTES)))
        return None
    _check_size(size, MAX_DICTIONARY_BYTES)
    dictionary = _read(stream, size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, MAX_DICTIONARY_BYTES
        )
    if not dictionary.startswith(DICTIONARY_MAGIC):
        raise CorruptArchiveError("the leading frame holds no dictionary")
    return dictionary


def _check_size(size: int, max_bytes: int) -> None:
    if size > max_bytes:
        raise CorruptArchiveError(f"the frame holds over {max_bytes} bytes")


def _find_next_frame(stream: BinaryIO, position: int) -> int:
    """Return the offset of the next frame magic number, or of EOF if there is none."""
    overlap = len(zstandard.FRAME_HEADER) - 1
    while True:
        stream.seek(position)
        window = stream.read(_SCAN_BYTES + overlap)
        if (index := window.find(zstandard.FRAME_HEADER)) >= 0:
            return position + index
        if len(window) < _SCAN_BYTES + overlap:
            return position + len(window)
        position += _SCAN_BYTES
