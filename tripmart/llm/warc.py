"""Read and write Zstandard WARC archives (`.warc.zst`).

Tasks stream the files through Arrow's file systems (local, HDFS, S3, GCS, Azure) and buffer a few
megabytes of records at a time. Large archives are split across tasks by byte range.
"""

from __future__ import annotations

import io
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.llm.skew import skew_aware_lookup
from tripmart.llm.warc_records import (
    Record,
    dictionary_frame,
    format_record,
    read_archive,
)
from tripmart.storage.files import FileStore
from tripmart.storage.scratch import materialize

MIN_REVISIT_BYTES = 100
MAX_RECORD_BYTES = 1 << 30
COMPRESSION_LEVEL = 3

# Pages compress at about 5:1, so each task decompresses roughly 150 MB.
SPLIT_BYTES = 32 << 20

# The compression dictionary is trained on a bounded sample. It only affects the archive size.
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE_PAGES = 512
MAX_SAMPLE_PAGE_BYTES = 32 << 10

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 1024
_BUFFER_BYTES = 1 << 20
_ADDRESS = re.compile(
    r"(?P<scheme>[^:]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_URI_CHARACTERS = "%!#$&'()*+,/:;=?@[]"


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read each WARC record under `path` as a row of `archive`, `offset`, `headers` and `payload`.

    Header names are lowercased. The payload of an HTTP message is its body, with chunked transfer
    encoding removed but `Content-Encoding` preserved. Nothing is skipped silently: corrupt bytes,
    an invalid record, or a frame that decompresses beyond `max_record_bytes` produce a row with an
    `error` instead, and reading continues with the next record.

    Each task reads about `split_bytes`; see `read_archive` for how split boundaries are aligned.
    """
    schema = StructType.fromDDL(
        "archive string, offset bigint, headers map<string, string>, payload binary, error string"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            fs, file_path = _resolve_path(split["path"])
            with io.BufferedReader(
                fs.open_input_file(file_path), _BUFFER_BYTES
            ) as stream:
                record_iter = read_archive(
                    stream, max_record_bytes, split["start"], split["end"]
                )
                for records in _batch_records(record_iter):
                    columns = [[split["path"]] * len(records), *zip(*records)]
                    yield pa.record_batch(columns, to_arrow_schema(schema))

    return _plan_splits(spark, path, split_bytes).mapInArrow(read_partition, schema)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Archive each row's `html`, `url` and `page_id` in a new directory; return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest id becomes
    a response record, and the others become revisit records that store only its digest, length and
    id. Rows that tie for the smallest id or have a null id are responses. Null html is treated as
    empty, a null or empty url becomes `about:blank`, and extra columns are ignored.

    Each task writes one archive to a hidden temporary file and renames it on completion. A retried
    task overwrites its own archive, so executor failures neither lose nor duplicate records.
    """
    store = FileStore(pages.sparkSession, output_dir)
    if store.exists(output_dir):
        raise FileExistsError(output_dir)
    store.make_folder(output_dir)
    output_path = store.full_path(output_dir)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    is_large = F.length("payload") >= min_revisit_bytes
    keyed = hashed.withColumn("key", F.when(is_large, F.col("digest")))
    originals = materialize(
        keyed.groupBy("key")
        .agg(F.min("page_id").alias("original"), F.count("key").alias("copies"))
        .where("copies > 1")
    )
    refers_to = F.when(F.col("original") < F.col("page_id"), F.col("original")).alias(
        "refers_to"
    )
    records = skew_aware_lookup(keyed, originals, "key", "page_id").select(
        *hashed.columns, refers_to
    )
    dictionary = _train_dictionary(hashed, date)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialized = (
            _format_page_record(date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        if first := next(serialized, None):
            filename = f"part-{TaskContext.get().partitionId():05d}.warc.zst"
            count = _write_archive(
                output_path, filename, dictionary, chain([first], serialized)
            )
            yield pa.record_batch({"records": [count]})

    [total] = (
        records.mapInArrow(write_partition, "records bigint")
        .select(F.sum("records"))
        .first()
    )
    store.create_text(f"{output_dir}/_SUCCESS", "")
    return total or 0


def archived_pages(records: DataFrame) -> DataFrame:
    """Convert records written by `write_warc` back to pages. Any corrupt record fails the job.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload` (empty for a revisit), and the
    `payload_bytes` and `payload_digest` (SHA-256) of the full payload.
    """
    corruption_error = F.raise_error(F.concat_ws(": ", "archive", "offset", "error"))
    headers = F.when(F.isnull("error"), F.col("headers")).otherwise(corruption_error)
    return records.select(headers.alias("headers"), "payload").selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-type'] AS record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
        "payload",
        "coalesce(bigint(headers['payload-length']), length(payload)) AS payload_bytes",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
    )


def _plan_splits(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Split the archives into byte ranges, evenly partitioned, without opening any file."""
    reader = spark.read.options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = (
        reader.format("binaryFile")
        .load(path)
        .select("path", "length", F.explode(starts).alias("start"))
        .select(
            "path",
            "start",
            F.least(F.col("start") + split_bytes, "length").alias("end"),
        )
    )
    count, size = splits.selectExpr("count(*)", "zeroifnull(sum(end - start))").first()
    num_partitions = max(
        math.ceil(size / split_bytes),
        min(count, spark.sparkContext.defaultParallelism),
        1,
    )
    return splits.repartitionByRange(num_partitions, "path", "start")


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    refers_to: int | None = None,
) -> bytes:
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if refers_to is None:
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, refers_to, digest),
        "Refers-To-Page-ID": refers_to,
        "Payload-Length": len(payload),
    }
    return format_record(headers | revisit_headers, http_headers)


def _record_id(date: str, page_id: int | None, digest: bytes) -> str:
    """Return a deterministic id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest.hex()}').urn}>"


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train a compression dictionary on sampled pages; return empty bytes if there are too few."""
    size = F.length("payload") + F.coalesce(F.octet_length("url"), F.lit(0))
    sample = pages.where(size <= MAX_SAMPLE_PAGE_BYTES).take(DICTIONARY_SAMPLE_PAGES)
    records = [_format_page_record(date, **row.asDict()) for row in sample]
    with suppress(zstandard.ZstdError):
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    return b""


def _write_archive(
    output_dir: str, name: str, dictionary: bytes, records: Iterable[bytes]
) -> int:
    fs, path = _resolve_path(output_dir)
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_checksum=True
    )
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        if dictionary:
            stream.write(dictionary_frame(dictionary))
        for record in records:
            stream.write(compressor.compress(record))
            count += 1
    fs.move(temp_path, f"{path}/{name}")
    return count


def _resolve_path(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow file system and path."""
    parts = _ADDRESS.fullmatch(hadoop_path)
    scheme = "s3" if parts["scheme"] == "s3a" else parts["scheme"]
    return FileSystem.from_uri(
        f"{scheme}://{parts['authority'] or ''}{quote(parts['path'])}"
    )


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record.payload or b"") + _RECORD_OVERHEAD_BYTES
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
