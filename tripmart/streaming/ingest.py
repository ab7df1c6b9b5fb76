"""Incremental ingestion of landed files, and replay of historical data through a stream."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.feeds import FeedRows
from tripmart.sources.landing import Delivery, LandedFile
from tripmart.storage.warehouse import Table
from tripmart.streaming.job import StreamJob, Tables

_OBJECT_KEY_COLUMNS = ("taxi_type", "file_month")
_FILE_MARKER_KEY = "witness"


class Ingest(StreamJob):
    """Keeps a table in sync with the landing area by appending rows from new files.

    A landing object is only ever replaced in full, so the rows a batch reads from it are tagged
    with a marker (the `witness` column): the path hash of one of their source files. When more
    files arrive for that object, rows whose marker no longer matches a landed file are removed in
    the same release.
    """

    name = "landed_rows"

    def update(self, batch_df: DataFrame, published: Tables) -> list[Table]:
        files = (LandedFile.at(unquote(uri)) for uri in batch_df.inputFiles())
        file_by_object = {
            (file.feed.taxi_type, file.file_month): file for file in files
        }
        map_args = chain(
            *(
                ("/".join(key), _hash_file_path(file))
                for key, file in file_by_object.items()
            )
        )
        marker_map = F.create_map(*map(F.lit, map_args)).cast("map<string, string>")
        tagged_df = batch_df.withColumn(
            _FILE_MARKER_KEY, marker_map[F.concat_ws("/", *_OBJECT_KEY_COLUMNS)]
        )
        added = self.warehouse.write(
            self.name, tagged_df, [*_OBJECT_KEY_COLUMNS, _FILE_MARKER_KEY]
        )
        if self.name not in published:
            return [added]

        landing = self.arrivals.landing
        landed_hashes = {
            _hash_file_path(landed)
            for file in file_by_object.values()
            for landed in landing.files_of(file.key)
        }
        retained = published[self.name].only(
            lambda part: tuple(map(part.get, _OBJECT_KEY_COLUMNS)) not in file_by_object
            or part[_FILE_MARKER_KEY] in landed_hashes
        )
        return [added.appended_to(retained)]

    def rows(self) -> DataFrame:
        """Return the rows ingested so far."""
        return self.warehouse.read(self.name).drop(_FILE_MARKER_KEY)


def replay_history(job: StreamJob, sources: Iterable[FeedRows]) -> None:
    """Land historical deliveries in chunks, running the stream until it catches up after each.

    The stream stops between chunks and resumes from its checkpoint, as it would on a schedule.
    Deliveries that have already landed are not landed or read again.
    """
    landing = job.arrivals.landing
    with landing.prepared(sources) as deliveries:
        for chunk in chunk_deliveries(deliveries, job.bytes_per_batch):
            for delivery in chunk:
                landing.add(delivery)
            job.catch_up()


def chunk_deliveries(
    deliveries: list[Delivery], max_bytes: int
) -> Iterator[list[Delivery]]:
    """Group consecutive deliveries into chunks of up to `max_bytes` without splitting a month.

    The last month and any oversized month get their own chunk. A chunk that spans several batches
    therefore holds a single month, so months never arrive out of order.
    """
    months = [
        list(group)
        for _, group in groupby(deliveries, lambda d: (d.number, d.file_month))
    ]
    chunk: list[Delivery] = []
    for month in months:
        if chunk and (
            month is months[-1] or sum(d.size for d in chunk + month) > max_bytes
        ):
            yield chunk
            chunk = []
        chunk += month
    yield chunk


def _hash_file_path(file: LandedFile) -> str:
    return hashlib.sha256(f"{file.key}/{file.name}".encode()).hexdigest()[:16]
