"""The landing area, which stores unmodified raw rows as one object per feed and month.

    <root>/raw/<feed>/<YYYY>/<MM>/<delivery>/<Parquet files of any name>

An object is a folder, so a month of any size can be written and read in parallel. A delivery is
written to a temporary folder and renamed into place. Replaced data moves to `<root>/superseded`.
Objects written by other tools, as a single file `<YYYY>/<MM>` or a flat folder, are also readable.
"""

from __future__ import annotations

import posixpath
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import in_parallel, create_local_dataframe, write_partitioned
from tripmart.sources.feeds import FEEDS, Feed, FeedRows
from tripmart.storage.files import FileStore
from tripmart.storage.scratch import resolve_output_folder

# Redeliveries are numbered from 1. Archive data sorts before the month's first delivery.
ARCHIVE_DELIVERY = -1
FIRST_DELIVERY = 0

_DELIVERY_PREFIX = "delivery_"
_MONTH_PATTERN = "[0-9][0-9][0-9][0-9]/[0-9][0-9]"
_FEEDS = {feed.name: feed for feed in FEEDS}
_LANDED_PATH = re.compile(rf".*/raw/({'|'.join(_FEEDS)})/({_MONTH_PATTERN})(?:/(.*))?")


@dataclass(frozen=True)
class Delivery:
    """One version of a feed's monthly file, written to `folder` but not yet committed."""

    feed: Feed
    file_month: str
    number: int
    folder: str
    size: int

    @property
    def key(self) -> str:
        return object_key(self.feed, self.file_month)


class LandedFile(NamedTuple):
    """A file in a landed object; `name` is its path relative to the object."""

    feed: Feed
    file_month: str
    name: str

    @classmethod
    def at(cls, path: str) -> LandedFile | None:
        """Parse a full file path, returning None if it is not part of a landed object."""
        match = _LANDED_PATH.fullmatch(path)
        return match and cls(
            _FEEDS[match[1]], match[2].replace("/", "-"), match[3] or ""
        )

    @property
    def key(self) -> str:
        return object_key(self.feed, self.file_month)


def object_key(feed: Feed, file_month: str) -> str:
    """Return the path for a feed and month ('YYYY-MM'), relative to the landing root."""
    return f"raw/{feed.name}/{file_month.replace('-', '/')}"


def as_archive(df: DataFrame) -> DataFrame:
    """Tag rows as an archive delivery, stored alongside the month's published deliveries."""
    return df.withColumn("delivery_no", F.lit(ARCHIVE_DELIVERY))


class LandingArea:
    """Reads and writes the landed objects under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileStore(spark, root)

    @classmethod
    def below(cls, spark: SparkSession, out_dir: str | None) -> LandingArea:
        """Return the landing area under `out_dir`, or under a scratch folder if none is given."""
        return cls(spark, f"{resolve_output_folder(spark, out_dir)}/landing")

    def land(self, sources: Iterable[FeedRows], bare_names: bool = False) -> None:
        """Land rows partitioned by `file_month`, overwriting only the months in the input.

        If `bare_names` is set, strip file extensions at the cost of one rename per file.
        """
        with self.prepared(sources) as deliveries:
            if bare_names:
                in_parallel(self.spark, self._drop_extensions, deliveries)
            for key in dict.fromkeys(delivery.key for delivery in deliveries):
                self.replace(
                    *(delivery for delivery in deliveries if delivery.key == key)
                )

    def redeliver(self, feed: Feed, df: DataFrame) -> None:
        """Apply redeliveries in `delivery_no` order, skipping stale ones."""
        with self.prepared([(feed, df)]) as deliveries:
            for delivery in deliveries:
                if all(
                    delivery.number > number for number in self._numbers(delivery.key)
                ):
                    self.replace(delivery)

    def backfill(self, feed: Feed, df: DataFrame) -> None:
        """Land archived months alongside existing deliveries, preserving their column types."""
        with self.prepared([(feed, as_archive(df))]) as deliveries:
            for delivery in deliveries:
                self.add(delivery)

    @contextmanager
    def prepared(self, sources: Iterable[FeedRows]) -> Iterator[list[Delivery]]:
        """Write sources to a temporary folder and yield deliveries sorted by number, then month.

        A missing `delivery_no` column defaults to `FIRST_DELIVERY`. If any source fails to read or
        write, nothing is yielded and the landed objects are unchanged.
        """
        with self._files.temporary_folder(f"{self.root}/incoming/") as temp_dir:
            jobs = [
                (feed, df, f"{temp_dir}/{i}") for i, (feed, df) in enumerate(sources)
            ]
            results = in_parallel(self.spark, lambda job: self._write(*job), jobs)
            deliveries = [delivery for result in results for delivery in result]
            yield sorted(
                deliveries, key=lambda delivery: (delivery.number, delivery.file_month)
            )

    def add(self, delivery: Delivery) -> None:
        """Move a delivery into its month's object, unless that delivery number already exists."""
        target = f"{self.root}/{delivery.key}/{_DELIVERY_PREFIX}{delivery.number}"
        if not self._files.exists(target):
            self._files.move(delivery.folder, target)

    def replace(self, *deliveries: Delivery) -> None:
        """Replace one month's object with `deliveries`, moving the old data to `superseded`."""
        key = deliveries[0].key
        self._files.set_aside(f"{self.root}/{key}", f"{self.root}/superseded/{key}")
        for delivery in deliveries:
            self.add(delivery)

    def scan(self, feed: Feed) -> DataFrame:
        """Read all of a feed's files as its declared columns, `file_month` and `delivery_no`."""
        return self._conformed(feed, [[path] for path in self._delivery_paths(feed)])

    def read(self, feed: Feed, paths: Iterable[str]) -> DataFrame:
        """Read the files in `paths` that belong to `feed`, with the same schema as `scan`."""
        paths_by_delivery = defaultdict(list)
        for path in paths:
            if (file := LandedFile.at(path)) and file.feed == feed:
                paths_by_delivery[file.file_month, posixpath.dirname(file.name)].append(
                    path
                )
        return self._conformed(feed, list(paths_by_delivery.values()))

    def follow(self, bytes_per_batch: int) -> DataFrame:
        """Stream each landed file's `path` once. Every micro-batch has at least one file."""
        folder = f"{self.root}/raw"
        self._files.make_folder(folder)
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        # By default Spark skips a file that is a week older than the newest one it has seen.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxBytesPerTrigger=bytes_per_batch,
        )
        return reader.load(folder, "binaryFile", schema).select("path")

    def files_of(self, key: str) -> list[LandedFile]:
        """List the files currently in the object at `key`."""
        return [LandedFile.at(path) for path in self._files.below(f"{self.root}/{key}")]

    def inventory(
        self, feeds: Sequence[Feed], years: Iterable[int], months: Iterable[int]
    ) -> DataFrame:
        """Count rows per landed or expected object; missing objects have a count of 0."""
        expected_rows = [
            (object_key(feed, f"{year:04d}-{month:02d}"), True, 0)
            for feed, year, month in product(feeds, years, months)
        ]
        schema = "object_key string, expected boolean, row_count bigint"
        counts_df = create_local_dataframe(self.spark, expected_rows, schema)
        for feed, df in zip(feeds, in_parallel(self.spark, self.scan, feeds)):
            key = F.concat(
                F.lit(f"raw/{feed.name}/"), F.translate("file_month", "-", "/")
            )
            landed_counts_df = df.groupBy("file_month").count()
            counts_df = counts_df.union(
                landed_counts_df.select(key, F.lit(False), "count")
            )
        return counts_df.groupBy("object_key").agg(
            F.max("expected").alias("expected"), F.sum("row_count").alias("row_count")
        )

    def _conformed(self, feed: Feed, path_groups: Sequence[Sequence[str]]) -> DataFrame:
        raw_dfs = feed.read(self.spark, path_groups)
        return reduce(
            DataFrame.union,
            (feed.conform(df, _lineage_columns(feed)) for df in raw_dfs),
        )

    def _write(self, feed: Feed, df: DataFrame, folder: str) -> list[Delivery]:
        # No shuffle: each task writes the rows it reads, so a large month does not cause skew.
        if "delivery_no" not in df.columns:
            df = df.withColumn("delivery_no", F.lit(FIRST_DELIVERY))
        write_partitioned(df, folder, ["file_month", "delivery_no"])
        deliveries = []
        for path in self._files.glob(f"{folder}/file_month=*/delivery_no=*"):
            file_month, number = (part.split("=")[1] for part in path.split("/")[-2:])
            deliveries.append(
                Delivery(feed, file_month, int(number), path, self._files.size(path))
            )
        return deliveries

    def _drop_extensions(self, delivery: Delivery) -> None:
        for path in self._files.glob(f"{delivery.folder}/*.parquet"):
            name = posixpath.basename(path).removesuffix(".parquet").replace(".", "-")
            self._files.move(path, f"{delivery.folder}/{name}")

    def _numbers(self, key: str) -> list[int]:
        paths = self._files.glob(f"{self.root}/{key}/{_DELIVERY_PREFIX}*")
        return [
            int(posixpath.basename(path).removeprefix(_DELIVERY_PREFIX))
            for path in paths
        ]

    def _delivery_paths(self, feed: Feed) -> list[str]:
        object_glob = f"{self.root}/raw/{feed.name}/{_MONTH_PATTERN}"
        paths = self._files.glob(f"{object_glob}/{_DELIVERY_PREFIX}*")
        managed_dirs = {posixpath.dirname(path) for path in paths}
        return paths + [
            path for path in self._files.glob(object_glob) if path not in managed_dirs
        ]


def _lineage_columns(feed: Feed) -> list[Column]:
    """Derive `file_month` and `delivery_no` from the relative path 'YYYY/MM/delivery_N/...'."""
    rel_path = F.substring_index("_metadata.file_path", f"/raw/{feed.name}/", -1)
    number = F.substring_index(
        F.substr(rel_path, F.lit(len("YYYY/MM/delivery_") + 1)), "/", 1
    )
    has_delivery_no = rel_path.contains(f"/{_DELIVERY_PREFIX}")
    return [
        F.replace(F.substring(rel_path, 1, 7), F.lit("/"), F.lit("-")).alias(
            "file_month"
        ),
        F.when(has_delivery_no, number.cast("int"))
        .otherwise(FIRST_DELIVERY)
        .alias("delivery_no"),
    ]
