"""File source and base job for streaming into a warehouse with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.models.staging import stage
from tripmart.session import in_parallel
from tripmart.sources.feeds import FEEDS, Feed
from tripmart.sources.landing import LandingArea
from tripmart.storage.warehouse import Table, Warehouse

Tables = Mapping[str, Table]
Job = TypeVar("Job", bound="StreamJob")

# About 25 million trips, few enough for their timestamps to fit in a `TripStore` filter.
BYTES_PER_BATCH = 512 << 20

WHOLE_BACKLOG = 1 << 62

_NO_BATCH = -1


@dataclass(frozen=True)
class Arrivals:
    """A micro-batch source for files arriving in a landing area.

    The stream itself carries only paths. Each batch's files are then read with their own column
    types, as in a batch scan, and `shape` transforms each feed's declared columns into the job's
    input rows. If `bytes_per_batch` is unset, the job's default batch size applies.
    """

    landing: LandingArea
    feeds: Sequence[Feed] = FEEDS
    shape: Callable[[DataFrame, Feed], DataFrame] = stage
    bytes_per_batch: int | None = None

    def rows(self, paths: Sequence[str]) -> DataFrame:
        """Read the given landed files, apply `shape` per feed and union the results."""

        def read_feed(feed: Feed) -> DataFrame:
            return self.shape(self.landing.read(feed, paths), feed)

        return reduce(
            DataFrame.union, in_parallel(self.landing.spark, read_feed, self.feeds)
        )


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that updates tables from its `arrivals`, one micro-batch at a time.

    A batch's tables are published atomically with its batch ID. A committed batch that Spark
    replays after a crash is skipped, and a partially failed batch leaves no visible changes.

    Jobs keep their state in those tables rather than in Spark's state store: a duplicate may
    arrive years later, so the state store would have to hold the entire trip history.
    """

    arrivals: Arrivals
    warehouse: Warehouse

    name: ClassVar[str]
    suitable_batch_bytes: ClassVar[int] = BYTES_PER_BATCH

    @classmethod
    def below(
        cls: type[Job], out_dir: str, arrivals: Arrivals, *inputs: DataFrame
    ) -> Job:
        """Create the job with its own warehouse under `out_dir`."""
        warehouse = Warehouse.below(
            arrivals.landing.spark, out_dir, f"streams/{cls.name}"
        )
        return cls(arrivals, warehouse, *inputs)

    @property
    def bytes_per_batch(self) -> int:
        return self.arrivals.bytes_per_batch or self.suitable_batch_bytes

    @abstractmethod
    def update(self, batch_df: DataFrame, published: Tables) -> list[Table]:
        """Write and return new snapshots of the tables that this batch changes."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream with a trigger, such as `processingTime="10 minutes"`."""
        checkpoint = f"{self.warehouse.root}/_checkpoints/{self.name}"
        files_df = self.arrivals.landing.follow(self.bytes_per_batch)
        writer = files_df.writeStream.foreachBatch(self._apply_files).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint).start()

    def catch_up(self) -> None:
        """Process all available files, then stop. Tables are created even if there are no files."""
        self.start(availableNow=True).awaitTermination()
        if self.name not in self.warehouse.release().batches:
            self.apply_batch(self.arrivals.rows([]), _NO_BATCH)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch unless it has already been committed to the warehouse."""
        release = self.warehouse.release()
        last_batch_id = release.batches.get(self.name)
        if last_batch_id is None or batch_id > last_batch_id:
            self.warehouse.publish(
                self.update(batch_df, release.tables), {self.name: batch_id}
            )
        elif batch_id < last_batch_id:
            # Spark replays only the last batch. Skipping this one would silently lose its rows.
            raise RuntimeError(
                f"the checkpoint of {self.name} is older than its tables"
            )

    def _apply_files(self, files_df: DataFrame, batch_id: int) -> None:
        self.apply_batch(
            self.arrivals.rows([file.path for file in files_df.collect()]), batch_id
        )
