"""Streaming deduplication of trips from incoming files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start, format_month
from tripmart.models.shelves import PICKUP_PARTITION, is_in_period
from tripmart.models.trips import TRIP_COLUMNS
from tripmart.plans.trip_store import TripStore
from tripmart.storage.warehouse import Table
from tripmart.streaming.job import StreamJob, Tables

_FILE_KEY_COLUMNS = ["taxi_type", "file_month"]


class Dedup(StreamJob):
    """Deduplicates all trips, valid or not, no matter how late a duplicate arrives."""

    name = "distinct_trips"

    def update(self, batch_df: DataFrame, published: Tables) -> list[Table]:
        store = TripStore(self.warehouse, self.name, admit=lambda df: df)
        previous = published.get(self.name)
        return [store.write_unseen(batch_df, previous).appended_to(previous)]

    def trips(self) -> DataFrame:
        """Return the deduplicated trips published so far."""
        return self.warehouse.read(self.name).select(*TRIP_COLUMNS)


class BoundedDedup(StreamJob):
    """Deduplicates trips while retaining only two months of state per feed.

    A row is in the window if its pickup falls in its file month or the month before. All other
    rows are quarantined in `set_aside_rows`. State is evicted by file month, which must not
    decrease, rather than by pickup time, so a far-future timestamp cannot make other rows late.
    """

    name = "emitted_trips"

    def update(self, batch_df: DataFrame, published: Tables) -> list[Table]:
        warehouse = self.warehouse
        files = warehouse.write(
            "arrived_files",
            batch_df.groupBy(_FILE_KEY_COLUMNS).count(),
            _FILE_KEY_COLUMNS,
        )
        latest_months = _get_latest_file_months(published.get(files.name), files)

        in_window = is_in_period(month_start("file_month"))
        state = published.get("remembered_trips")
        store = TripStore(warehouse, self.name, admit=lambda df: df.filter(in_window))
        emitted = store.write_unseen(batch_df, state)
        quarantined = warehouse.write("set_aside_rows", batch_df.filter(~in_window))

        # The state copies no data. It references the emitted partitions still open to duplicates.
        next_state = emitted.appended_to(state).only(
            lambda partition: _to_month_index(partition[PICKUP_PARTITION])
            >= latest_months[partition["taxi_type"]] - 1
        )
        appended = [
            table.appended_to(published.get(table.name))
            for table in (files, emitted, quarantined)
        ]
        return [*appended, replace(next_state, name="remembered_trips")]

    def account(self) -> DataFrame:
        """Return per-file counts of emitted trips, dropped duplicates and quarantined rows."""
        tables = self.warehouse.read_together(
            ["arrived_files", self.name, "set_aside_rows"]
        )
        files_df, emitted_df, quarantined_df = tables.values()
        first_file_month = format_month("first_file_month")
        counts_df = (
            files_df.select(
                *_FILE_KEY_COLUMNS,
                "count",
                F.lit(0).alias("emitted"),
                F.lit(0).alias("set_aside"),
            )
            .union(
                emitted_df.select(
                    "taxi_type", first_file_month, F.lit(0), F.lit(1), F.lit(0)
                )
            )
            .union(
                quarantined_df.select(*_FILE_KEY_COLUMNS, F.lit(0), F.lit(0), F.lit(1))
            )
        )
        return counts_df.groupBy(_FILE_KEY_COLUMNS).agg(
            F.sum("emitted").alias("emitted"),
            F.sum(F.expr("count - emitted - set_aside")).alias("dropped_repeats"),
            F.sum("set_aside").alias("set_aside"),
        )


def _get_latest_file_months(previous: Table | None, incoming: Table) -> dict[str, int]:
    """Return each feed's latest file month index, raising if a file arrived out of order."""
    latest_months = dict(_list_sorted_file_keys(previous)) if previous else {}
    file_keys = _list_sorted_file_keys(incoming)
    for taxi_type, month in file_keys:
        if month < latest_months.get(taxi_type, month):
            raise ValueError(f"a {taxi_type} file came after that of a later month")
    return latest_months | dict(file_keys)


def _list_sorted_file_keys(table: Table) -> list[tuple[str, int]]:
    partitions = table.partitions()
    return sorted(
        (part["taxi_type"], _to_month_index(part["file_month"])) for part in partitions
    )


def _to_month_index(month: str) -> int:
    year, month_of_year = month.split("-")
    return int(year) * 12 + int(month_of_year)
