"""Append-only table of distinct trips: the deduplication state for incremental and streaming loads.

Duplicates have identical timestamps, so only partitions that could contain the incoming pickups
are read, and only stored trips that pass a Bloom filter of the incoming timestamps are shuffled.
Shuffle volume therefore scales with the batch size rather than the full history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start, format_month
from tripmart.models.fact import TRIP_PARTITIONS, add_partition_flags
from tripmart.models.shelves import (
    PICKUP_PARTITION,
    OUT_OF_PERIOD,
    shelf,
    out_of_period_partition,
)
from tripmart.models.trips import TRIP_DEDUP_COLUMNS, with_duration
from tripmart.operators.sifting import BLOOM_FILTER_CAPACITY, apply_bloom_filter
from tripmart.plans.dealing import TASK, repartition_by_month
from tripmart.storage.warehouse import Partition, Table, Warehouse


def shelf_of(partition: Partition) -> tuple[str, str]:
    """Return the taxi type and pickup partition value of a stored partition."""
    return partition["taxi_type"], partition[PICKUP_PARTITION]


def collect_pickup_months(rows: DataFrame) -> list[Row]:
    """Collect row counts per `taxi_type` and pickup `month`, sorted by `rows` ascending.

    `strays` is the month's out-of-period partition and `hashed` is a hash of feed and month.
    The result size is bounded by the number of calendar months.
    """
    counts = rows.groupBy(
        "taxi_type", month_start("pu_timestamp").alias("first_day")
    ).count()
    month_stats = counts.select(
        F.col("count").alias("rows"),
        "taxi_type",
        format_month("first_day").alias("month"),
        out_of_period_partition(F.col("first_day")).alias("strays"),
        F.xxhash64("taxi_type", "first_day").alias("hashed"),
    )
    return sorted(month_stats.collect(), key=lambda month: month.rows)


@dataclass(frozen=True)
class TripStore:
    """Writes deduplicated trips to the table `name`, adding `first_file_month` as a date.

    `admit` selects the staged rows that belong in the table. If `locations` is set, trips are also
    partitioned as the fact table requires. `strays_by_year` partitions out-of-period trips by year
    and can be disabled if later batches will never be deduplicated against the table.
    """

    warehouse: Warehouse
    name: str
    admit: Callable[[DataFrame], DataFrame]
    locations: DataFrame | None = None
    strays_by_year: bool = True
    filter_capacity: int = BLOOM_FILTER_CAPACITY

    def write_unseen(self, rows: DataFrame, existing: Table | None) -> Table:
        """Write the distinct accepted trips not already in `existing`. The caller publishes them."""
        trips = self._compared(rows, existing)
        return self._write(trips.filter("NOT already_present").drop("already_present"))

    def write_compared(self, rows: DataFrame, existing: Table | None) -> Table:
        """Write all distinct accepted trips, partitioned by the `already_present` flag."""
        return self._write(self._compared(rows, existing), "already_present")

    def possible_originals(self, rows: DataFrame, existing: Table) -> DataFrame:
        """Return the existing trips that `rows` may duplicate, including some false positives.

        Months are added to the Bloom filter smallest first. A month that exceeds its capacity is
        compared against all of that month's existing trips. So is a month with no partition of its
        own that outnumbers the stored out-of-period trips: filtering would cost more than it saves.
        """
        months = collect_pickup_months(rows)
        partition_keys = {
            (stats.taxi_type, name)
            for stats in months
            for name in (stats.month, stats.strays)
        }
        pruned_table = existing.only(lambda part: shelf_of(part) in partition_keys)

        new_months = self._new_months(months, pruned_table)
        known_months = [stats for stats in months if stats not in new_months]
        running_totals = accumulate(stats.rows for stats in known_months)
        overflow_months = [
            stats
            for stats, total in zip(known_months, running_totals)
            if total > self.filter_capacity
        ]
        month_hash = F.xxhash64("taxi_type", month_start("pu_timestamp"))
        skip_filter = month_hash.isin(
            [stats.hashed for stats in (*new_months, *overflow_months)]
        )
        timestamp_hash = F.xxhash64("pu_timestamp", "do_timestamp")
        return apply_bloom_filter(
            self.warehouse.load(pruned_table),
            rows.filter(~skip_filter),
            timestamp_hash,
            unless=skip_filter,
        )

    def _new_months(self, months: list[Row], existing: Table) -> set[Row]:
        """Return months with no partition yet and more rows than the stored out-of-period trips."""
        partition_keys = set(map(shelf_of, existing.partitions()))
        out_of_period = existing.only(
            lambda part: part[PICKUP_PARTITION].startswith(OUT_OF_PERIOD)
        )
        out_of_period_count = (
            self.warehouse.load(out_of_period).count() if out_of_period.folders else 0
        )
        missing_months = (
            stats
            for stats in months
            if (stats.taxi_type, stats.month) not in partition_keys
        )
        return {stats for stats in missing_months if stats.rows > out_of_period_count}

    def _compared(self, rows: DataFrame, existing: Table | None) -> DataFrame:
        # One aggregation both deduplicates and flags existing trips. Unlike a join, it treats
        # nulls as equal and buffers each trip once, regardless of how many duplicates it has.
        file_month = month_start("file_month").alias("file_month")
        records = self.admit(rows).select(*TRIP_DEDUP_COLUMNS, file_month)
        if existing:
            candidates = self.possible_originals(rows, existing)
            records = records.union(candidates.selectExpr(*TRIP_DEDUP_COLUMNS, "NULL"))
        trips = (
            repartition_by_month(records, rows)
            .groupBy(*TRIP_DEDUP_COLUMNS, TASK)
            .agg(
                F.min("file_month").alias("first_file_month"),
                F.bool_or(F.col("file_month").isNull()).alias("already_present"),
            )
        )
        return trips.filter(F.col("first_file_month").isNotNull()).drop(TASK)

    def _write(self, trips: DataFrame, *partition_by: str) -> Table:
        partition_cols = ["taxi_type", PICKUP_PARTITION, *partition_by]
        rows = trips.withColumn(
            PICKUP_PARTITION, shelf(F.col("first_file_month"), self.strays_by_year)
        )
        if self.locations is not None:
            rows = add_partition_flags(rows, self.locations)
            partition_cols = [*partition_cols, *TRIP_PARTITIONS]
        return self.warehouse.write(self.name, with_duration(rows), partition_cols)
