"""Daily totals over a stream in which a month's file can be replaced by a later delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start
from tripmart.models.shelves import PICKUP_PARTITION, OUT_OF_PERIOD, shelf
from tripmart.models.trips import distinct_trips, fact_rows
from tripmart.plans.deliveries import DELIVERY
from tripmart.plans.trip_store import collect_pickup_months, shelf_of
from tripmart.storage.warehouse import Partition, Table
from tripmart.streaming.job import StreamJob, Tables

_FEED_DELIVERY_COLUMNS = ("taxi_type", *DELIVERY)


@dataclass(frozen=True)
class LatestDeliveryDailyTotals(StreamJob):
    """Maintains daily fact trip counts and revenue from each month's highest-numbered delivery.

    Incoming rows carry a `delivery_no`; deliveries may arrive out of order and span batches.

    A superseded delivery can't simply be subtracted, because another month's file may contain the
    same trip. Instead, its rows are removed from `rows_in_force`, and only the dates affected by
    the removed or new rows are recomputed.
    """

    locations: DataFrame

    name = "daily_totals"

    def update(self, batch_df: DataFrame, published: Tables) -> list[Table]:
        warehouse = self.warehouse
        # Track deliveries separately: a delivery replaces its month even if it has no valid rows.
        incoming = warehouse.write(
            "deliveries",
            batch_df.groupBy(*_FEED_DELIVERY_COLUMNS).count(),
            _FEED_DELIVERY_COLUMNS,
        )
        deliveries = incoming.appended_to(published.get(incoming.name))
        latest_deliveries = dict(
            sorted(map(_parse_delivery_partition, deliveries.partitions()))
        )

        def is_latest(partition: Partition) -> bool:
            file_key, delivery_no = _parse_delivery_partition(partition)
            return delivery_no == latest_deliveries[file_key]

        valid_df = fact_rows(batch_df, self.locations)
        with_partition_df = valid_df.withColumn(
            PICKUP_PARTITION, shelf(month_start("file_month"))
        )
        added = warehouse.write(
            "rows_in_force",
            with_partition_df,
            [*_FEED_DELIVERY_COLUMNS, PICKUP_PARTITION],
        ).only(is_latest)
        previous = published.get(added.name)
        if previous is None:
            totals_df = _aggregate_daily_totals(warehouse.load(added))
            return [deliveries, added, warehouse.write(self.name, totals_df)]

        current = added.appended_to(previous.only(is_latest))
        changed = added.appended_to(
            previous.only(lambda partition: not is_latest(partition))
        )
        totals_df = self._recount(
            warehouse.load(published[self.name]), warehouse.load(changed), current
        )
        return [deliveries, current, warehouse.write(self.name, totals_df)]

    def _recount(
        self, totals_df: DataFrame, changed_df: DataFrame, current: Table
    ) -> DataFrame:
        # The number of distinct dates is small enough to broadcast.
        dates_df = F.broadcast(
            changed_df.select(F.to_date("pu_timestamp").alias("day")).distinct()
        )
        months = {
            (entry.taxi_type, entry.month)
            for entry in collect_pickup_months(changed_df)
        }
        candidates_df = self.warehouse.load(
            current.only(
                lambda part: shelf_of(part) in months
                or part[PICKUP_PARTITION] == OUT_OF_PERIOD
            )
        )
        affected_df = candidates_df.join(
            dates_df, F.to_date("pu_timestamp") == F.col("day"), "left_semi"
        )
        unchanged_df = totals_df.join(
            dates_df, F.col("pickup_date") == F.col("day"), "left_anti"
        )
        return unchanged_df.union(_aggregate_daily_totals(affected_df))


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    by_date = distinct_trips(df).groupBy(F.to_date("pu_timestamp").alias("pickup_date"))
    return by_date.agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )


def _parse_delivery_partition(partition: Partition) -> tuple[tuple[str, str], int]:
    return (partition["taxi_type"], partition["file_month"]), int(
        partition["delivery_no"]
    )
