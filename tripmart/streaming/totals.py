"""Reports maintained incrementally by adding each batch's trips to the stored totals.

There is no watermark: a late-arriving trip updates the row for its pickup time, however old.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import hour_start, format_month
from tripmart.models import reports
from tripmart.models.trips import fact_rows
from tripmart.operators.upserts import add_totals
from tripmart.plans.trip_store import TripStore, collect_pickup_months
from tripmart.storage.warehouse import Table
from tripmart.streaming.job import StreamJob, Tables


@dataclass(frozen=True)
class IncrementalReport(StreamJob):
    """A report over fact trips whose non-key columns are all additive measures."""

    locations: DataFrame

    @property
    @abstractmethod
    def keys(self) -> tuple[str, ...]:
        """The key columns that uniquely identify a report row."""

    @abstractmethod
    def summarize(self, trips: DataFrame) -> DataFrame:
        """Aggregate the given trips into report rows."""

    def update(self, batch_df: DataFrame, published: Tables) -> list[Table]:
        row_filter = partial(fact_rows, locations=self.locations)
        store = TripStore(self.warehouse, "counted_trips", row_filter)
        previous = published.get(store.name)
        added = store.write_unseen(batch_df, previous)
        report = self.upsert(self.warehouse.load(added), published.get(self.name))
        return [added.appended_to(previous), report]

    def upsert(self, new_trips: DataFrame, report: Table | None) -> Table:
        """Merge new trips into the report. The default full rewrite suits small reports."""
        return self.warehouse.write(self.name, self._added_to(report, new_trips))

    def report(self) -> DataFrame:
        """Return the published report."""
        return self.warehouse.read(self.name)

    def _added_to(self, report: Table | None, new_trips: DataFrame) -> DataFrame:
        increments_df = self.summarize(new_trips)
        if report is None:
            return increments_df
        return add_totals(self.warehouse.load(report), increments_df, self.keys)


class PeakHours(IncrementalReport):
    """Trip counts by hour of day and feed."""

    name = "peak_hours"
    keys = ("hour_of_day",)

    def summarize(self, trips: DataFrame) -> DataFrame:
        return reports.peak_hours(reports.to_trip_metrics(trips))


class MonthlyRevenue(IncrementalReport):
    """Revenue by pickup month and feed."""

    name = "monthly_revenue"
    keys = reports.REVENUE_MONTH

    def summarize(self, trips: DataFrame) -> DataFrame:
        return reports.monthly_revenue(reports.to_trip_metrics(trips))


class ZoneHourlyDemand(IncrementalReport):
    """Hourly pickups and revenue by zone, partitioned by month (millions of rows per year)."""

    name = "zone_hourly_demand"
    keys = ("location_key", "hour_start", "zone", "pickup_month")

    def summarize(self, trips: DataFrame) -> DataFrame:
        hourly_df = trips.groupBy(
            F.col("pu_location_id").alias("location_key"),
            hour_start(F.col("pu_timestamp")).alias("hour_start"),
        ).agg(F.count("*").alias("pickups"), F.sum("total_amount").alias("revenue"))
        with_zone_df = hourly_df.join(self.locations, "location_key")
        with_month_df = with_zone_df.withColumn(
            "pickup_month", format_month("hour_start")
        )
        return with_month_df.select(*self.keys, "pickups", "revenue")

    def upsert(self, new_trips: DataFrame, report: Table | None) -> Table:
        """Overwrite only the pickup month partitions affected by the new trips."""
        affected = None
        if report:
            months = {entry.month for entry in collect_pickup_months(new_trips)}
            affected = report.only(
                lambda partition: partition["pickup_month"] in months
            )
        totals_df = self._added_to(affected, new_trips)
        return self.warehouse.write(self.name, totals_df, ["pickup_month"]).laid_over(
            report
        )

    def report(self) -> DataFrame:
        return super().report().drop("pickup_month")
