"""Entry points that run each streaming job until it has caught up with a source folder.

The folder's monthly files are landed in chunks, and the stream is restarted and run to completion
for each chunk. When an `out_dir` is reused, only unprocessed files are read. Each stream has its
own warehouse, `<out_dir>/streams/<name>`, so streams can run concurrently.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.fact import FACT_TABLE
from tripmart.models.staging import stage
from tripmart.models.views import TripViews
from tripmart.plans.deliveries import DELIVERY
from tripmart.sources.feeds import GREEN, YELLOW, Feed
from tripmart.sources.landing import LandingArea, as_archive
from tripmart.sources.published import open_source
from tripmart.storage.scratch import resolve_output_folder
from tripmart.streaming.dedup import BoundedDedup, Dedup
from tripmart.streaming.ingest import Ingest, replay_history
from tripmart.streaming.job import Arrivals, Job
from tripmart.streaming.replacements import LatestDeliveryDailyTotals
from tripmart.streaming.star import StarRefresh
from tripmart.streaming.totals import MonthlyRevenue, PeakHours, ZoneHourlyDemand


def stream_ingest(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each incoming file's staged rows to a table exactly once, and return the table.

    Reloading a month replaces its existing rows.
    """
    return _run_until_caught_up(spark, source_dir, out_dir, Ingest).rows()


def stream_mixed_layouts(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest yellow feed files with differing column types into one table with a fixed schema.

    The current months arrive first, followed by the archive after a restart. The latest month is
    then landed again to simulate a reload, which does not duplicate its rows.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/typed"
    source = open_source(spark, source_dir)
    file_stream = Arrivals(
        LandingArea.below(spark, folder), [YELLOW], _select_declared_columns
    )
    job = Ingest.below(folder, file_stream)
    current = source.originals([YELLOW])
    archive = [(YELLOW, as_archive(source.archive(YELLOW)))]
    for sources in (current, archive):
        replay_history(job, sources)

    is_latest_month = (
        F.col("file_month") == job.rows().select(F.max("file_month")).first()[0]
    )
    file_stream.landing.land(
        (feed, rows.filter(is_latest_month)) for feed, rows in current + archive
    )
    job.catch_up()
    return job.rows().drop("taxi_type")


def stream_dedup(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming trips, even when a duplicate arrives years later."""
    return _run_until_caught_up(spark, source_dir, out_dir, Dedup).trips()


def stream_dedup_bounded(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming trips at bounded cost by retaining only two months of state.

    Rows outside that window are quarantined. Returns one row per file with counts of emitted
    trips, dropped duplicates and quarantined rows.
    """
    return _run_until_caught_up(spark, source_dir, out_dir, BoundedDedup).account()


def stream_star_refresh(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a consistent star schema after every batch, and return the final fact table."""
    locations = TripViews(spark, source_dir).locations
    return _run_until_caught_up(
        spark, source_dir, out_dir, StarRefresh, locations
    ).warehouse.read(FACT_TABLE)


def stream_peak_hours(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the `peak_hours` report with each batch's new fact trips, and return it."""
    locations = TripViews(spark, source_dir).locations
    return _run_until_caught_up(
        spark, source_dir, out_dir, PeakHours, locations
    ).report()


def stream_monthly_revenue(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the `monthly_revenue` report with each batch's new fact trips, and return it.

    Months are never finalized, so a late-arriving trip updates the row for its pickup month.
    """
    locations = TripViews(spark, source_dir).locations
    return _run_until_caught_up(
        spark, source_dir, out_dir, MonthlyRevenue, locations
    ).report()


def stream_zone_hourly_demand(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update hourly totals per zone with each batch's new fact trips, and return them."""
    locations = TripViews(spark, source_dir).locations
    return _run_until_caught_up(
        spark, source_dir, out_dir, ZoneHourlyDemand, locations
    ).report()


def stream_replaced_months(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the green feed's daily totals as whole monthly files are redelivered in any order.

    Only each month's highest-numbered delivery counts, so a day's totals can shrink or disappear.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    views = TripViews(spark, source_dir)
    # Separate from the mart's landing area because this one retains every delivery of a month.
    inbox = LandingArea(spark, f"{out_dir}/inbox")
    file_stream = Arrivals(inbox, [GREEN], partial(stage, keep=DELIVERY))
    job = LatestDeliveryDailyTotals.below(out_dir, file_stream, views.locations)
    deliveries = [
        *views.source.originals([GREEN]),
        (GREEN, views.source.redeliveries(GREEN)),
    ]
    replay_history(job, deliveries)
    return job.warehouse.read(job.name)


def _run_until_caught_up(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None,
    job_cls: type[Job],
    *inputs: DataFrame,
) -> Job:
    out_dir = resolve_output_folder(spark, out_dir)
    job = job_cls.below(out_dir, Arrivals(LandingArea.below(spark, out_dir)), *inputs)
    replay_history(job, open_source(spark, source_dir).originals())
    return job


def _select_declared_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    return rows.drop("delivery_no").withColumn("taxi_type", F.lit(feed.taxi_type))
