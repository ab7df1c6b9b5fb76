"""End-to-end jobs over a source directory, each returning a summary of its output."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.dimensions import LOCATION_TABLE
from tripmart.models.fact import FACT_TABLE
from tripmart.models.reports import REPORT_TABLES
from tripmart.models.staging import stage
from tripmart.models.trips import fact_rows
from tripmart.models.views import TripViews, get_standalone_warehouse
from tripmart.plans import (
    deliveries,
    incremental,
    listings,
    merging,
    refresh,
    zone_editions,
)
from tripmart.plans.rekeying import build_key_mapping
from tripmart.plans.star import STAR_TABLES, build_star, refresh_reports
from tripmart.plans.steps import Run, RunStopped
from tripmart.quality.losses import reconcile_files
from tripmart.sources.feeds import GREEN, YELLOW, Feed
from tripmart.sources.landing import LandingArea
from tripmart.sources.published import open_source
from tripmart.sources.records import to_feed_rows
from tripmart.storage.scratch import materialize, resolve_output_folder
from tripmart.storage.warehouse import Warehouse

# The names under which runs are recorded.
FULL_RUN = "full_run"
STAR_BUILD = "star_build"


def elt_full_run(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Land both feeds, build the star schema and reports, and return row counts for all 19 models.

    A failed step is retried once. If it fails again, the run fails and the published tables are
    unchanged. With `resume`, an interrupted run in `out_dir` executes only its remaining steps.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    source = open_source(spark, source_dir)
    landing = LandingArea.below(spark, out_dir)
    warehouse = Warehouse.below(spark, out_dir)
    run = Run.resume(warehouse, FULL_RUN) if resume else Run(warehouse, FULL_RUN)
    refresh.land_feeds(run, source, landing)
    staged_rows = refresh.landed_rows(landing)
    refresh.rebuild(run, staged_rows, source.zone_lookup())
    return refresh.count_model_rows(
        refresh.register_model_views(warehouse, staged_rows)
    )


def fct_trips(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the star schema and return the fact table, with each trip's keys and measures.

    The dimensions are replaced too, because the new foreign keys are not valid for older versions.
    """
    return _publish_star(spark, source_dir, out_dir).read(FACT_TABLE)


def build_star_schema(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the star schema and audit it to catch broken joins before they reach a dashboard.

    Returns one row per key column of the stored fact table, with its range, null count and number
    of rows with no matching dimension key.
    """
    return listings.audit_keys(
        _publish_star(spark, source_dir, out_dir).read_together(STAR_TABLES)
    )


def build_reports(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the star schema, then the four reports, built only from its stored tables.

    Returns their union for quick inspection, as numbered rows with a label and amount per feed.
    """
    warehouse = _publish_star(spark, source_dir, out_dir)
    refresh_reports(warehouse)
    return listings.union_reports(warehouse.read_together(REPORT_TABLES))


def resume_stopped_run(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test recovery: stop a build before the fact step, resume it, and return a daily summary.

    The resumed run needs only the output directory. It recovers the trips and dimensions from the
    saved run state and writes only the fact table. Readers see no changes until the run completes.
    """
    views = TripViews(spark, source_dir)
    warehouse = Warehouse.below(spark, out_dir)
    stopped_run = Run(warehouse, STAR_BUILD, stop_before="fact")
    with suppress(RunStopped):
        build_star(stopped_run, views.staged_rows, views.locations)
    resumed_run = Run.resume(warehouse, STAR_BUILD)
    resumed_run.publish(build_star(resumed_run, views.staged_rows, views.locations))
    return listings.build_daily_summary(warehouse.read_together(STAR_TABLES))


def rebuild_from_landing(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land all source data, then build the mart from the landing area only.

    JSON months, the archive, both feeds and republished months are landed in that order, each
    overwriting earlier data for the same month. Returns one row per feed and day, with the reported
    revenue for its month.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    source = open_source(spark, source_dir)
    landing = LandingArea.below(spark, out_dir)
    warehouse = Warehouse.below(spark, out_dir)
    landing.land(to_feed_rows(source.records()))
    landing.land([(YELLOW, source.archive(YELLOW))])
    landing.land(source.originals())
    landing.redeliver(GREEN, source.redeliveries(GREEN))

    refresh.rebuild_landed(landing, source.zone_lookup(), warehouse)
    mart = warehouse.read_together([*STAR_TABLES, "monthly_revenue"])
    return listings.with_month_revenue(
        listings.build_daily_summary(mart), mart["monthly_revenue"]
    )


def publish_named_tables(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the mart without and then with the latest month, querying its views each time.

    The views have stable names in `database`, which defaults to a name derived from the warehouse
    path. Returns one row per refresh and table, with the row count and total amount that a
    dashboard would have seen.
    """
    views = TripViews(spark, source_dir)
    warehouse = Warehouse.below(spark, out_dir)
    database = database or f"tripmart_{zlib.crc32(warehouse.root.encode()):08x}"
    warehouse.register(database)
    snapshots = []
    for rows in (
        views.staged_rows.filter(_before_newest_month(views)),
        views.staged_rows,
    ):
        refresh.rebuild(
            Run(warehouse, refresh.REBUILD), rows, views.source.zone_lookup()
        )
        tables = {
            name: spark.table(f"`{database}`.{name}")
            for name in STAR_TABLES + REPORT_TABLES
        }
        refresh_no = F.lit(len(snapshots) + 1).alias("refresh_no")
        snapshots.append(
            materialize(listings.table_totals(tables).select(refresh_no, "*"))
        )
    return reduce(DataFrame.union, snapshots)


def replace_landed_months(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the green feed, then overwrite the months that have republished files.

    Returns one row per month with its current delivery number, row count and valid trip count.
    """
    source = open_source(spark, source_dir)
    landing = LandingArea.below(spark, out_dir)
    landing.land(source.originals([GREEN]))
    landing.redeliver(GREEN, source.redeliveries(GREEN))
    return deliveries.delivery_counts(
        stage(landing.scan(GREEN), GREEN, deliveries.DELIVERY)
    )


def refresh_after_redelivery(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart before and after green months are republished, and compare the results.

    Returns one row per pickup month with its trip count and revenue before and after, so consumers
    can see how previously reported figures changed.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    source = open_source(spark, source_dir)
    landing = LandingArea.below(spark, out_dir)
    warehouse = Warehouse.below(spark, out_dir)

    def rebuild_star(run: Run, unchanged: Sequence[Feed] = ()) -> dict[str, DataFrame]:
        refresh.rebuild(
            run, refresh.landed_rows(landing), source.zone_lookup(), unchanged
        )
        return warehouse.read_together(STAR_TABLES)

    initial_run = Run(warehouse, FULL_RUN)
    redelivery_run = Run(warehouse, "redelivery")
    refresh.land_feeds(initial_run, source, landing)
    before = rebuild_star(initial_run)
    redelivery_run.step(
        "redeliver", lambda: landing.redeliver(GREEN, source.redeliveries(GREEN))
    )
    return refresh.compare_monthly_totals(
        before, rebuild_star(redelivery_run, unchanged=[YELLOW])
    )


def redelivery_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a trip-level diff between the first and latest deliveries of each green month.

    Each trip is marked 'added' or 'removed'; a corrected trip appears as both.
    """
    views = TripViews(spark, source_dir, [GREEN])
    latest = deliveries.filter_latest_deliveries(views.source.redeliveries(GREEN))
    return deliveries.diff_trips(views.staged_rows, stage(latest, GREEN))


def backfill_archive_months(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the yellow archive alongside the current data and report what it adds per month.

    Archive files keep their original column types and are cast on read. A trip present in both
    sources is counted once and is not reported as added.
    """
    views = TripViews(spark, source_dir)
    landing = LandingArea.below(spark, out_dir)
    landing.land(views.source.originals([YELLOW]))
    landing.backfill(YELLOW, views.source.archive(YELLOW))
    staged_rows = stage(landing.scan(YELLOW), YELLOW, ["delivery_no"])
    return deliveries.archive_contribution(fact_rows(staged_rows, views.locations))


def land_typed_records(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land the months delivered as JSON alongside the others, and reconcile every landed file.

    The next refresh or stream processes them like any other month. Unparseable values become null,
    so a malformed payload counts as an invalid trip or a duplicate of one.
    """
    views = TripViews(spark, source_dir)
    landing = LandingArea.below(spark, out_dir)
    landing.land(to_feed_rows(views.source.records()))
    return reconcile_files(refresh.landed_rows(landing), views.locations)


def incremental_month_merge(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge files into a table of valid trips, without reprocessing all history.

    Returns one row per file with its counts of valid, inserted and already stored trips, and its
    feed's row count after the merge.
    """
    warehouse = Warehouse.below(spark, out_dir)
    return merging.merge_files(warehouse, TripViews(spark, source_dir).staged_rows)


def incremental_star_append(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load an append-only star schema month by month, using stable surrogate keys.

    Returns each date and time member with its key, the load that added it and its pickup count.
    The keys differ from those of a full build, so this schema uses a separate warehouse.
    """
    views = TripViews(spark, source_dir)
    warehouse = Warehouse.below(spark, out_dir, "appended_star")
    with incremental.monthly_loads(views.staged_rows) as loads:
        for load in loads:
            incremental.append_to_star(warehouse, load, views.locations)
    return incremental.member_usage(warehouse)


def surrogate_key_remap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how adding the latest month changes the date and time surrogate keys of a full build.

    Returns one row per dimension member with its old and new keys. Consumers can use this mapping
    to rekey existing facts instead of reloading them.
    """
    views = TripViews(spark, source_dir)
    return build_key_mapping(views.valid_rows, _before_newest_month(views))


def upsert_zone_lookup(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the location dimension, then upsert a newer CSV edition of the zone lookup into it.

    Returns one row per location with its change type. Locations missing from the new edition are
    retained, because stored facts may reference them.
    """
    views = TripViews(spark, source_dir)
    warehouse = get_standalone_warehouse(spark, out_dir)
    warehouse.replace(LOCATION_TABLE, views.locations)
    return zone_editions.apply_edition(warehouse, views.source.zone_lines())


def apply_zone_edition(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the mart, then propagate a newer zone lookup edition to the fact table and reports.

    Trips whose zones now match the lookup are added to the fact table, and new zone names apply
    retroactively. Returns the union of the four reports, like `build_reports`.
    """
    views = TripViews(spark, source_dir)
    warehouse = Warehouse.below(spark, out_dir)
    refresh.rebuild(
        Run(warehouse, refresh.REBUILD), views.staged_rows, views.source.zone_lookup()
    )
    zone_editions.apply_edition(warehouse, views.source.zone_lines())
    return listings.union_reports(warehouse.read_together(REPORT_TABLES))


def zone_edition_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the trips that a newer zone lookup edition would relabel or add to the fact table."""
    views = TripViews(spark, source_dir)
    zone_lines = views.source.zone_lines()
    return zone_editions.edition_impact(views.valid_rows, views.locations, zone_lines)


def _before_newest_month(views: TripViews) -> Column:
    latest_month = (
        views.staged_rows.select("file_month").distinct().select(F.max("file_month"))
    )
    return F.col("file_month") < latest_month.scalar()


def _publish_star(
    spark: SparkSession, source_dir: str, out_dir: str | None
) -> Warehouse:
    views = TripViews(spark, source_dir)
    run = Run(Warehouse.below(spark, out_dir), STAR_BUILD)
    run.publish(build_star(run, views.staged_rows, views.locations))
    return run.warehouse
