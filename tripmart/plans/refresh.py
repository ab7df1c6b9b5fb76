"""Full refresh: land the feeds, rebuild the star schema and reports, and publish atomically."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models import trips
from tripmart.models.dimensions import DATE, TIME, build_location_dimension
from tripmart.models.reports import (
    REPORT_TABLES,
    REVENUE_MONTH,
    aggregate_star_by_day,
    roll_up_metrics,
)
from tripmart.models.staging import STAGED_COLUMNS, stage_all
from tripmart.models.trips import VALID_TRIPS_TABLE
from tripmart.models.views import register_view
from tripmart.plans.star import STAR_TABLES, build_star, write_reports
from tripmart.plans.steps import Run
from tripmart.session import in_parallel
from tripmart.sources.feeds import FEEDS, TAXI_TYPES, Feed
from tripmart.sources.landing import LandingArea
from tripmart.sources.published import PublishedSource
from tripmart.storage.warehouse import Warehouse

Layers = dict[str, dict[str, DataFrame]]

# Job name for runs that rebuild without landing new data.
REBUILD = "rebuild"


def land_feeds(run: Run, source: PublishedSource, landing: LandingArea) -> None:
    """Land all feeds as a step of the run, overwriting existing months."""
    run.step("land", lambda: landing.land(source.originals()))


def landed_rows(landing: LandingArea) -> DataFrame:
    """Return staged rows for all data in the landing area."""
    return stage_all(dict(zip(FEEDS, in_parallel(landing.spark, landing.scan, FEEDS))))


def rebuild(
    run: Run,
    staged_rows: DataFrame,
    zone_lookup: DataFrame,
    unchanged: Sequence[Feed] = (),
) -> None:
    """Rebuild the dimension, fact and report tables and publish them atomically.

    Cleaning is skipped for feeds that are `unchanged` since the published star schema was built.
    """
    warehouse = run.warehouse
    star = build_star(
        run, staged_rows, build_location_dimension(zone_lookup), unchanged
    )
    reports = run.step(
        "reports", lambda: write_reports(warehouse, warehouse.load_all(star))
    )
    run.publish(star + reports)


def rebuild_landed(
    landing: LandingArea, zone_lookup: DataFrame, warehouse: Warehouse
) -> None:
    """Rebuild the star schema and reports from the landing area, without modifying it.

    This propagates republished, backfilled and JSON months to the dashboard.
    """
    rebuild(Run(warehouse, REBUILD), landed_rows(landing), zone_lookup)


def register_model_views(warehouse: Warehouse, staged_rows: DataFrame) -> Layers:
    """Register all models of a refreshed warehouse as SQL views and return them by layer.

    Intermediate views reuse the tables written by the refresh where the rows are the same, so
    querying them doesn't deduplicate all trips again.
    """
    tables = warehouse.read_together([VALID_TRIPS_TABLE, *STAR_TABLES, *REPORT_TABLES])
    valid_trips = tables[VALID_TRIPS_TABLE].select(*trips.TRIP_COLUMNS)
    layers = {
        "staging": {
            f"stg_{name}": staged_rows.filter(F.col("taxi_type") == name).select(
                *STAGED_COLUMNS
            )
            for name in TAXI_TYPES
        },
        "intermediate": {
            "all_trips": valid_trips.union(
                trips.distinct_trips(trips.invalid_rows(staged_rows))
            ),
            "filtered_trips": valid_trips,
            "combined_dates": tables[DATE.table].selectExpr("date AS date_ts"),
            "combined_times": tables[TIME.table].selectExpr("time AS time_ts"),
        },
        "marts": {name: tables[name] for name in STAR_TABLES},
        "report": {name: tables[name] for name in REPORT_TABLES},
    }
    for models in layers.values():
        for name, model in models.items():
            register_view(name, model)
    return layers


def count_model_rows(layers: Layers) -> DataFrame:
    """Return one row per model with its layer and row count."""
    counts = [
        model.selectExpr(
            f"'{name}' AS model", f"'{layer}' AS layer", "count(*) AS row_count"
        )
        for layer, models in layers.items()
        for name, model in models.items()
    ]
    return reduce(DataFrame.union, counts)


def compare_monthly_totals(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare trips and revenue by pickup month across two star snapshots; missing months are 0."""
    before_df, after_df = (
        roll_up_metrics(aggregate_star_by_day(star), *REVENUE_MONTH).alias(state)
        for state, star in (("before", before), ("after", after))
    )
    totals = [
        F.coalesce(f"{state}.{measure}", F.lit(0)).alias(f"{measure}_{state}")
        for measure in ("trips", "revenue")
        for state in ("before", "after")
    ]
    return before_df.join(after_df, list(REVENUE_MONTH), "full").select(
        *REVENUE_MONTH, *totals
    )
