"""Data quality reports for a source directory. None of them blocks a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.views import TripViews
from tripmart.quality import billing, files, losses
from tripmart.storage.warehouse import Warehouse


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each file's row count with the trips it contributed to the fact table.

    Raw rows are the sum of duplicates, invalid trips, trips in unknown zones and fact trips.
    """
    views = TripViews(spark, source_dir)
    return losses.reconcile_files(views.staged_rows, views.locations)


def duplicate_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report what deduplication removes, as evidence for the data publisher.

    Returns one row per duplicated trip, with its occurrence count and the files it appeared in.
    """
    return losses.find_duplicate_trips(TripViews(spark, source_dir).staged_rows)


def filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the trips each validation rule rejects, to assess whether it is too strict.

    Returns one row per feed and rule with total failures, failures due to a null, and trips that
    would pass if the rule were removed.
    """
    return losses.rule_failures(TripViews(spark, source_dir).invalid_trips)


def rejected_trips(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write invalid trips to a quarantine table, each with the rules it fails."""
    rejected = losses.with_failed_rules(TripViews(spark, source_dir).invalid_trips)
    return Warehouse.below(spark, out_dir).replace("rejected_trips", rejected)


def unmatched_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find IDs missing from the zone lookup, whose valid trips the fact table silently drops.

    Returns one row per feed and ID, with the dropped trips and revenue.
    """
    views = TripViews(spark, source_dir)
    return losses.unknown_locations(views.valid_rows, views.locations)


def out_of_month_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each file's rows by the offset between pickup month and file month.

    An offset of -1 indicates late-arriving data, and an offset of years a clock error. The
    distribution shows how long a month should stay open for late data.
    """
    return files.month_offsets(TripViews(spark, source_dir).staged_rows)


def file_day_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag missing, low-volume, high-volume and duplicated days in each monthly file."""
    return files.day_coverage(TripViews(spark, source_dir).staged_rows)


def source_quality_tests(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test the staged feeds for nulls, unknown codes and unknown zones, and store the results.

    Returns one row per feed and test. Some rows always fail, so failures are only warnings.
    """
    views = TripViews(spark, source_dir)
    results = files.run_data_tests(views.staged_rows, views.locations)
    return Warehouse.below(spark, out_dir).replace("source_test_results", results)


def total_amount_mismatch(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report trip totals that don't match the sum of their itemized charges.

    Returns one row per feed, vendor and month, counting overbilled and underbilled fact trips.
    """
    return billing.billing_gaps(
        TripViews(spark, source_dir, warehouse=warehouse).fact_trips
    )


def reversed_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much of the reported revenue was refunded.

    A refund is a copy of the trip with a negative total. Validation drops it and keeps the original.
    Returns one row per feed and month, with reversed and net revenue.
    """
    views = TripViews(spark, source_dir)
    return billing.reversed_revenue(views.fact_trips, views.staged_rows)


def conflicting_trip_versions(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Measure revenue that is double-counted because a trip was resent with different charges."""
    views = TripViews(spark, source_dir, warehouse=warehouse)
    return billing.double_billed_revenue(views.fact_trips)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls and estimate distinct values, to within 5%, for each file's columns.

    A sudden jump in nulls or cardinality indicates an upstream change.
    """
    return files.profile_columns(TripViews(spark, source_dir).staged_rows)


def approx_distinct_trips(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct trips per file and cumulatively per feed, to within 1%.

    Stores a small HyperLogLog sketch per file and merges the sketches, so no trips are shuffled.
    """
    summaries = files.sketch_trips(TripViews(spark, source_dir).staged_rows)
    return files.estimate_distinct_trips(
        Warehouse.below(spark, out_dir).replace("file_sketches", summaries)
    )
