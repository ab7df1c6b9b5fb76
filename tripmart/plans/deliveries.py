"""Report the changes introduced by republished and backfilled files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models import rules
from tripmart.models.reports import REVENUE_MONTH
from tripmart.models.trips import TRIP_COLUMNS, TRIP_DEDUP_COLUMNS, with_duration
from tripmart.sources.landing import ARCHIVE_DELIVERY

DELIVERY = ("file_month", "delivery_no")


def filter_latest_deliveries(df: DataFrame) -> DataFrame:
    """Keep only the rows with the highest delivery number in each month."""
    # Broadcast at most one row per month; a shuffle join by month would put each month in one task.
    latest = df.groupBy("file_month").agg(F.max("delivery_no").alias("delivery_no"))
    return df.join(F.broadcast(latest), list(DELIVERY), "left_semi")


def delivery_counts(staged_rows: DataFrame) -> DataFrame:
    """Count total rows and distinct valid trips per delivery."""
    trip_counts = with_duration(
        staged_rows.groupBy(*TRIP_DEDUP_COLUMNS, *DELIVERY).count()
    )
    return trip_counts.groupBy(*DELIVERY).agg(
        F.sum("count").alias("row_count"),
        F.count_if(rules.is_valid_trip()).alias("valid_trips"),
    )


def diff_trips(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the distinct trips 'added' or 'removed' in each month of the new staged rows.

    A single aggregation computes both directions. A corrected trip yields one row of each type.
    """
    months = F.broadcast(new_rows.select("file_month").distinct())
    baseline = old_rows.join(months, "file_month", "left_semi")
    key_columns = (*TRIP_DEDUP_COLUMNS, "file_month")
    combined = baseline.select(*key_columns, F.lit(False).alias("is_new")).union(
        new_rows.select(*key_columns, F.lit(True))
    )
    presence_flags = combined.groupBy(*key_columns).agg(
        F.bool_and("is_new").alias("only_new"), F.bool_or("is_new").alias("in_new")
    )
    change_type = (
        F.when(F.col("only_new"), "added").otherwise("removed").alias("change_type")
    )
    changed = with_duration(presence_flags.filter("only_new OR NOT in_new"))
    return changed.select("file_month", change_type, *TRIP_COLUMNS)


def archive_contribution(fact_rows: DataFrame) -> DataFrame:
    """Return the trip count, archive-only trip count and revenue per pickup month."""
    is_archived = F.col("delivery_no") == ARCHIVE_DELIVERY
    trips = fact_rows.groupBy(*TRIP_DEDUP_COLUMNS).agg(
        F.bool_and(is_archived).alias("added")
    )
    year_col, month_col = REVENUE_MONTH
    return trips.groupBy(
        F.year("pu_timestamp").alias(year_col), F.month("pu_timestamp").alias(month_col)
    ).agg(
        F.count("*").alias("trips"),
        F.count_if("added").alias("added_trips"),
        F.sum("total_amount").alias("revenue"),
    )
