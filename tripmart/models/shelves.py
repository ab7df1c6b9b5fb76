"""Monthly partitioning of stored trips and facts.

Incorrect meter clocks spread a few trips over hundreds of months, each of which would become a tiny
partition. So only *in-period* trips are partitioned by pickup month. The rest go to out-of-period
partitions, which a query for one month reads along with that month's partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.clock import format_month, calendar_months_between

PICKUP_PARTITION = "shelf"
OUT_OF_PERIOD = "strays"


def is_in_period(file_month: Column) -> Column:
    """Return whether the pickup falls in `file_month` or the previous month; never null."""
    return (
        calendar_months_between(F.col("pu_timestamp"), file_month)
        .isin(0, 1)
        .eqNullSafe(True)
    )


def shelf(file_month: Column, out_of_period_by_year: bool = False) -> Column:
    """Return a trip's partition value, given a date in the month of its source file."""
    fallback = (
        out_of_period_partition(F.col("pu_timestamp"))
        if out_of_period_by_year
        else F.lit(OUT_OF_PERIOD)
    )
    return F.when(is_in_period(file_month), format_month("pu_timestamp")).otherwise(
        fallback
    )


def out_of_period_partition(pickup: Column) -> Column:
    """Return the per-year partition value for an out-of-period trip, such as 'strays-2009'."""
    return F.concat_ws("-", F.lit(OUT_OF_PERIOD), F.year(pickup))


def collapse_out_of_period_partitions(partition: Column) -> Column:
    """Map per-year out-of-period partition values to `OUT_OF_PERIOD`, leaving others unchanged."""
    return F.when(partition.startswith(OUT_OF_PERIOD), OUT_OF_PERIOD).otherwise(
        partition
    )
