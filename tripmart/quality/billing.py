"""Billing anomalies in trips that pass the validation rules."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.models.reports import sum_by_pickup_month
from tripmart.models.trips import ROUTE

CHARGES = (
    "fare_amount",
    "misc_charges",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)

# Half a cent: smaller differences are floating-point rounding error.
GAP_TOLERANCE = 0.005

# Identifies one run of a vendor's meter, regardless of the amounts charged.
METER_RUN_KEY = ("pu_timestamp", "do_timestamp", *ROUTE, "taxi_type", "vendor_id")


def billing_gaps(fact_trips: DataFrame) -> DataFrame:
    """Summarize mismatches between trip totals and itemized charges per feed, vendor and month."""
    gap = F.col("total_amount") - reduce(operator.add, map(F.zeroifnull, CHARGES))
    return sum_by_pickup_month(
        fact_trips,
        ["taxi_type", "vendor_id"],
        trips=F.count("*"),
        above_charges=F.count_if(gap > GAP_TOLERANCE),
        below_charges=F.count_if(gap < -GAP_TOLERANCE),
        absolute_gap=_sum_if(F.abs(gap) > GAP_TOLERANCE, F.abs(gap)),
    )


def reversed_revenue(fact_trips: DataFrame, staged_rows: DataFrame) -> DataFrame:
    """Summarize reversed trips, reversed revenue and net revenue per feed and month.

    A reversal is a raw row with the same meter run key and a negated total. Matching by aggregation
    instead of a join avoids row explosion and task skew when a key has many charges and reversals.
    """
    total = F.col("total_amount")
    charges = fact_trips.select(
        *METER_RUN_KEY, total, F.lit(False).alias("is_reversal")
    )
    reversals = staged_rows.filter(-total > 0).select(
        *METER_RUN_KEY, -total, F.lit(True)
    )
    flagged_charges = (
        charges.union(reversals)
        .groupBy(*METER_RUN_KEY, "total_amount")
        .agg(
            F.count_if(~F.col("is_reversal")).alias("trips"),
            F.bool_or("is_reversal").alias("is_reversed"),
        )
    )
    trips = F.col("trips")
    is_reversed = F.col("is_reversed")
    return sum_by_pickup_month(
        flagged_charges.filter(trips > 0),
        ["taxi_type"],
        trips=F.sum(trips),
        reversed_trips=_sum_if(is_reversed, trips),
        reversed_revenue=_sum_if(is_reversed, trips * total),
        net_revenue=_sum_if(~is_reversed, trips * total),
    )


def double_billed_revenue(fact_trips: DataFrame) -> DataFrame:
    """Summarize meter runs with multiple fact rows, and their surplus revenue, per feed and month.

    A record resent with a different tip or charge is not an exact duplicate, so both versions are
    kept. The correct one is unknown, so the surplus is a range: the lower bound keeps each run's
    highest total, and the upper bound its lowest.
    """
    total = F.col("total_amount")
    # NaN and infinity sort highest but can't be subtracted back out of a sum.
    is_finite = total < math.inf
    sum_excluding_max = F.when(F.count_if(~is_finite) == 1, _sum_if(is_finite, total))
    meter_runs = fact_trips.groupBy(*METER_RUN_KEY).agg(
        F.count("*").alias("versions"),
        sum_excluding_max.otherwise(F.sum(total) - F.max(total)).alias("but_highest"),
        (F.sum(total) - F.min(total)).alias("but_lowest"),
    )
    versions = F.col("versions")
    return sum_by_pickup_month(
        meter_runs,
        ["taxi_type"],
        trips=F.sum(versions),
        conflicting_runs=F.count_if(versions > 1),
        surplus_trips=F.sum(versions - 1),
        min_surplus_revenue=_sum_if(versions > 1, F.col("but_highest")),
        max_surplus_revenue=_sum_if(versions > 1, F.col("but_lowest")),
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
