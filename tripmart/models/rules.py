"""Trip validation rules. Each is named after the column it checks.

A trip is valid if every rule evaluates to true, so a null fails unless the rule allows it. Dates,
locations and the trip type are not validated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.models.codes import PAYMENT_TYPES, RATE_CODES, VENDORS

ACCEPTED_CODES = {
    "vendor_id": tuple(VENDORS),
    "ratecode_id": tuple(RATE_CODES),
    "payment_type": tuple(PAYMENT_TYPES),
}

_POSITIVE_AMOUNTS = ("trip_distance_in_miles", "fare_amount", "total_amount")
_CHARGES = (
    "misc_charges",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
)
_OPTIONAL_CHARGES = ("congestion_surcharge", "airport_fee")

# Implies a positive duration, and short-circuits that check for most rows at a fifth of the cost.
_MIN_DURATION_RULE = "do_timestamp - pu_timestamp >= INTERVAL '1' SECOND"

# NaN is greater than any number, so `isnan` accepts no extra rows. It blocks predicate pushdown on
# doubles: Parquet statistics ignore NaN and order -0 below 0, so valid rows would be skipped.
RULES = {
    **{name: f"{name} IN {codes}" for name, codes in ACCEPTED_CODES.items()},
    "passenger_count": "passenger_count > 0",
    "trip_duration_seconds": f"{_MIN_DURATION_RULE} OR trip_duration_seconds > 0",
    **{name: f"{name} > 0 OR isnan({name})" for name in _POSITIVE_AMOUNTS},
    **{name: f"{name} >= 0 OR isnan({name})" for name in _CHARGES},
    **{
        name: f"{name} >= 0 OR isnan({name}) OR {name} IS NULL"
        for name in _OPTIONAL_CHARGES
    },
}


def is_valid_trip() -> Column:
    """Return a pushdown-friendly predicate: true for a valid trip, otherwise false or null."""
    return F.expr(" AND ".join(f"({condition})" for condition in RULES.values()))


def is_invalid_trip() -> Column:
    """Return whether a trip is invalid; never null."""
    return ~is_valid_trip().eqNullSafe(True)


def fails(rule: str) -> Column:
    """Return whether a trip fails the named rule; never null."""
    return F.expr(f"({RULES[rule]}) IS NOT TRUE")
