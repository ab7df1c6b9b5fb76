"""Predict trip duration from features available at pickup time.

Longer trips are faster per mile, and traffic scales all durations by a factor that depends on the
hour. Log duration is therefore modelled as a quadratic in log distance plus a per-slot effect,
where a *slot* is a combination of taxi type, weekend flag and hour. Converting back to seconds
estimates the median, which minimizes absolute error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.learning.tariff import MAX_MILES, MAX_SECONDS
from tripmart.sources.feeds import TAXI_TYPES

# The prior duration, predicted when there is no training data, and its weight in trips.
PRIOR_SECONDS = 720
PRIOR_TRIPS = 3.0

_MIN_MILES = 0.05
_BANDS_PER_LOG_MILE = 4
_SLOT_SHAPE = (len(TAXI_TYPES), 2, 24)


@dataclass(frozen=True)
class DurationModel:
    """Fitted coefficients of the log-duration regression."""

    per_log_mile: float
    per_log_mile_squared: float
    slot_effects: list[float]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit a weighted ridge regression on trip means per slot and distance band.

        At most about 3,000 groups are collected to the driver, regardless of the number of trips.
        """
        log_miles = _log_miles()
        band = F.floor(log_miles * _BANDS_PER_LOG_MILE)
        means = trips.groupBy(_slot_index().alias("slot"), band.alias("band")).agg(
            F.count("*"),
            F.avg(log_miles),
            F.avg(log_miles * log_miles),
            F.avg(F.log(F.col("trip_duration_seconds") / PRIOR_SECONDS)),
        )
        group_stats = np.array(sorted(means.collect()), dtype=float).reshape(
            -1, len(means.columns)
        )
        slot, _, weight, log_distance, log_distance_sq, log_duration = group_stats.T

        slot_features = _slot_features()
        features = np.column_stack(
            [log_distance, log_distance_sq, slot_features[slot.astype(int)]]
        )
        gram = (features.T * weight) @ features + PRIOR_TRIPS * np.eye(
            features.shape[1]
        )
        coefficients = np.linalg.solve(gram, features.T @ (weight * log_duration))
        return cls(
            *coefficients[:2].tolist(), (slot_features @ coefficients[2:]).tolist()
        )

    def predicted_seconds(self) -> Column:
        """Predict a finite, positive duration from a row's taxi type, pickup time and distance."""
        log_miles = _log_miles()
        distance_term = (
            self.per_log_mile + self.per_log_mile_squared * log_miles
        ) * log_miles
        seconds = PRIOR_SECONDS * F.exp(
            distance_term + F.get(F.lit(self.slot_effects), _slot_index())
        )
        return _clamp(seconds, 1.0, MAX_SECONDS)


def _log_miles() -> Column:
    return F.log(_clamp(F.col("trip_distance_in_miles"), _MIN_MILES, MAX_MILES))


def _slot_index() -> Column:
    """Return the row's flat index into an array of shape `_SLOT_SHAPE`."""
    type_index = (
        F.array_position(F.lit(list(TAXI_TYPES)), F.col("taxi_type")).cast("int") - 1
    )
    is_weekend = (F.weekday(F.to_date("pu_timestamp")) >= 5).cast("int")
    return (type_index * 2 + is_weekend) * 24 + F.hour("pu_timestamp")


def _slot_features() -> np.ndarray:
    """One-hot encode each slot. Shared taxi type, weekend and hour terms stabilize sparse slots."""
    type_index, is_weekend, hour = np.unravel_index(
        np.arange(math.prod(_SLOT_SHAPE)), _SLOT_SHAPE
    )
    factors = (type_index, is_weekend, hour, is_weekend * 24 + hour)
    return np.hstack([np.eye(factor.max() + 1)[factor] for factor in factors])


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
