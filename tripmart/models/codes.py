"""Mappings from taxi meter codes to the labels shown in reports."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

VENDORS = {1: "Creative Mobile Technologies, LLC", 2: "VeriFone Inc."}

RATE_CODES = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
}
STANDARD_RATE = 1

PAYMENT_TYPES = {
    1: "Credit",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

TRIP_TYPES = {1: "Street-hail", 2: "Dispatch"}


def label(code: Column | str, labels: Mapping[int, str]) -> Column:
    """Look up the label for a code, returning null if the code is unmapped."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(labels.items()))), code
    )
