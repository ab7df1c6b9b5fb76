"""Tests that compare query results on a small trip dataset with hand-calculated rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.compare import collect_sorted
from tests.rows import to_legacy_row, trip, write_source
from tripmart.catalog import all_queries

ZONES = [
    (1, "North", "Harbour", None),
    (2, "North", "Pier", None),
    (3, None, "Pier", None),
]

# Each trip's charges add up to 10, plus its tip.
OVERNIGHT_TRIP = trip("2024-01-31 23:55:00", passenger_count=3)
TIPPED_TRIP = trip("2024-02-01 10:00:00", tip_amount=4.25, total_amount=16.25)
UNDERBILLED_TRIP = trip("2024-02-07 10:00:00", pulocationid=2, total_amount=9.0)
CASH_TRIP = trip("2024-02-07 10:00:00", 1200, pulocationid=3, payment_type=2)
UNKNOWN_ZONE_TRIP = trip(
    "2024-01-05 10:00:00", pulocationid=None, dolocationid=77, trip_type=1
)
DISPATCHED_TRIP = trip("2024-01-31 10:00:00", trip_type=2)
NULL_PICKUP_TRIP = trip(pickup=None)

JANUARY_31 = date(2024, 1, 31)
FEBRUARY_1 = date(2024, 2, 1)
FEBRUARY_7 = date(2024, 2, 7)
YELLOW_JUNE = "raw/yellow_tripdata/2024/06"

EXPECTED = {
    "refresh_after_redelivery": [
        (2024, 1, 2, 2, 20, 22),
        (2024, 2, 3, 3, 35.25, 35.25),
    ],
    "backfill_archive_months": [
        (2023, 12, 1, 1, 10),
        (2024, 1, 1, 0, 10),
        (2024, 2, 3, 0, 35.25),
    ],
    "surrogate_key_remap": [
        ("date", "2024-01-05", 1, 1),
        ("date", "2024-01-31", 2, 2),
        ("date", "2024-02-01", 3, 3),
        ("date", "2024-02-07", None, 4),
        ("time", "00:05:00.000000", 1, 1),
        ("time", "10:00:00.000000", 2, 2),
        ("time", "10:10:00.000000", 3, 3),
        ("time", "10:20:00.000000", None, 4),
        ("time", "23:55:00.000000", 4, 5),
    ],
    "unmatched_zones": [("green", 77, 0, 1, 1, 10), ("green", None, 1, 0, 1, 10)],
    "out_of_month_trips": [
        ("green", "2024-01", 0, 2, datetime(2024, 1, 5, 10), datetime(2024, 1, 31, 10)),
        ("yellow", "2024-01", 0, 1, OVERNIGHT_TRIP["pickup"], OVERNIGHT_TRIP["pickup"]),
        ("yellow", "2024-01", None, 1, None, None),
        (
            "yellow",
            "2024-02",
            -1,
            1,
            OVERNIGHT_TRIP["pickup"],
            OVERNIGHT_TRIP["pickup"],
        ),
        ("yellow", "2024-02", 0, 3, datetime(2024, 2, 1, 10), datetime(2024, 2, 7, 10)),
    ],
    "total_amount_mismatch": [
        ("green", 1, "2024-01", 1, 0, 0, 0),
        ("yellow", 1, "2024-01", 1, 0, 0, 0),
        ("yellow", 1, "2024-02", 3, 1, 1, 3),
    ],
    "role_playing_dates": [
        (JANUARY_31, JANUARY_31, 2, 2, 0, 1, 10),
        (JANUARY_31, FEBRUARY_1, 2, 3, 1, 1, 10),
        (FEBRUARY_1, FEBRUARY_1, 3, 3, 0, 1, 16.25),
        (FEBRUARY_7, FEBRUARY_7, 4, 4, 0, 2, 19),
    ],
    "role_playing_times": [
        ("green", "Wed", "morning", "morning", 1, 600),
        ("yellow", "Thu", "morning", "morning", 1, 600),
        ("yellow", "Wed", "evening", "night", 1, 600),
        ("yellow", "Wed", "morning", "morning", 2, 900),
    ],
    "role_playing_locations": [
        ("green", "North", "North", 1, 1, 10, 1),
        ("yellow", "North", "North", 3, 5, 35.25, 1),
        ("yellow", None, "North", 1, 1, 10, 1),
    ],
    "trip_type_mix": [
        ("green", "2024-01", 2, "Dispatch", 1, 10),
        ("yellow", "2024-01", None, None, 1, 10),
        ("yellow", "2024-02", None, None, 3, 35.25),
    ],
    "revenue_rollup": [
        (0, None, None, None, None, 5, 55.25, 3),
        (1, "green", None, None, None, 1, 10, 1),
        (1, "yellow", None, None, None, 4, 45.25, 3),
        (2, "green", 2024, None, None, 1, 10, 1),
        (2, "yellow", 2024, None, None, 4, 45.25, 3),
        (3, "green", 2024, 1, None, 1, 10, 1),
        (3, "yellow", 2024, 1, None, 1, 10, 1),
        (3, "yellow", 2024, 2, None, 3, 35.25, 3),
        (4, "green", 2024, 1, "North", 1, 10, 1),
        (4, "yellow", 2024, 1, "North", 1, 10, 1),
        (4, "yellow", 2024, 2, "North", 2, 25.25, 2),
        (4, "yellow", 2024, 2, None, 1, 10, 1),
    ],
    "daily_revenue_trend": [
        ("green", JANUARY_31, 1, 10, 10, 10),
        ("yellow", JANUARY_31, 1, 10, 10, 10),
        ("yellow", FEBRUARY_1, 1, 16.25, 26.25, 16.25),
        ("yellow", FEBRUARY_7, 2, 19, 35.25, 35.25),
    ],
    "payment_tip_mix": [
        ("green", "2024-01", 1, "Credit", 1, 1, 0, 0, 0),
        ("yellow", "2024-01", 1, "Credit", 1, 1, 0, 0, 0),
        ("yellow", "2024-02", 1, "Credit", 2, 2 / 3, 1, 4.25, 0.25),
        ("yellow", "2024-02", 2, "Cash", 1, 1 / 3, 0, 0, 0),
    ],
    "zone_month_ranking": [
        ("green", "2024-01", "Harbour", 1, 1, 0, None),
        ("yellow", "2024-01", "Harbour", 1, 1, 0, None),
        ("yellow", "2024-02", "Harbour", 1, 2, 1, 1),
        ("yellow", "2024-02", "Pier", 2, 1, 0, None),
    ],
    "approx_heavy_routes": [
        ("green", 1, 2, 1, 1),
        ("yellow", 1, 2, 2, 4),
        ("yellow", 2, 2, 1, 4),
        ("yellow", 3, 2, 1, 4),
    ],
}


@pytest.fixture(scope="module")
def dozen(tmp_path_factory: pytest.TempPathFactory) -> str:
    late_duplicate = OVERNIGHT_TRIP | {"file_month": "2024-02"}
    corrected = [
        DISPATCHED_TRIP | {"total_amount": 12.0},
        UNKNOWN_ZONE_TRIP,
        UNKNOWN_ZONE_TRIP,
    ]
    payloads = [
        '{"VendorID": "1", "Airport_fee": 1}',
        '{"VendorID": null}',
        '{"VendorID": 1',
    ]
    return write_source(
        tmp_path_factory.mktemp("dozen"),
        yellow=[
            OVERNIGHT_TRIP,
            late_duplicate,
            TIPPED_TRIP,
            UNDERBILLED_TRIP,
            CASH_TRIP,
            NULL_PICKUP_TRIP,
        ],
        green=[UNKNOWN_ZONE_TRIP, DISPATCHED_TRIP],
        redeliveries=[
            trip(delivery_no=1),
            *(row | {"delivery_no": 2} for row in corrected),
        ],
        archive=[
            to_legacy_row(row, file_month="2023-12")
            for row in (trip("2023-12-24"), OVERNIGHT_TRIP)
        ],
        records=[(YELLOW_JUNE, payload) for payload in payloads],
        zones=ZONES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, dozen, name):
    assert collect_sorted(all_queries()[name](spark, dozen)) == EXPECTED[name]


def test_redelivery_diff_reports_correction_as_remove_and_add_and_ignores_duplicates(
    spark, dozen
):
    changes = all_queries()["redelivery_diff"](spark, dozen)
    assert collect_sorted(changes, "file_month", "change_type", "total_amount") == [
        ("2024-01", "added", 12),
        ("2024-01", "removed", 10),
    ]


def test_schema_drift_counts_value_types_in_well_formed_payloads(spark, dozen):
    drift = collect_sorted(all_queries()["schema_drift_report"](spark, dozen))
    assert len(drift) == 20 and [row for row in drift if row[2] != "missing"] == [
        (YELLOW_JUNE, "Airport_fee", "miscased", 1, 0, 0, 0),
        (YELLOW_JUNE, "VendorID", "declared", 0, 1, 1, 0),
    ]
