"""Edge-case source tables. All rows, including the malformed text, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tests.rows import to_legacy_row, payload, trip
from tripmart.sources.feeds import GREEN, YELLOW

AMOUNT_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)
CODE_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "payment_type",
    "trip_type",
)

ZONES = [
    (1, '"North"', '"Harbour"', '"Boro Zone"'),
    (2, '"North"', '""Harbour"', "Boro Zone"),
    (3, '"north"', '"harbour"', None),
    (4, '"South"', '"Harbour "', '""'),
    (5, None, None, '"Yellow Zone"'),
    (6, "", '""', '"""'),
    (7, '"South"', '"Old "Mill" Row"', '"Boro Zone"'),
    (8, '"Süd"', '"Île"', '"Boro Zone"'),
    (9, None, None, None),
    *(
        (zone_id, '"East"', f'"Pier {zone_id}"', '"Boro Zone"')
        for zone_id in range(10, 17)
    ),
    (-3, '"West"', '"Below Zero"', '"Boro Zone"'),
    (2**40, '"West"', '"Far Out"', '"Boro Zone"'),
    (99, '"West"', '"Never Visited"', '"Boro Zone"'),
]

ZONE_LINES = [
    "1,Header,That,Parses",
    '1,"North","Harbour","Boro Zone"',
    '2,"North","First Name","Boro Zone"',
    '2,"North","Second Name",',
    '2,"North","Refused, For Its Comma","Boro Zone"',
    '003,"north","harbour",',
    '4,"",""""," Boro "',
    "9,,,",
    '77,"West","Found At Last",',
    '50,"Süd","Neu","ÅÅÅÅÅÅÅÅÅÅÅÅÅ"',
    '51,"Fourteen chars","Too Long","Boro Zone"',
    f"52,B,{'z' * 50},S",
    f"53,B,{'z' * 51},S",
    "999999999999999999,B,Widest Id,S",
    "1000000000000000000,B,Nineteen Digits,S",
    '"LocationID","Borough","Zone","service_zone"',
    *(f"{bad_id},B,Z,S" for bad_id in ("", " 5", "5 ", "-5", "5.0", "٥", "5\n")),
    "5,three,fields",
    "",
    None,
]

TIMESTAMP_TEXTS = [
    "2023-12-01T08:00:00",
    "2023-12-01 08:00:00.5",
    "2023-12-01 08:00:00.123456",
    "2023-12-01 08:00:00.1234567",
    "2023-12-01 08:00:00.",
    "2023-03-12 02:30:00",
    "2023-02-30 08:00:00",
    "2023-12-01 24:00:00",
    "2023-12-01 08:00:60",
    "2023-12-01 8:00:00",
    "2023-12-01",
    " 2023-12-01 08:00:00",
    "2023-12-01 08:00:00\n",
    "2023-12-01 08:00:00Z",
    "1701417600000000",
    "0",
    "9" * 17,
    "9" * 18,
    "-5",
    "",
    None,
]
FLAG_TEXTS = [
    "Y",
    "y",
    "YeS",
    "t",
    "TRUE",
    "on",
    "1",
    "No",
    "F",
    "oFF",
    "0",
    " Y",
    "yeſ",
    "",
    None,
]

# Raw JSON literals, exactly as they appear in a payload.
JSON_VALUES = [
    *(
        "1",
        "0",
        "1.5",
        "2.5",
        "-0.5",
        "0.49",
        "1e2",
        "2147483647.4",
        "2147483648",
        "1e30",
    ),
    *(
        '"12.5"',
        '"012"',
        '" 1"',
        '"+1"',
        '"1."',
        '"NaN"',
        '""',
        '"yes"',
        '"2024-06-01T10:00:00"',
    ),
    *("1717236000000000", "1.0", "true", "false", "null", "[1]", '{"a": 1}'),
]
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"VendorID": 1}]',
        "<html>Busy</html>",
    ),
    *('{"VendorID": 1', '{"VendorID": 1} x', '{"VendorID": 1}{}', '{"VendorID": 1}, 2'),
    *('{"VendorID": 1}]', "{'VendorID': 1}", '{"VendorID": 1,}', '{"VendorID": 01}'),
]


def edge_case_tables() -> dict[str, list]:
    """Return the edge-case tables as keyword arguments for `write_source`."""
    green = _random_trips(seed=1) + _edge_case_trips()
    yellow = _random_trips(seed=2) + _edge_case_trips()
    yellow += [trip("2024-06-01 00:00:00", vendorid=None), trip("2019-01-31 23:59:59")]
    return {
        "yellow": yellow,
        "green": green,
        "redeliveries": _redeliveries(green),
        "archive": _archive(),
        "records": _edge_case_records(),
        "zones": ZONES,
        "zone_lines": ZONE_LINES,
    }


def _random_trips(seed: int) -> list[dict]:
    """Generate trips with low-cardinality times and amounts so that ties are common."""
    rng = random.Random(seed)
    zone_ids = [1, 1, 1, 2, 2, 3, 4, 5, *range(1, 17)]
    days = [datetime(2024, 1, 1) + timedelta(days=day) for day in range(0, 121, 4)]
    return [
        trip(
            str(rng.choice(days) + timedelta(minutes=30 * rng.randrange(48))),
            seconds=rng.choice([300, 600, 1800, 3600, 7200]),
            pulocationid=rng.choice(zone_ids),
            dolocationid=rng.choice(zone_ids),
            trip_distance=rng.choice([0.5, 2.0, 7.25]),
            fare_amount=rng.choice([5.0, 8.5, 30.0]),
            tip_amount=rng.choice([0.0, 2.0]),
            vendorid=rng.choice([1, 2]),
            payment_type=rng.choice([1, 2, 4]),
            ratecodeid=rng.choice([1, 1, 5]),
            trip_type=rng.choice([1, 1, 2, None]),
        )
        for _ in range(300)
    ]


def _edge_case_trips() -> list[dict]:
    late_trip = trip("2024-01-31 23:50:00")
    early_trip = trip("2024-03-05 12:00:00")
    refunded_trip = trip("2024-02-02 09:00:00")
    return [
        *(
            trip("2023-05-05 05:05:05", file_month="2024-01", **{column: value})
            for column in AMOUNT_COLUMNS
            for value in (None, -1.0, -0.0, 0.0, math.nan)
        ),
        *(
            trip(**{column: value})
            for column in CODE_COLUMNS
            for value in (None, -1, 0, 6, 2**31 - 1)
        ),
        *(
            trip(**{column: zone_id})
            for column in ("pulocationid", "dolocationid")
            for zone_id in (None, 77)
        ),
        *(
            trip(pulocationid=a, dolocationid=b)
            for a, b in ((77, 77), (77, 78), (None, None))
        ),
        *(trip(store_and_fwd_flag=flag) for flag in FLAG_TEXTS),
        *(trip(seconds=seconds) for seconds in (-60, 0, 0.5, 3 * 86_400)),
        *(trip(pickup=None, file_month=month) for month in ("2024-01", "2024-04")),
        *(
            late_trip | {"file_month": month}
            for month in ("2024-01", "2024-02", "2024-02", "2024-04")
        ),
        *(
            early_trip | {"file_month": month}
            for month in ("2024-01", "2024-03", "2024-04")
        ),
        trip(dropoff=None),
        trip(pulocationid=-3, dolocationid=2**40),
        trip("2024-01-09 00:00:01", pulocationid=77, payment_type=3, trip_type=-7),
        trip("2024-01-10 10:00:00.900000", seconds=0.2),
        trip("2024-01-10 05:59:59.999999"),
        trip("2024-03-10 02:30:00.250000"),
        trip("2024-03-10 01:30:00.900000", seconds=7200.2),
        trip("2024-11-03 01:30:00", seconds=3600, file_month="2024-02"),
        trip("2024-12-30 23:55:00", file_month="2024-03"),
        trip("2023-12-31 23:55:00", file_month="2024-01"),
        trip("1969-12-31 23:59:59.500000", seconds=0.75, file_month="2024-04"),
        trip("2098-07-01 12:00:00", file_month="2024-01"),
        refunded_trip,
        refunded_trip | {"tip_amount": 1.0},
        refunded_trip | {"total_amount": -10.0, "fare_amount": -8.5},
        refunded_trip | {"total_amount": -10.0, "file_month": "2024-04"},
        refunded_trip | {"total_amount": 11.0},
    ]


def _redeliveries(green: list[dict]) -> list[dict]:
    def make_redelivery(month: str, delivery_no: int, step: int) -> list[dict]:
        rows = [row for row in green if row["file_month"] == month]
        return [row | {"delivery_no": delivery_no} for row in rows[::step]]

    return [
        *make_redelivery("2024-01", 2, step=3),
        *make_redelivery("2024-01", 10, step=2),
        *make_redelivery("2024-03", 1, step=1),
        trip("2024-01-20 20:20:20", delivery_no=2),
        trip("2024-01-21 21:21:21", delivery_no=10),
        trip("2024-03-03 03:03:03", delivery_no=4, vendorid=None),
        trip("2024-05-01 00:00:00", delivery_no=1),
        trip("2024-03-05 12:00:00", delivery_no=1, file_month="2024-05"),
    ]


def _archive() -> list[dict]:
    base_trip = trip("2023-12-01 08:00:00")
    numbers = (
        0.49,
        0.5,
        1.5,
        2.5,
        6.49,
        6.5,
        -0.5,
        2**31 - 0.6,
        2.0**31,
        1e300,
        math.nan,
        None,
    )
    return [
        to_legacy_row(trip("2023-12-31 23:55:00")),
        to_legacy_row(trip()),
        to_legacy_row(trip("2024-01-11 11:11:11")),
        *(to_legacy_row(base_trip, pickup=text) for text in TIMESTAMP_TEXTS),
        *(to_legacy_row(base_trip, store_and_fwd_flag=text) for text in FLAG_TEXTS),
        *(
            to_legacy_row(base_trip, **{column: number})
            for column in CODE_COLUMNS[1:4]
            for number in numbers
        ),
    ]


def _edge_case_records() -> list[tuple[str, str | None]]:
    yellow_key = "raw/yellow_tripdata/2024/06"
    green_key = "raw/green_tripdata/2024/06"
    june_trip = trip("2024-06-15 15:00:00")
    field_names = [
        "VendorID",
        "PULocationID",
        "extra",
        "store_and_fwd_flag",
        "trip_type",
        "airport_fee",
    ]
    field_names += ["tpep_pickup_datetime", "lpep_dropoff_datetime"]
    same_value_payloads = [
        "{" + ", ".join(f'"{name}": {text}' for name in field_names) + "}"
        for text in JSON_VALUES
    ]
    return [
        *(
            (key, text)
            for key in (yellow_key, green_key)
            for text in same_value_payloads
        ),
        *(
            (yellow_key, payload(YELLOW, row))
            for row in (june_trip, june_trip, trip(), trip(pulocationid=77))
        ),
        (
            yellow_key,
            payload(YELLOW, june_trip, Airport_fee=1.75, VENDORID=2, note="x" * 40_000),
        ),
        (
            green_key,
            payload(
                GREEN,
                june_trip,
                congestion_surcharge="junk",
                **{"a.b": 1, "": 2, "ǅ": 3},
            ),
        ),
        (green_key, ' \n{"Vendor\\u0049D": 2}\n'),
        (green_key, "{}"),
        *(("raw/green_tripdata/2024/07", text) for text in MALFORMED_PAYLOADS),
    ]
