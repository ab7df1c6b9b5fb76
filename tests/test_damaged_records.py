"""Check that type casting of randomly corrupted payloads matches a strict pure-Python parser.

All payloads and their corruption are synthetic.
"""

from __future__ import annotations

import json
import math
import random
import re
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.compare import collect_sorted
from tests.odd_rows import FLAG_TEXTS, JSON_VALUES, TIMESTAMP_TEXTS
from tests.rows import write_source
from tripmart.sources.queries import (
    cast_failures,
    schema_drift_report,
    typed_projection,
)

NUMBER_PATTERN = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", re.ASCII
)
FLAGS = dict.fromkeys(["y", "yes", "t", "true", "on", "1"], True)
FLAGS |= dict.fromkeys(["n", "no", "f", "false", "off", "0"], False)


def as_double(text: str) -> float | None:
    return (
        float(text)
        if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def parse_integer(text: str, bits: int) -> int | None:
    if as_double(text) is None:
        return None
    rounded = int(Decimal(text).to_integral_value(ROUND_HALF_UP)) if float(text) else 0
    return rounded if -(2 ** (bits - 1)) <= rounded < 2 ** (bits - 1) else None


def as_timestamp(text: str) -> datetime | None:
    if re.fullmatch(r"[0-9]{1,17}", text):
        return datetime(1970, 1, 1) + timedelta(microseconds=int(text))
    with suppress(ValueError):
        return (
            datetime.fromisoformat(text) if TIMESTAMP_PATTERN.fullmatch(text) else None
        )
    return None


# Declared source field name -> (typed column name, parser).
FIELD_PARSERS = {
    "VendorID": ("vendorid", lambda text: parse_integer(text, 32)),
    "PULocationID": ("pulocationid", lambda text: parse_integer(text, 64)),
    "extra": ("extra", as_double),
    "lpep_pickup_datetime": ("pickup_datetime", as_timestamp),
    "store_and_fwd_flag": ("store_and_fwd_flag", lambda text: FLAGS.get(text.lower())),
}


def parse_expected_values(payload: str) -> tuple:
    try:
        fields = json.loads(payload, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        fields = {}
    values = [
        fields.get(name) if isinstance(fields, dict) else None for name in FIELD_PARSERS
    ]
    return tuple(
        parser(str(value)) if isinstance(value, (str, bool)) else None
        for value, (_, parser) in zip(values, FIELD_PARSERS.values())
    )


def make_corrupt_payload(rng: random.Random) -> str:
    json_strings = [json.dumps(text) for text in TIMESTAMP_TEXTS + FLAG_TEXTS]
    numbers = [
        "-0",
        "12.50",
        "1E-7",
        "0.49999999999999999999",
        str(2**63 - 1),
        f"{2**53}.5",
    ]
    value = rng.choice(
        [*JSON_VALUES, *json_strings, *numbers, *map(json.dumps, numbers)]
    )
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(value) + 1)
        suffix = value[position + rng.randrange(2) :]
        value = value[:position] + rng.choice('00159.-+eE T:"\\,]}\t') + suffix
    return "{" + ", ".join(f'"{name}": {value}' for name in FIELD_PARSERS) + "}"


def test_typed_projection_matches_strict_parser(spark, tmp_path):
    rng = random.Random(8)
    payloads = [make_corrupt_payload(rng) for _ in range(20_000)]
    source = write_source(
        tmp_path, records=[("raw/green_tripdata/2024/06", p) for p in payloads]
    )
    columns = [column for column, _ in FIELD_PARSERS.values()]
    rows = collect_sorted(typed_projection(spark, source), "record_id", *columns)
    mismatches = {
        p: (row[1:], parse_expected_values(p))
        for p, row in zip(payloads, rows)
        if row[1:] != parse_expected_values(p)
    }
    assert len(rows) == len(payloads) and not mismatches


def test_nested_corruption_yields_null_only_for_invalid_json(spark, tmp_path):
    rng, payloads = random.Random(9), []
    for _ in range(5000):
        tokens = '[ 1 , { "a" : [ ] , "]" : { } } , null , [ -2.5e3 , "\\"" ] ]'.split()
        for _ in range(rng.randrange(3)):
            tokens[rng.randrange(len(tokens))] = rng.choice(["", "01", "tru", *tokens])
        payloads.append(
            f'{{"other": {"".join(tokens)}, "Vendor\\u0049D": 2}}{rng.choice("  }")}'
        )
    source = write_source(
        tmp_path, records=[("raw/green_tripdata/2024/06", p) for p in payloads]
    )
    rows = collect_sorted(typed_projection(spark, source), "record_id", "vendorid")
    assert [vendor_id for _, vendor_id in rows] == [
        parse_expected_values(payload)[0] for payload in payloads
    ]


def test_oversized_or_deeply_nested_values_do_not_affect_other_fields(spark, tmp_path):
    edge_case_fields = [
        '"passenger_count":' + "7" * 1001,
        '"deep":' + "[" * 5000 + "]" * 5000,
        '"twice":{"a":1,"a":2}',
        '"PULocationID":9007199254740993e0',
    ]
    payloads = [
        '{"VendorID":1,"fare_amount":9.5,' + field + "}" for field in edge_case_fields
    ]
    source = write_source(
        tmp_path, records=[("raw/green_tripdata/2024/06", p) for p in payloads]
    )
    columns = ("vendorid", "fare_amount", "passenger_count", "pulocationid")
    assert collect_sorted(typed_projection(spark, source), *columns) == [
        (1, 9.5, None, 9007199254740993),
        *[(1, 9.5, None, None)] * 3,
    ]
    failures = collect_sorted(
        cast_failures(spark, source), "record_id", "field_name", "target"
    )
    assert failures == [(0, "passenger_count", "int")]
    drift_df = schema_drift_report(spark, source).drop("object_key")
    assert collect_sorted(
        drift_df.filter("status != 'missing' OR field_name = 'extra'")
    ) == [
        ("PULocationID", "declared", 1, 0, 0, 0),
        ("VendorID", "declared", 4, 0, 0, 0),
        ("deep", "undeclared", 0, 0, 0, 1),
        ("extra", "missing", 0, 0, 0, 0),
        ("fare_amount", "declared", 4, 0, 0, 0),
        ("passenger_count", "declared", 1, 0, 0, 0),
        ("twice", "undeclared", 0, 0, 0, 1),
    ]
