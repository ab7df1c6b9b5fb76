"""Unit tests for wall-clock arithmetic and value parsing expressions."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampType

from tripmart.functions import clock, reading


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `cases` to its value."""

    def assert_cases(expression: Callable[[Column], Column], cases: dict) -> None:
        input_df = spark.createDataFrame(pa.table({"value": list(cases)}))
        results = (
            input_df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def to_ntz(text: Column) -> Column:
    return text.cast("timestamp_ntz")


def test_seconds_between_counts_wall_clock_second_boundaries(check):
    cases = {
        ("2024-01-10 10:00:00.9", "2024-01-10 10:00:01.1"): 1,
        ("2024-01-10 10:00:00.1", "2024-01-10 10:00:00.9"): 0,
        ("2024-01-10 10:00:01.1", "2024-01-10 10:00:00.9"): -1,
        ("2024-03-10 01:30:00.9", "2024-03-10 03:30:01.1"): 7201,
        ("2024-11-03 00:30:00", "2024-11-03 02:30:00"): 7200,
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.25"): 1,
        ("2024-01-10 10:00:00", None): None,
    }
    check(
        lambda bounds: clock.seconds_between(to_ntz(bounds[0]), to_ntz(bounds[1])),
        cases,
    )


def test_time_of_day_preserves_fractional_seconds_and_ignores_dst_gap(check):
    cases = {
        "2024-03-10 02:30:00.25": "02:30:00.250000",
        "1969-12-31 23:59:59.999999": "23:59:59.999999",
        "2024-01-01 00:00:00.000001": "00:00:00.000001",
    }
    check(lambda text: clock.format_time(clock.micros_of_day(to_ntz(text))), cases)
    check(
        lambda text: clock.format_time(clock.parse_time(text)),
        {t: t for t in cases.values()},
    )


def test_hour_start_ignores_dst_gap(check):
    cases = {"2024-03-10 02:59:59.9": datetime(2024, 3, 10, 2), None: None}
    check(lambda text: clock.hour_start(to_ntz(text)), cases)


def test_day_period_changes_every_six_hours(check):
    periods = {
        0: "night",
        5: "night",
        6: "morning",
        12: "afternoon",
        18: "evening",
        23: "evening",
    }
    check(clock.day_period, periods)


def test_calendar_months_between_ignores_day_of_month(check):
    cases = {date(2024, 1, 31): 0, date(2023, 12, 31): -1, date(2025, 2, 1): 13}
    check(
        lambda day: clock.calendar_months_between(
            clock.month_start(F.lit("2024-01")), day
        ),
        cases,
    )


def test_read_double_accepts_only_finite_json_numbers(check):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "+1", "01", "1.", ".5", "1d", "NaN", "1e999", "١"]
    )
    check(
        reading.read_double,
        {"12.5": 12.5, "-0.5": -0.5, "1E+2": 100.0, **invalid_cases},
    )


def test_parse_integer_rounds_half_away_from_zero_and_returns_null_on_overflow(check):
    rounding_cases = {
        "0.5": 1,
        "-0.5": -1,
        "2.5": 3,
        "0.49": 0,
        "25e-1": 3,
        "1e-999999999": 0,
    }
    boundary_cases = {
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
        "1e999999999": None,
    }
    check(
        lambda text: reading.parse_integer(text, "int"), rounding_cases | boundary_cases
    )
    bigint_cases = {
        "9007199254740993": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    check(lambda text: reading.parse_integer(text, "bigint"), bigint_cases)


def test_double_to_int_cast_follows_string_parsing_rules(check):
    cases = {
        0.5: 1,
        1.49: 1,
        2.5: 3,
        -2.5: -3,
        2.0**31: None,
        math.inf: None,
        math.nan: None,
    }
    check(
        lambda value: reading.cast_to_declared_type(value, DoubleType(), "int"), cases
    )


def test_utc_to_ntz_cast_preserves_wall_clock_time(check):
    cases = {
        datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc): datetime(2024, 3, 10, 2, 30)
    }
    check(
        lambda value: reading.cast_to_declared_type(
            value, TimestampType(), "timestamp_ntz"
        ),
        cases,
    )


def test_read_timestamp_accepts_only_valid_naive_datetimes_or_epoch_microseconds(check):
    cases = {
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "1710037800000001": datetime(2024, 3, 10, 2, 30, 0, 1),
        "0": datetime(1970, 1, 1),
        **dict.fromkeys(
            ["2024-02-30 00:00:00", "2024-03-10", "2024-03-10 02:30:00Z", "1" * 18]
        ),
    }
    check(reading.read_timestamp, cases)


def test_read_flag_is_case_insensitive_for_ascii_only(check):
    check(
        reading.read_flag,
        {"YeS": True, "1": True, "Off": False, "y ": None, "yeſ": None},
    )


def test_only_outer_quotes_are_stripped(check):
    check(
        reading.strip_quotes,
        {'""A"': "A", '"A "B" C"': 'A "B" C', '"""': "", ' "A" ': ' "A" '},
    )
