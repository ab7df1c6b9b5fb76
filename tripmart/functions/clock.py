"""Wall-clock arithmetic on `timestamp_ntz` columns.

Meters record local time without a time zone. `date_trunc`, `date_format`, `timestampdiff` and
`unix_seconds` would convert those values through the session time zone and shift any that fall in
a DST gap, so this module uses only timezone-independent dates and intervals.

Spark has no usable time-of-day type, so a time of day is stored as microseconds since midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The four six-hour periods of a day, starting at midnight.
DAY_PERIODS = ("night", "morning", "afternoon", "evening")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_whole_seconds(timestamp: Column) -> Column:
    """Return the seconds since 0001-01-01 00:00:00, truncating any fraction."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed from `start` to `end`: 10:00:00.9 to 10:00:01.1 is 1."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00:00 to a `timestamp_ntz`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def day_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its day."""
    return F.to_date(timestamp).cast("timestamp_ntz")


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add whole wall-clock hours to a timestamp."""
    return timestamp + F.expr("INTERVAL '1' HOUR") * hours


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return add_hours(day_start(timestamp), F.hour(timestamp))


def month_start(value: Column | str) -> Column:
    """Return the first day of the month for a timestamp, date or 'YYYY-MM' string.

    Months are grouped and compared as dates: they are smaller than strings, and `min` and `max`
    over them use hash aggregation, whereas strings would force a sort-based aggregation.
    """
    return F.trunc(F.to_date(value), "month")


def format_month(value: Column | str) -> Column:
    """Format a date or timestamp as 'YYYY-MM'."""
    return F.substring_index(F.to_date(value).cast("string"), "-", 2)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def micros_of_day(timestamp: Column) -> Column:
    """Return the time of day in microseconds since midnight."""
    epoch_micros = F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )
    return F.pmod(epoch_micros, F.lit(MICROS_PER_DAY))


def time_parts(micros: Column) -> tuple[Column, Column, Column]:
    """Split a time of day into hour, minute and whole second."""
    return (
        F.floor(micros / MICROS_PER_HOUR).cast("int"),
        F.floor(micros % MICROS_PER_HOUR / MICROS_PER_MINUTE).cast("int"),
        F.floor(micros % MICROS_PER_MINUTE / MICROS_PER_SECOND).cast("int"),
    )


def format_time(micros: Column) -> Column:
    """Format a time of day as 'HH:MM:SS.ffffff'."""
    hms = F.concat_ws(
        ":", *(F.lpad(part.cast("string"), 2, "0") for part in time_parts(micros))
    )
    return F.concat_ws(
        ".", hms, F.lpad((micros % MICROS_PER_SECOND).cast("string"), 6, "0")
    )


def parse_time(text: Column) -> Column:
    """Parse a time string into microseconds since midnight; the inverse of `format_time`."""
    return micros_of_day(F.concat(F.lit("1970-01-01 "), text).cast("timestamp_ntz"))


def day_period(hour: Column) -> Column:
    """Map an hour of the day to the name of its six-hour period."""
    return F.get(F.lit(list(DAY_PERIODS)), F.floor(hour / 6).cast("int"))
