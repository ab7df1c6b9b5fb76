"""Parsing and casting rules that convert loosely typed values to their declared types.

Spark's casts are too lenient for ingestion (they trim whitespace and accept 'NaN', date-only
strings and time zone suffixes), and they truncate where we round. Strings must therefore fully
match the expected format first. Unparseable values become null and never fail a job.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

from tripmart.functions.clock import from_epoch_micros

INTEGER_TYPES = ("int", "bigint")

JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
EPOCH_MICROS_PATTERN = r"\A\d{1,17}\z"

# Accepted boolean literals (ASCII case-insensitive).
TRUE_PATTERN = r"(?i)\A(?:y|yes|t|true|on|1)\z"
FALSE_PATTERN = r"(?i)\A(?:n|no|f|false|off|0)\z"


def read_double(text: Column) -> Column:
    """Parse a JSON-format number as a double, returning null on overflow."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(JSON_NUMBER_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse a JSON-format number as `integer_type`, rounding half away from zero, if it fits."""
    # Round via decimal, since a double loses precision beyond 2^53. Check the magnitude first,
    # because an extreme exponent would create a huge decimal.
    magnitude = F.abs(text.try_cast("double"))
    rounded = F.when(magnitude < 0.25, 0).when(
        magnitude < 1e19, text.try_cast("decimal(20, 0)")
    )
    return F.when(text.rlike(JSON_NUMBER_PATTERN), rounded.try_cast(integer_type))


def read_timestamp(text: Column) -> Column:
    """Parse a valid 'YYYY-MM-DD HH:MM:SS[.ffffff]' (space or T separator) or epoch microseconds."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")).when(
        text.rlike(EPOCH_MICROS_PATTERN), from_epoch_micros(text.try_cast("bigint"))
    )


def read_flag(text: Column) -> Column:
    """Parse an accepted boolean literal, returning null for anything else."""
    return F.when(text.rlike(FALSE_PATTERN), False).when(text.rlike(TRUE_PATTERN), True)


def read_text(text: Column, declared_type: str) -> Column:
    """Parse a string column as `declared_type`."""
    if declared_type in INTEGER_TYPES:
        return parse_integer(text, declared_type)
    parsers = {
        "double": read_double,
        "timestamp_ntz": read_timestamp,
        "boolean": read_flag,
    }
    return parsers[declared_type](text)


def cast_to_declared_type(
    value: Column, source_type: DataType, declared_type: str
) -> Column:
    """Convert a column from the file's `source_type` to `declared_type`."""
    if source_type.simpleString() == declared_type:
        return value
    if isinstance(source_type, NumericType) and declared_type in INTEGER_TYPES:
        return F.round(value).try_cast(declared_type)
    if isinstance(source_type, NumericType) and declared_type == "double":
        return value.cast(declared_type)
    if isinstance(source_type, TimestampType) and declared_type == "timestamp_ntz":
        # Some writers label wall-clock times as UTC; keep the value without time zone conversion.
        return from_epoch_micros(F.unix_micros(value))
    return read_text(value.cast("string"), declared_type)


def strip_quotes(text: Column | str) -> Column:
    """Remove all leading and trailing double quotes, even if they are unbalanced."""
    return F.btrim(text, F.lit('"'))
