"""Parsing, validation and schema drift detection for trips landed as JSON strings.

A record has a `record_id`, an `object_key` identifying its feed and month, and a `payload`. Field
names are case-sensitive. Each job tokenizes a payload once, in the JVM, and parses values from
their raw text.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.json_text import (
    json_type_of,
    scalar_text,
    extract_top_level_tokens,
)
from tripmart.functions.reading import read_text
from tripmart.sources.feeds import FEEDS, Feed, FeedRows, Field

VALUE_KINDS = ("number", "string", "null", "other")

# Typed records keep the feeds' column names, except that timestamps get a common name.
_COMMON_COLUMN_NAMES = {
    "pu_timestamp": "pickup_datetime",
    "do_timestamp": "dropoff_datetime",
}

# The source field of a typed column, keyed by the taxi type of each feed that declares it.
FieldsByFeed = Mapping[str, Field]


def type_records(records: DataFrame, *keep: Column | str) -> DataFrame:
    """Parse each record into a row with both feeds' declared fields, cast to their declared types.

    A field that is missing, unparseable or not declared by the record's feed becomes null without
    affecting the rest of the row. A malformed payload yields null for every field.
    """

    # Parse all fields of the same type as one array. Twenty separate casts would make the
    # generated method too large for the JVM to compile.
    def parse_values(dtype: str, columns: Mapping[str, FieldsByFeed]) -> Column:
        return F.transform(
            _extract_raw_values(columns), lambda text: read_text(text, dtype)
        )

    by_type = _group_columns_by_type()
    arrays = {
        f"{dtype}_values": parse_values(dtype, columns)
        for dtype, columns in by_type.items()
    }
    typed_cols = {
        name: F.expr(f"{dtype}_values[{position}] AS {name}")
        for dtype, columns in by_type.items()
        for position, name in enumerate(columns)
    }
    col_order = dict.fromkeys(
        _get_typed_column_name(field) for feed in FEEDS for field in feed.fields
    )
    df = _parse_records(records).withColumns(arrays)
    return df.select(
        "record_id", "taxi_type", *(typed_cols[name] for name in col_order), *keep
    )


def to_feed_rows(records: DataFrame) -> list[FeedRows]:
    """Convert records to each feed's Parquet file schema, ready to be landed."""

    def to_file_column(field: Field) -> Column:
        value = F.col(_get_typed_column_name(field))
        return (
            F.when(value, "Y").when(~value, "N") if field.type == "boolean" else value
        )

    def build_feed_df(feed: Feed) -> DataFrame:
        df = type_records(
            records.filter(_extract_taxi_type() == feed.taxi_type), "object_key"
        )
        file_month = F.translate(F.substring("object_key", -7, 7), "/", "-").alias(
            "file_month"
        )
        return df.select(
            *(to_file_column(f).alias(f.column) for f in feed.fields), file_month
        )

    return [(feed, build_feed_df(feed)) for feed in FEEDS]


def failing_records(records: DataFrame) -> DataFrame:
    """Return the records that fail to parse, with their original payload and a `failures` array.

    A failure is a declared field with a non-null value that cannot be cast, or the payload
    itself if it isn't a single complete JSON object. No shuffle is required.
    """

    def find_cast_failures(dtype: str, columns: Mapping[str, FieldsByFeed]) -> Column:
        names = F.array(
            *(
                _case_by_taxi_type(fields, _field_name_sql)
                for fields in columns.values()
            )
        )
        target_type = dtype.removesuffix("_ntz")
        raw_values = _extract_raw_values(columns)
        entries = F.zip_with(
            names,
            raw_values,
            lambda name, text: _build_cast_failure_struct(name, target_type, text),
        )
        non_null = F.filter(entries, lambda entry: entry["raw_value"].isNotNull())
        return F.filter(
            non_null, lambda entry: read_text(entry["raw_value"], dtype).isNull()
        )

    field_failures = F.concat(
        *(find_cast_failures(*group) for group in _group_columns_by_type().items())
    )
    payload_failure = F.array(
        _build_cast_failure_struct(F.lit("payload"), "object", F.col("payload"))
    )
    failures = F.when(F.isnull("members"), payload_failure).otherwise(field_failures)
    # A `where` would be pushed down below the parse and re-parse the payload for every field.
    non_empty_failures = F.explode(
        F.filter(F.array(failures), lambda arr: F.size(arr) > 0)
    )
    return _parse_records(records).select(
        *records.columns, non_empty_failures.alias("failures")
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Return the drift status and value counts by JSON type for each object and field name.

    The status is 'declared', 'missing' (declared but never present), 'miscased' (differs from a
    declared name only in ASCII case) or 'undeclared'. Malformed payloads are ignored.
    """
    keys = ("object_key", "taxi_type")
    declared = _case_by_taxi_type(
        {feed.taxi_type: feed for feed in FEEDS}, _field_names_array_sql
    )
    observed_df = _parse_records(records).select(
        *keys, F.inline_outer(F.transform("names", _build_field_kind_struct))
    )
    objects_df = (
        records.select("object_key")
        .distinct()
        .withColumn("taxi_type", _extract_taxi_type())
    )
    expected_df = objects_df.select(*keys, F.explode(declared).alias("field_name"))
    counts = {
        f"{kind}_values": F.count_if(F.col("kind") == kind) for kind in VALUE_KINDS
    }
    field_stats_df = (
        observed_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy(*keys, "field_name")
        .agg(
            F.count("kind").alias("occurrences"),
            *(n.alias(name) for name, n in counts.items()),
        )
        .filter(F.col("field_name").isNotNull())
    )
    name = F.col("field_name")
    status = (
        F.when(F.col("occurrences") == 0, "missing")
        .when(F.array_contains(declared, name), "declared")
        .when(
            F.array_contains(F.transform(declared, _ascii_lower), _ascii_lower(name)),
            "miscased",
        )
        .otherwise("undeclared")
    )
    return field_stats_df.select(
        "object_key", "field_name", status.alias("status"), *counts
    )


def _get_typed_column_name(field: Field) -> str:
    return _COMMON_COLUMN_NAMES.get(field.staged_name, field.column)


def _parse_records(records: DataFrame) -> DataFrame:
    """Add `taxi_type`, `members` (from `extract_top_level_tokens`) and the field `names`."""
    names = F.transform(
        F.filter("members", lambda _, place: place % 2 == 0), scalar_text
    )
    tokenized_df = records.withColumns(
        {
            "taxi_type": _extract_taxi_type(),
            "members": extract_top_level_tokens(F.col("payload")),
        }
    )
    return tokenized_df.withColumn("names", names)


def _group_columns_by_type() -> dict[str, dict[str, FieldsByFeed]]:
    columns = defaultdict(lambda: defaultdict(dict))
    for feed in FEEDS:
        for field in feed.fields:
            columns[field.type][_get_typed_column_name(field)][feed.taxi_type] = field
    return columns


def _extract_raw_values(columns: Mapping[str, FieldsByFeed]) -> Column:
    """Extract each column's raw text from a parsed record; null if missing or a JSON null."""

    def build_token_sql(field: Field) -> str:
        return f"get(members, int(2 * array_position(names, {_field_name_sql(field)}) - 1))"

    tokens = F.array(
        *(_case_by_taxi_type(fields, build_token_sql) for fields in columns.values())
    )
    return F.transform(tokens, scalar_text)


def _build_field_kind_struct(name: Column, place: Column) -> Column:
    value = F.get("members", 2 * place + 1)
    return F.struct(name.alias("field_name"), json_type_of(value).alias("kind"))


def _build_cast_failure_struct(
    field_name: Column, target_type: str, value: Column
) -> Column:
    return F.struct(
        field_name.alias("field_name"),
        F.lit(target_type).alias("target"),
        value.alias("raw_value"),
    )


def _field_name_sql(field: Field) -> str:
    return repr(field.spelling)


def _field_names_array_sql(feed: Feed) -> str:
    return f"array{tuple(field.spelling for field in feed.fields)}"


def _case_by_taxi_type(
    choices: Mapping[str, Feed | Field], to_sql: Callable[..., str]
) -> Column:
    """Build a CASE expression on `taxi_type` with one branch per choice; null if none matches."""
    cases = (
        f"WHEN '{taxi_type}' THEN {to_sql(choice)}"
        for taxi_type, choice in choices.items()
    )
    return F.expr(f"CASE taxi_type {' '.join(cases)} END")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_taxi_type() -> Column:
    return F.regexp_extract("object_key", r"\Araw/(\w+)_tripdata/", 1)
