"""Parsing and loading of the zone lookup, which is published as a CSV file with a header."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.reading import strip_quotes
from tripmart.storage.warehouse import Warehouse

# The string fields that follow the id, and their maximum lengths in characters.
ZONE_TEXT_LENGTHS = {"borough": 15, "zone": 50, "service_zone": 15}

LOADED = "loaded"

_LOCATION_ID_PATTERN = r"\A\d{1,18}\z"


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one zone CSV file, plain or compressed, as `line_no` and `line_text`."""
    text = F.regexp_replace("value", r"\r?\n\z", "")
    lines = F.posexplode(F.split(text, r"\r?\n")).alias("position", "line_text")
    lines_df = spark.read.text(path, wholetext=True).select(lines)
    return lines_df.select(
        (F.col("position") + 1).cast("bigint").alias("line_no"), "line_text"
    )


def validate_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Return a `status` for each line after the header, with typed fields for valid lines.

    The publisher quotes strings but never escapes them, so lines are split on every comma and
    quotes are treated as ordinary characters until stripped. Empty fields become null.
    """
    fields = F.split("line_text", ",")
    location_id = F.get(fields, 0)
    text_cols = {
        name: F.get(fields, i) for i, name in enumerate(ZONE_TEXT_LENGTHS, start=1)
    }
    too_long = [
        F.length(text_cols[name]) > max_len
        for name, max_len in ZONE_TEXT_LENGTHS.items()
    ]
    status = (
        F.when(~F.array_size(fields).eqNullSafe(1 + len(text_cols)), "bad_field_count")
        .when(~location_id.rlike(_LOCATION_ID_PATTERN), "bad_id")
        .when(reduce(operator.or_, too_long), "too_long")
        .otherwise(LOADED)
    )
    header_line_no = lines_df.select(F.min("line_no")).scalar()
    is_valid = F.col("status") == LOADED
    validated_df = lines_df.filter(F.col("line_no") > header_line_no).withColumn(
        "status", status
    )
    return validated_df.select(
        "line_no",
        "status",
        F.when(is_valid, location_id.cast("bigint")).alias("locationid"),
        *(
            F.when(is_valid & (text != ""), strip_quotes(text)).alias(name)
            for name, text in text_cols.items()
        ),
    )


def load_zone_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Publish valid lines as `taxi_zone_lookup`; publish and return the per-line audit table."""
    audit_table = warehouse.write("zone_lookup_load", validate_zone_lines(lines_df))
    audit_df = warehouse.load(audit_table)
    lookup_df = audit_df.filter(F.col("status") == LOADED).select(
        "locationid", *ZONE_TEXT_LENGTHS
    )
    warehouse.publish([audit_table, warehouse.write("taxi_zone_lookup", lookup_df)])
    return audit_df


def build_zone_lookup(lines_df: DataFrame) -> DataFrame:
    """Build the zone lookup, deduplicating by id and keeping the last valid line."""
    valid_df = validate_zone_lines(lines_df).filter(F.col("status") == LOADED)
    last_line = F.max_by(F.struct(*ZONE_TEXT_LENGTHS), "line_no").alias("texts")
    return valid_df.groupBy("locationid").agg(last_line).select("locationid", "texts.*")
