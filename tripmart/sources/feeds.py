"""Declared schemas for the two trip feeds, and logic to conform source files to them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.reading import cast_to_declared_type
from tripmart.session import in_parallel


@dataclass(frozen=True)
class Field:
    """A declared field: its source name, data type and optional staging column name."""

    spelling: str
    type: str
    staged_name: str | None

    @property
    def column(self) -> str:
        return self.spelling.lower()


@dataclass(frozen=True)
class Feed:
    """A feed of monthly trip files for one taxi type."""

    taxi_type: str
    fields: tuple[Field, ...]

    @property
    def name(self) -> str:
        return f"{self.taxi_type}_tripdata"

    @property
    def file_schema(self) -> str:
        """The DDL schema of the declared columns in current files, where flags are strings."""
        return ", ".join(
            f"{field.column} {field.type.replace('boolean', 'string')}"
            for field in self.fields
        )

    def read(
        self, spark: SparkSession, path_groups: Sequence[Sequence[str]]
    ) -> list[DataFrame]:
        """Read groups of Parquet files or folders, returning one DataFrame per distinct schema.

        Column types drift over the years, and Parquet must be read with its stored types.
        Paths within a group must share a schema. Groups with the same schema are scanned together,
        at the cost of one footer read per group.
        """
        schemas = in_parallel(
            spark, lambda paths: spark.read.parquet(paths[0]).schema, path_groups
        )
        paths_by_schema = defaultdict(list)
        for paths, schema in zip(path_groups, schemas):
            paths_by_schema[schema] += paths
        groups = paths_by_schema or {self.file_schema: []}
        return [
            spark.read.schema(schema).parquet(*group)
            for schema, group in groups.items()
        ]

    def conform(self, df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
        """Conform `df` to the declared schema and append the `keep` columns.

        Column names are matched case-insensitively. Missing columns become null, undeclared columns
        are dropped, and mismatched types are converted with `cast_to_declared_type`.
        """
        source_fields = {column.name.lower(): column for column in df.schema}

        def conform_field(field: Field) -> Column:
            source_field = source_fields.get(field.column)
            if source_field is None:
                return F.lit(None).cast(field.type)
            return cast_to_declared_type(
                df[source_field.name], source_field.dataType, field.type
            )

        return df.select(
            *(conform_field(field).alias(field.column) for field in self.fields), *keep
        )


# A feed and its rows, in any source schema, with a `file_month` column.
FeedRows = tuple[Feed, DataFrame]


def _meter_fields(prefix: str) -> tuple[Field, ...]:
    """Return the fields common to both feeds, using `prefix` for the timestamp names."""
    return (
        Field("VendorID", "int", "vendor_id"),
        Field(f"{prefix}_pickup_datetime", "timestamp_ntz", "pu_timestamp"),
        Field(f"{prefix}_dropoff_datetime", "timestamp_ntz", "do_timestamp"),
        Field("trip_distance", "double", "trip_distance_in_miles"),
        Field("PULocationID", "bigint", "pu_location_id"),
        Field("DOLocationID", "bigint", "do_location_id"),
        Field("passenger_count", "int", "passenger_count"),
        Field("RatecodeID", "int", "ratecode_id"),
        Field("store_and_fwd_flag", "boolean", None),
        Field("payment_type", "int", "payment_type"),
        Field("fare_amount", "double", "fare_amount"),
        Field("extra", "double", "misc_charges"),
        Field("mta_tax", "double", "mta_tax"),
        Field("improvement_surcharge", "double", "improvement_surcharge"),
        Field("tip_amount", "double", "tip_amount"),
        Field("tolls_amount", "double", "tolls_amount"),
        Field("total_amount", "double", "total_amount"),
    )


YELLOW = Feed(
    "yellow",
    (
        *_meter_fields("tpep"),
        Field("congestion_surcharge", "double", "congestion_surcharge"),
        Field("airport_fee", "double", "airport_fee"),
    ),
)
GREEN = Feed("green", (*_meter_fields("lpep"), Field("trip_type", "int", "trip_type")))

FEEDS = (YELLOW, GREEN)
TAXI_TYPES = tuple(feed.taxi_type for feed in FEEDS)
