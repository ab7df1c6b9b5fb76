"""The eight dimensions of the star schema.

Six are derived from the distinct values in valid trips, with surrogate keys assigned in ascending
order of value. Locations are keyed by their ids, and the taxi types are static.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import clock
from tripmart.functions.reading import strip_quotes
from tripmart.models import codes
from tripmart.operators.numbering import running_totals
from tripmart.session import create_local_dataframe
from tripmart.sources.feeds import TAXI_TYPES
from tripmart.sources.zones import ZONE_TEXT_LENGTHS


@dataclass(frozen=True)
class Dimension(ABC):
    """A dimension derived from trips. `roles` maps the fact's foreign keys to trip columns."""

    table: str
    key: str
    roles: Mapping[str, str]

    @abstractmethod
    def member(self, value: Column) -> Column:
        """Map a trip column to its dimension member (the natural key)."""

    @abstractmethod
    def attributes(self, member: Column) -> dict[str, Column]:
        """Return the attribute columns that follow the surrogate key."""

    @abstractmethod
    def stored_member(self) -> Column:
        """Return the expression that reads the member from a row of the dimension table."""

    def bucket(self, member: Column) -> Column | None:
        """Return the range bucket for parallel key assignment, or None for low cardinality."""
        return None

    def to_number(self, member: Column) -> Column:
        """Encode a member as an order-preserving bigint, so all dimensions can share one table."""
        return member.cast("bigint")

    def from_number(self, number: Column) -> Column:
        """Decode a member encoded by `to_number`."""
        return number

    def listed(self, member: Column) -> Column:
        """Encode a member as a struct in the `extract_dimension_members` schema."""
        index = F.lit(TRIP_DIMENSIONS.index(self))
        return F.struct(
            index.alias("dimension"), self.to_number(member).alias("number")
        )

    def listed_members(self, dim_df: DataFrame) -> DataFrame:
        """Return the stored table's members in the `extract_dimension_members` schema."""
        return dim_df.select(self.listed(self.stored_member()).alias("listed")).select(
            "listed.*"
        )

    def occurrences(self, trips: DataFrame, *keep: Column | str) -> DataFrame:
        """Explode trips into one `member` row per trip and role, in a single scan."""
        members = F.array(
            *(self.member(F.col(column)) for column in self.roles.values())
        )
        return trips.select(F.explode(members).alias("member"), *keep)

    def members(self, trips: DataFrame) -> DataFrame:
        """Return the distinct members. Duplicate trips do not affect the result."""
        return self.occurrences(trips).distinct()

    def count_up(self, members: DataFrame, weights: Mapping[str, Column]) -> DataFrame:
        """Compute running totals over distinct members in ascending order, nulls last."""
        order = F.col("member").asc_nulls_last()
        bucket = self.bucket(F.col("member"))
        if bucket is not None:
            return running_totals(members, order, bucket, weights)
        window = Window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return members.withColumns(
            {name: F.sum(w).over(window) for name, w in weights.items()}
        )

    def build(self, trips: DataFrame) -> DataFrame:
        """Build the dimension table from trips, with surrogate keys starting at 1."""
        return self._rows(self.members(trips), keys_taken=0)

    def build_from(self, members: DataFrame) -> DataFrame:
        """Build this dimension's table from deduplicated `extract_dimension_members` output."""
        subset = members.filter(F.col("dimension") == TRIP_DIMENSIONS.index(self))
        return self._rows(
            subset.select(self.from_number(F.col("number")).alias("member")), 0
        )

    def additions(self, dim_df: DataFrame, trips: DataFrame) -> DataFrame:
        """Return rows for members missing from the stored table, continuing its key sequence."""
        existing = dim_df.select(self.stored_member().alias("known"))
        new_members = self.members(trips).join(
            existing, F.expr("member <=> known"), "left_anti"
        )
        return self._rows(new_members, keys_taken=dim_df.count())

    def _rows(self, members: DataFrame, keys_taken: int) -> DataFrame:
        numbered = self.count_up(members, {"place": F.lit(1)})
        columns = {
            self.key: F.col("place") + keys_taken,
            **self.attributes(F.col("member")),
        }
        return numbered.select(
            *(column.alias(name) for name, column in columns.items())
        )


class DateDimension(Dimension):
    """Calendar dates. A century has only 36,525, so a single task can assign all keys."""

    def member(self, value: Column) -> Column:
        return F.to_date(value)

    def attributes(self, member: Column) -> dict[str, Column]:
        # `week` is the ISO week but `year` is the calendar year: 2024-12-30 is week 1 of 2024.
        return {
            "date": member,
            "year": F.year(member),
            "quarter": F.quarter(member),
            "month": F.month(member),
            "monthname": F.monthname(member),
            "week": F.weekofyear(member),
            "day": F.dayofmonth(member),
            "day_of_week": F.dayname(member),
        }

    def stored_member(self) -> Column:
        return F.col("date")

    def to_number(self, member: Column) -> Column:
        return F.unix_date(member).cast("bigint")

    def from_number(self, number: Column) -> Column:
        return F.date_from_unix_date(number.cast("int"))


class TimeDimension(Dimension):
    """Times of day at microsecond precision. Grows with the trips, up to 86.4 billion rows."""

    def member(self, value: Column) -> Column:
        return clock.micros_of_day(value)

    def attributes(self, member: Column) -> dict[str, Column]:
        hour, minute, second = clock.time_parts(member)
        return {
            "time": clock.format_time(member),
            "hour": hour,
            "minute": minute,
            "second": second,
            "time_of_day": clock.day_period(hour),
        }

    def stored_member(self) -> Column:
        return clock.parse_time(F.col("time"))

    def bucket(self, member: Column) -> Column:
        """Bucket times into 8,640 ten-second ranges of at most ten million members each."""
        return F.floor(member / (10 * clock.MICROS_PER_SECOND))


@dataclass(frozen=True)
class CodeDimension(Dimension):
    """Codes and their labels. The validation rules keep the cardinality low."""

    code_column: str
    label_column: str
    labels: Mapping[int, str]

    def member(self, value: Column) -> Column:
        return value

    def attributes(self, member: Column) -> dict[str, Column]:
        return {
            self.code_column: member,
            self.label_column: codes.label(member, self.labels),
        }

    def stored_member(self) -> Column:
        return F.col(self.code_column)

    def from_number(self, number: Column) -> Column:
        return number.cast("int")


class UncheckedCodeDimension(CodeDimension):
    """Codes with no validation rule, so a member can be any int or null."""

    def bucket(self, member: Column) -> Column:
        """Bucket codes into 65,536 ranges of 65,536 ints each, plus one bucket for null."""
        return F.coalesce(F.shiftright(member, 16), F.lit(1 << 15))


DATE = DateDimension(
    "dim_date",
    "date_key",
    {"pickup_date_key": "pu_timestamp", "dropoff_date_key": "do_timestamp"},
)
TIME = TimeDimension(
    "dim_time",
    "time_key",
    {"pickup_time_key": "pu_timestamp", "dropoff_time_key": "do_timestamp"},
)
VENDOR = CodeDimension(
    table="dim_vendors",
    key="vendor_key",
    roles={"vendor_key": "vendor_id"},
    code_column="vendor_id",
    label_column="vendor",
    labels=codes.VENDORS,
)
RATECODE = CodeDimension(
    table="dim_ratecode",
    key="ratecode_key",
    roles={"ratecode_key": "ratecode_id"},
    code_column="ratecode_id",
    label_column="ratecode",
    labels=codes.RATE_CODES,
)
PAYMENT = CodeDimension(
    table="dim_payment",
    key="payment_key",
    roles={"payment_key": "payment_type"},
    code_column="payment_type",
    label_column="payment_desc",
    labels=codes.PAYMENT_TYPES,
)
TRIP_TYPE = UncheckedCodeDimension(
    table="dim_trip_type",
    key="trip_type_key",
    roles={"trip_type_key": "trip_type"},
    code_column="trip_type_id",
    label_column="trip_type",
    labels=codes.TRIP_TYPES,
)

TRIP_DIMENSIONS = (TIME, DATE, TRIP_TYPE, VENDOR, RATECODE, PAYMENT)

LOCATION_TABLE = "dim_location"
TAXI_TYPE_TABLE = "dim_taxi_type"
DIMENSION_TABLES = (
    *(dim.table for dim in TRIP_DIMENSIONS),
    LOCATION_TABLE,
    TAXI_TYPE_TABLE,
)


def extract_dimension_members(trips: DataFrame) -> DataFrame:
    """Extract (`dimension`, `number`) for all `TRIP_DIMENSIONS` in one scan, keeping duplicates."""
    roles = (
        (dim, F.col(column)) for dim in TRIP_DIMENSIONS for column in dim.roles.values()
    )
    return trips.select(
        F.inline(F.array(*(dim.listed(dim.member(col)) for dim, col in roles)))
    )


def distinct_dates_and_codes(trips: DataFrame) -> DataFrame:
    """Return the distinct combinations of members across all trip dimensions except `TIME`."""
    non_time_dims = (dim for dim in TRIP_DIMENSIONS if dim is not TIME)
    roles = ((dim, column) for dim in non_time_dims for column in dim.roles.values())
    return trips.select(
        *(dim.member(F.col(name)).alias(name) for dim, name in roles)
    ).distinct()


def build_location_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Return every zone lookup row, keyed by location id, with quotes stripped from its text."""
    text_columns = (strip_quotes(name).alias(name) for name in ZONE_TEXT_LENGTHS)
    return zone_lookup.select(F.col("locationid").alias("location_key"), *text_columns)


def build_taxi_type_dimension(spark: SparkSession) -> DataFrame:
    """Return all taxi types, keyed in alphabetical order, whether or not they have trips."""
    rows = list(enumerate(sorted(TAXI_TYPES), start=1))
    return create_local_dataframe(spark, rows, "taxi_type_key bigint, taxi_type string")
