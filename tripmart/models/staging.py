"""Staging: normalize both feeds to a common schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tripmart.sources.feeds import FEEDS, Feed

# Data type of each staged column, across all feeds.
STAGED_TYPES = {
    field.staged_name: field.type
    for feed in FEEDS
    for field in feed.fields
    if field.staged_name
}
STAGED_COLUMNS = tuple(STAGED_TYPES)


def stage(
    rows: DataFrame, feed: Feed, keep: Sequence[str] = ("file_month",)
) -> DataFrame:
    """Project a feed to `taxi_type`, the staged columns and `keep`. No rows are added or dropped.

    A column that the feed doesn't declare is null, even if its files have values for it.
    """
    source_columns = {field.staged_name: field.column for field in feed.fields}
    columns = [
        f"{source_columns.get(name, f'CAST(NULL AS {dtype})')} AS {name}"
        for name, dtype in STAGED_TYPES.items()
    ]
    return rows.selectExpr(f"'{feed.taxi_type}' AS taxi_type", *columns, *keep)


def stage_all(rows_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Stage and union several feeds, batch or streaming, keeping `file_month`."""
    return reduce(
        DataFrame.union, (stage(rows, feed) for feed, rows in rows_by_feed.items())
    )
