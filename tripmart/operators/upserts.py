"""DataFrame upserts. Plain Parquet has no MERGE, so these return the full updated table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert `source` into `target` and add a `change_type` column.

    The change type is 'inserted', 'updated' or 'unchanged' for source keys, and 'kept' for keys
    found only in the target. Both inputs must have the same columns and one row per key. Nulls in
    the source also overwrite target values.
    """
    value_columns = [column for column in target.columns if column != key]
    before = target.select(key, F.struct(*value_columns).alias("before"))
    after = source.select(key, F.struct(*value_columns).alias("after"))
    change_type = (
        F.when(F.col("after").isNull(), "kept")
        .when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.col("after"), "unchanged")
        .otherwise("updated")
    )
    merged = before.join(after, key, "full").select(
        key,
        F.coalesce("after", "before").alias("row"),
        change_type.alias("change_type"),
    )
    return merged.select(key, "row.*", "change_type")


def add_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `increments` to `totals` by key, inserting new keys. Null is treated as a valid key."""
    sums = [
        F.sum(column).alias(column) for column in totals.columns if column not in keys
    ]
    return (
        totals.unionByName(increments).groupBy(*keys).agg(*sums).select(*totals.columns)
    )
