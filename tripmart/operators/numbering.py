"""Gapless row numbering without shuffling all rows to a single partition.

Both operators number rows locally and add an offset for all preceding rows. Neither depends on
Spark partition IDs or sampled range bounds, so a task retried after an executor failure assigns
the same numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# About 100 MB at a few hundred bytes per path; enough for 100 TB in 256 MB files.
MAX_BROADCAST_FILES = 500_000


def running_totals(
    df: DataFrame, order_by: Column, bucket: Column, weights: Mapping[str, Column]
) -> DataFrame:
    """Add a running total per weight, ordered by `order_by`. A weight of 1 gives row numbers.

    `order_by` must have no ties. `bucket` must split it into ranges: non-null, non-decreasing, and
    bounded in both cardinality (one row per bucket is broadcast) and rows per bucket.
    """
    bucketed = df.withColumn("_bucket", bucket)
    totals = bucketed.groupBy("_bucket").agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    offsets = totals.select(
        "_bucket",
        *(_total_before("_bucket", name).alias(f"_before_{name}") for name in weights),
    )
    window = (
        Window.partitionBy("_bucket")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = bucketed.withColumns(
        {name: F.sum(w).over(window) for name, w in weights.items()}
    )
    # A left join adds no inferred filter on `df`, so both branches reuse the same shuffle.
    return local_sums.join(F.broadcast(offsets), "_bucket", "left").select(
        *df.columns,
        *((F.col(name) + F.col(f"_before_{name}")).alias(name) for name in weights),
    )


def number_stored_rows(
    df: DataFrame,
    output_col: str,
    start: int = 1,
    max_broadcast_files: int = MAX_BROADCAST_FILES,
) -> DataFrame:
    """Number the rows of whole Parquet files from `start`, in no particular order.

    Each number is the row's index in its file plus the row count of all preceding files. Counting
    reads no column data, and the rows themselves are not shuffled. `df` may prune partitions and
    columns, but a row-level filter would leave gaps.
    """
    indexed = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    row_counts = indexed.groupBy("_file").count()
    offsets = row_counts.select(
        "_file", _total_before("_file", "count").alias("_before")
    )
    # Count in the JVM to avoid copying the paths to Python one by one.
    if len(df._jdf.inputFiles()) <= max_broadcast_files:
        offsets = F.broadcast(offsets)
    row_number = F.col("_before") + F.col("_row") + start
    return indexed.join(offsets, "_file").select(
        row_number.alias(output_col), *df.columns
    )


def _total_before(order_col: str, value_col: str) -> Column:
    preceding_window = Window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))
