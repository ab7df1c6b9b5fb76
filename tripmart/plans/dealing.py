"""Co-locate duplicate trips and cluster them by month in a single shuffle.

An aggregation's default shuffle spreads every month across all tasks, so writing the result by
month would need a second shuffle or produce a small file per task and month. Instead, months map
to consecutive row ranges that are split into equal-sized partitions, and a trip's hash determines
its offset within its month's range.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.clock import month_start
from tripmart.models.trips import TRIP_DEDUP_COLUMNS
from tripmart.session import MAX_SHUFFLE_PARTITIONS, create_local_dataframe

TASK = "_task"

ROWS_PER_TASK = 750_000

# Below this size, the overhead of an extra file outweighs the gain in parallelism.
_MIN_ROWS_PER_TASK = 50_000

# A key is hot if it is sampled at least this many times. The sampling rate is set so that a key
# filling a fifth of a task is expected to reach this threshold.
_HOT_KEY_SAMPLES = 100


def repartition_by_month(trips: DataFrame, incoming: DataFrame) -> DataFrame:
    """Repartition `trips` by a new `TASK` column that has the same value for duplicate trips.

    Grouping by `TASK` and the deduplication columns needs no further shuffle. Partitions are sized
    from `incoming`, reading only its feed and timestamp columns. Identical rows may be deduplicated.
    """
    spark = trips.sparkSession
    month_key = F.xxhash64("taxi_type", month_start("pu_timestamp"))
    timestamp_key = F.xxhash64("pu_timestamp", "do_timestamp")
    month_counts, hot_keys = _collect_month_counts_and_hot_keys(
        incoming, month_key, timestamp_key
    )

    if hot_keys:
        # Deduplicate hot keys map-side first, so no task receives every duplicate of a trip.
        is_hot = timestamp_key.isin(hot_keys)
        trips = trips.filter(~is_hot).union(trips.filter(is_hot).distinct())

    total_rows = sum(month_counts.values()) or 1
    num_tasks = _task_count(total_rows, spark.sparkContext.defaultParallelism)
    ranges = list(
        zip(
            month_counts,
            accumulate(month_counts.values(), initial=0),
            month_counts.values(),
        )
    )
    ranges_df = create_local_dataframe(
        spark, ranges, "_month bigint, _start bigint, _rows bigint"
    )
    # Stored trips from months with no incoming rows can go to any task.
    position = F.zeroifnull("_start") + F.pmod(
        F.xxhash64(*TRIP_DEDUP_COLUMNS), F.coalesce("_rows", F.lit(total_rows))
    )
    task_id = (
        F.floor(position / math.ceil(total_rows / num_tasks)).cast("int").alias(TASK)
    )
    joined = trips.join(F.broadcast(ranges_df), month_key == F.col("_month"), "left")
    return joined.select(*trips.columns, task_id).repartitionById(num_tasks, TASK)


def _collect_month_counts_and_hot_keys(
    df: DataFrame, month: Column, clock: Column
) -> tuple[dict[int, int], list[int]]:
    """Collect exact row counts per month and hot timestamp hashes (`clock`) in a single pass."""
    is_sampled = F.rand(seed=0) < 5 * _HOT_KEY_SAMPLES / ROWS_PER_TASK
    # Every row counts toward its month; sampled rows also count toward their timestamp hash.
    keys = F.when(is_sampled, F.array(month, clock)).otherwise(F.array(month))
    exploded = df.select(keys.alias("keys")).select(
        F.posexplode("keys").alias("is_clock", "key")
    )
    counts = exploded.groupBy("is_clock", "key").count()
    # Safe to collect: the number of months is bounded, and each task has at most a few hot keys.
    rows = counts.filter(
        (F.col("is_clock") == 0) | (F.col("count") >= _HOT_KEY_SAMPLES)
    ).collect()
    month_counts = {
        key: count for is_timestamp_key, key, count in rows if not is_timestamp_key
    }
    return month_counts, [key for is_timestamp_key, key, _ in rows if is_timestamp_key]


def _task_count(row_count: int, cores: int) -> int:
    min_tasks = min(math.ceil(row_count / ROWS_PER_TASK), MAX_SHUFFLE_PARTITIONS)
    # Round up to a multiple of the core count: with equal-sized tasks, one extra costs a full wave.
    rounded_tasks = math.ceil(min_tasks / cores) * cores
    return max(min_tasks, min(rounded_tasks, math.ceil(row_count / _MIN_ROWS_PER_TASK)))
