"""Peak concurrency of overlapping time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import MICROS_PER_SECOND, hour_start, micros_of_day

_SLICE_MICROS = 10 * MICROS_PER_SECOND


def hourly_peak_overlap(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the number of interval `starts` and the `peak` concurrency per group and hour.

    Intervals are half-open, [start, end), and count toward every hour they span. Only hours in
    which at least one interval starts are returned.

    Uses a sweep line over +1 and -1 events, so the cost is linear regardless of interval length.
    Events are summed per timestamp, then rolled up into ten-second slices and then into hours. A
    window partition holds at most one slice's distinct timestamps, or one row per hour of a group.
    """
    events = F.array(
        F.struct(F.col(start).alias("instant"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("instant"), F.lit(-1).alias("change")),
    )
    net_changes = (
        df.select(*keys, F.inline(events))
        .groupBy("instant", *keys)
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
        .withColumns(
            {
                "peak": F.col("net"),
                "hour_start": hour_start(F.col("instant")),
                "slice": F.floor(micros_of_day(F.col("instant")) / _SLICE_MICROS),
            }
        )
    )
    hourly = _merge_spans(
        _merge_spans(net_changes, [*keys, "hour_start", "slice"]), [*keys, "hour_start"]
    )

    # The count carried over from earlier hours can be the peak, unless an event falls on the hour.
    no_event_at_start = F.col("instant") > F.col("hour_start")
    peak_delta = F.when(no_event_at_start, F.greatest("peak", F.lit(0))).otherwise(
        F.col("peak")
    )
    peaks = hourly.select(
        *keys,
        "hour_start",
        "starts",
        (_open_count_before(keys) + peak_delta).alias("peak"),
    )
    return peaks.filter(F.col("starts") > 0)


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive time spans. Each `peak` is relative to the open count at the span start."""
    return (
        spans.withColumn("peak", _open_count_before(keys) + F.col("peak"))
        .groupBy(*keys)
        .agg(
            F.min("instant").alias("instant"),
            F.sum("net").alias("net"),
            F.sum("starts").alias("starts"),
            F.max("peak").alias("peak"),
        )
    )


def _open_count_before(keys: Sequence[str]) -> Column:
    window = Window.partitionBy(*keys).orderBy("instant")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("net").over(preceding_window), F.lit(0))
