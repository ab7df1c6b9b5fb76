"""Exact (histogram-based) and approximate (sketch-based) quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INFINITY = float("inf")


def histogram_with_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return the `frequency` of each distinct value per group, with the group's exact percentiles.

    Uses the nearest-rank method: the p-th percentile is the value at rank ceil(n * p / 100), with
    no interpolation. Values are counted before the shuffle, so each group reduces to one row per
    distinct value regardless of its size. Best suited to bounded integers, such as seconds.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum("frequency").over(running_frame),
            "_size": F.sum("frequency").over(full_frame),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_rank = F.col("_reached") * 100 >= F.col("_size") * percent
        return F.min(F.when(reaches_rank, F.col(value_col))).over(full_frame)

    percentiles = {name: percentile(percent) for name, percent in percents.items()}
    return cumulative.withColumns(percentiles).drop("_reached", "_size")


def sketched_quantiles(
    column: Column, probabilities: Sequence[float], accuracy: int
) -> Column:
    """Build an aggregate expression that returns an array of approximate quantiles.

    Each quantile is an actual value from the group, with a rank error of at most n / accuracy.
    NaN sorts above all numbers but would break the sketch's comparisons, so it is replaced with
    infinity and restored afterwards using exact counts.
    """
    value = column.cast("double")
    estimates = F.percentile_approx(
        F.nanvl(value, F.lit(_INFINITY)), list(probabilities), accuracy
    )
    non_nan_count = F.count_if(value <= _INFINITY)
    no_infinity = F.count_if(value == _INFINITY) == 0

    def restore_nan(estimate: Column, probability: Column) -> Column:
        represents_nan = no_infinity | (probability * F.count(value) > non_nan_count)
        return F.when((estimate == _INFINITY) & represents_nan, float("nan")).otherwise(
            estimate
        )

    return F.array(
        *(restore_nan(estimates[i], F.lit(p)) for i, p in enumerate(probabilities))
    )
