"""Track how date and time surrogate keys change when a full rebuild adds a month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.models.dimensions import DATE, TIME, Dimension
from tripmart.storage.scratch import materialize


def build_key_mapping(valid_rows: DataFrame, is_old: Column) -> DataFrame:
    """Map each date and time to its `new_key` and to its `old_key` among the `is_old` rows.

    Both dimensions share one scan, and both keys come from one sort: the old key is a running
    count of the old members only.
    """
    instant = F.col("instant")
    timestamps = valid_rows.select(
        F.explode(F.array(*DATE.roles.values())).alias("instant"),
        is_old.alias("is_old"),
    ).withColumns({"date": DATE.member(instant), "time": TIME.member(instant)})
    dates_and_times = timestamps.groupingSets([["date"], ["time"]], "date", "time")
    distinct_members = materialize(
        dates_and_times.agg(F.bool_or("is_old").alias("is_old"))
    )

    def map_keys(name: str, dimension: Dimension) -> DataFrame:
        members = distinct_members.select(
            F.col(name).alias("member"), "is_old"
        ).dropna()
        weights = {"old_key": F.col("is_old").cast("int"), "new_key": F.lit(1)}
        return dimension.count_up(members, weights).select(
            F.lit(name).alias("dim_name"),
            dimension.attributes(F.col("member"))[name].cast("string").alias("member"),
            F.when(F.col("is_old"), F.col("old_key")).alias("old_key"),
            "new_key",
        )

    return map_keys("date", DATE).union(map_keys("time", TIME))
