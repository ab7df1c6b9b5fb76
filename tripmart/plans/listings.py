"""Summaries for inspecting a completed pipeline stage, such as key audits and combined reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.models.fact import FACT_TABLE, FOREIGN_KEYS
from tripmart.models.reports import (
    REVENUE_MONTH,
    ZONE_REPORTS,
    zone_sort_order,
    aggregate_star_by_day,
)
from tripmart.session import create_local_dataframe
from tripmart.sources.feeds import TAXI_TYPES


def audit_keys(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return the range, null count and orphan count of each key column in the fact table."""
    return _audit_trip_key(star[FACT_TABLE]).unionByName(_audit_foreign_keys(star))


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four reports into one table of numbered rows, with a label and amount per feed.

    Each report is small enough to number in one task: a row per month, a row per hour, or ten rows.
    """

    def unpivot_feeds(
        name: str, order_by: list[str], label: Column, measure: str
    ) -> DataFrame:
        amounts = [
            F.expr(f"double({feed}_taxi_{measure}) AS {feed}") for feed in TAXI_TYPES
        ]
        wide = reports[name].select(
            *_report_id_columns(name, order_by), label.alias("label"), *amounts
        )
        return wide.unpivot(
            ["report", "row_no", "label"], list(TAXI_TYPES), "taxi_type", "amount"
        )

    zone_reports = [
        reports[name].select(
            *_report_id_columns(name, zone_sort_order()),
            "taxi_type",
            F.col("zone").alias("label"),
            F.col("total_trips").cast("double").alias("amount"),
        )
        for name in ZONE_REPORTS
    ]
    month_label = F.format_string("%04d-%02d", *REVENUE_MONTH)
    monthly = unpivot_feeds(
        "monthly_revenue", list(REVENUE_MONTH), month_label, "revenue"
    )
    hourly = unpivot_feeds(
        "peak_hours", ["hour_of_day"], F.format_string("%02d", "hour_of_day"), "trips"
    )
    return reduce(DataFrame.unionByName, [*zone_reports, monthly, hourly])


def build_daily_summary(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return the fact table's trip count and revenue per feed and pickup date, with the date key."""
    return aggregate_star_by_day(star).selectExpr(
        "taxi_type",
        "date AS pickup_date",
        "date_key AS pickup_date_key",
        "trips",
        "revenue",
    )


def with_month_revenue(daily: DataFrame, monthly_revenue: DataFrame) -> DataFrame:
    """Join a daily summary to the reported revenue for each row's feed and month."""
    revenue_columns = [F.col(f"{feed}_taxi_revenue").alias(feed) for feed in TAXI_TYPES]
    monthly = monthly_revenue.unpivot(
        list(REVENUE_MONTH), revenue_columns, "taxi_type", "month_revenue"
    )
    month_keys = dict(
        zip(REVENUE_MONTH, (F.year("pickup_date"), F.month("pickup_date")))
    )
    joined = daily.withColumns(month_keys).join(
        monthly, ["taxi_type", *REVENUE_MONTH], "left"
    )
    return joined.select(*daily.columns, "month_revenue")


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and total amount, for comparing refreshes."""
    amount_exprs = {
        FACT_TABLE: "total_amount",
        "monthly_revenue": " + ".join(f"{feed}_taxi_revenue" for feed in TAXI_TYPES),
        "peak_hours": " + ".join(f"{feed}_taxi_trips" for feed in TAXI_TYPES),
        **dict.fromkeys(ZONE_REPORTS, "total_trips"),
    }

    def summarize(name: str) -> DataFrame:
        amount = (
            _sum_or_zero(F.expr(amount_exprs[name]))
            if name in amount_exprs
            else F.lit(None)
        )
        return tables[name].select(F.lit(name), F.count("*"), amount.cast("double"))

    return reduce(DataFrame.union, map(summarize, tables)).toDF(
        "table_name", "row_count", "amount"
    )


def _report_id_columns(
    report_name: str, order_by: list[Column] | list[str]
) -> list[Column]:
    row_no = F.row_number().over(Window.orderBy(order_by))
    return [F.lit(report_name).alias("report"), row_no.alias("row_no")]


def _audit_trip_key(fact: DataFrame) -> DataFrame:
    # Exact distinct count that shuffles one bitmap per 64 consecutive keys instead of every key.
    key = F.col("trip_key")
    bitmaps = fact.groupBy(F.shiftright(key, 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(trip_key & 63 AS INT))")).alias("mask"),
        F.count("*").alias("fact_rows"),
        F.count_if(key.isNull()).alias("nulls"),
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
    )
    return bitmaps.select(
        F.lit("trip_key").alias("key_column"),
        _sum_or_zero(F.col("fact_rows")).alias("table_rows"),
        _sum_or_zero(F.bit_count("mask")).alias("distinct_keys"),
        _sum_or_zero(F.col("nulls")).alias("null_keys"),
        F.min("lowest").alias("min_key"),
        F.max("highest").alias("max_key"),
        F.lit(0).cast("bigint").alias("orphan_keys"),
    )


def _audit_foreign_keys(star: Mapping[str, DataFrame]) -> DataFrame:
    # Audit all foreign keys (roles) in one pass over the fact table. Fact and dimension keys are
    # matched by aggregation, so a hot key reduces to one row per task. Placeholder rows keep each
    # role in the result even if both sides are empty.
    fact = star[FACT_TABLE]
    schema = "role int, key bigint, uses int, members int"
    placeholders = [(role, None, 0, 0) for role in range(len(FOREIGN_KEYS))]
    key_sources = [
        create_local_dataframe(fact.sparkSession, placeholders, schema),
        fact.select(F.posexplode(F.array(*FOREIGN_KEYS)), F.lit(1), F.lit(0)),
        *(
            star[table].selectExpr(str(role), key, "0", "1")
            for role, (table, key) in enumerate(FOREIGN_KEYS.values())
        ),
    ]
    key_counts = (
        reduce(DataFrame.union, key_sources)
        .groupBy("role", "key")
        .agg(F.sum("uses").alias("uses"), F.sum("members").alias("members"))
    )
    key, ref_count = F.col("key"), F.col("uses")
    referenced_key = F.when(ref_count > 0, key)
    return key_counts.groupBy(
        F.get(F.lit(list(FOREIGN_KEYS)), "role").alias("key_column")
    ).agg(
        F.sum("members").alias("table_rows"),
        F.count(referenced_key).alias("distinct_keys"),
        _sum_or_zero(F.when(key.isNull(), ref_count)).alias("null_keys"),
        F.min(referenced_key).alias("min_key"),
        F.max(referenced_key).alias("max_key"),
        _sum_or_zero(
            F.when(key.isNotNull() & (F.col("members") == 0), ref_count)
        ).alias("orphan_keys"),
    )


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
