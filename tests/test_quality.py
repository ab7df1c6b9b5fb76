"""Tests that each data quality report detects the issue it targets."""

from __future__ import annotations

from datetime import date

from tests.compare import collect_sorted
from tests.rows import trip, write_source
from tripmart.quality import queries


def test_day_coverage_flags_truncated_file_and_duplicated_day(spark, tmp_path):
    rows_per_day = dict.fromkeys(range(1, 28), 10) | {5: 20, 28: 3}
    rows = [
        trip(f"2024-02-{day:02d}", i)
        for day, n in rows_per_day.items()
        for i in range(n)
    ]
    coverage = queries.file_day_coverage(spark, write_source(tmp_path, rows))
    assert collect_sorted(
        coverage.filter("status != 'usual'"), "pickup_date", "usual_rows", "status"
    ) == [
        (date(2024, 2, 5), 10, "heavy"),
        (date(2024, 2, 28), 10, "thin"),
        (date(2024, 2, 29), 10, "missing"),
    ]


def test_day_coverage_flags_duplicated_file_with_or_without_adjacent_months(
    spark, tmp_path
):
    def make_month_rows(month: int, days: int) -> list[dict]:
        return [trip(f"2024-0{month}-{1 + i % days:02d}", i) for i in range(3 * days)]

    duplicated = make_month_rows(2, 29) * 2
    source = write_source(
        tmp_path,
        make_month_rows(1, 31) + duplicated + make_month_rows(3, 31),
        green=duplicated,
    )
    statuses = queries.file_day_coverage(spark, source).groupBy(
        "taxi_type", "file_month", "status"
    )
    assert collect_sorted(statuses.count()) == [
        ("green", "2024-02", "doubled", 29),
        ("yellow", "2024-01", "usual", 31),
        ("yellow", "2024-02", "heavy", 29),
        ("yellow", "2024-03", "usual", 31),
    ]


def test_duplicate_trips_counts_files_across_years(spark, tmp_path):
    rows = [
        trip(file_month=month) for month in ("2018-09", "2024-01", "2024-01", "2024-02")
    ]
    duplicates = queries.duplicate_trips(
        spark, write_source(tmp_path, [*rows, trip(extra=1.0)])
    )
    columns = ("copies", "files", "first_file_month", "last_file_month")
    assert collect_sorted(duplicates, *columns) == [(4, 3, "2018-09", "2024-02")]


def test_refund_reverses_each_version_with_matching_total_once(spark, tmp_path):
    charges = [trip(), trip(passenger_count=2), trip(total_amount=12.0)]
    refunds = [trip(total_amount=-10.0, file_month="2024-03")] * 2
    source = write_source(tmp_path, charges + refunds)
    assert collect_sorted(queries.reversed_charges(spark, source)) == [
        ("yellow", "2024-01", 3, 2, 20, 12)
    ]


def test_conflicting_trip_versions_bounds_overcounted_revenue(spark, tmp_path):
    rows = [trip(), trip(total_amount=12.0), trip(total_amount=15.0), trip(seconds=900)]
    conflicts = queries.conflicting_trip_versions(spark, write_source(tmp_path, rows))
    assert collect_sorted(conflicts) == [("yellow", "2024-01", 4, 1, 2, 22.0, 27.0)]


def test_filter_audit_counts_exclusive_failure_only_if_other_rules_pass(
    spark, tmp_path
):
    rows = [trip(vendorid=None), trip(vendorid=None), trip(vendorid=6, seconds=0.5)]
    audit = queries.filter_audit(spark, write_source(tmp_path, rows))
    assert audit.count() == 30
    assert collect_sorted(audit.filter("failing > 0")) == [
        ("yellow", "trip_duration_seconds", 1, 0, 0),
        ("yellow", "vendor_id", 2, 1, 1),
    ]
