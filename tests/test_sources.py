"""Tests for the landing zone, supported source layouts and quarantined records."""

from __future__ import annotations

import gzip
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted
from tests.rows import (
    LEGACY_SCHEMA,
    to_legacy_row,
    make_feed_table,
    raw,
    trip,
    write_source,
)
from tripmart.models.queries import monthly_revenue
from tripmart.sources import queries
from tripmart.sources.feeds import GREEN, YELLOW
from tripmart.sources.published import open_source
from tripmart.sources.zones import read_zone_file, build_zone_lookup

JANUARY = trip("2024-01-10 10:00:00")
FEBRUARY = trip("2024-02-10 10:00:00")
ZONE_CSV = '"Id","Borough","Zone","Area"\r\n1,"North","Harbour",\r\n2,"South","Pier","Boro"\r\n'


def landed_files(out: str) -> set[Path]:
    paths = Path(out, "landing", "raw").rglob("[!.]*")
    return {path for path in paths if path.is_file()}


def test_relanding_month_leaves_other_months_unchanged(spark, landing, out):
    landing.land([(GREEN, raw(spark, GREEN, [JANUARY, FEBRUARY, FEBRUARY]))])
    january_files = {path for path in landed_files(out) if "2024/01" in path.as_posix()}
    landing.land([(GREEN, raw(spark, GREEN, [FEBRUARY | {"vendorid": 2}]))])
    assert collect_sorted(landing.scan(GREEN), "file_month", "vendorid") == [
        ("2024-01", 1),
        ("2024-02", 2),
    ]
    assert january_files and january_files < landed_files(out)


def test_failed_landing_leaves_files_unchanged(spark, landing, out):
    landing.land([(GREEN, raw(spark, GREEN, [JANUARY]))])
    files_before = landed_files(out)
    failing_df = raw(spark, YELLOW, [JANUARY]).withColumn("extra", F.expr("extra / 0"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        landing.land(
            [(GREEN, raw(spark, GREEN, [JANUARY, FEBRUARY])), (YELLOW, failing_df)]
        )
    assert landed_files(out) == files_before


def test_landing_raises_on_missing_source(spark, tmp_path, out):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.land_monthly_files(spark, str(tmp_path), out)


def test_expected_months_are_configurable(spark, tmp_path, out):
    source = write_source(tmp_path, yellow=[JANUARY], green=[JANUARY, FEBRUARY])
    inventory = queries.land_monthly_files(spark, source, out, [GREEN], [2024], [2, 3])
    assert collect_sorted(inventory) == [
        ("raw/green_tripdata/2024/01", False, 1),
        ("raw/green_tripdata/2024/02", True, 1),
        ("raw/green_tripdata/2024/03", True, 0),
    ]


def test_scan_reads_files_without_extension(spark, tmp_path, out):
    assert (
        queries.scan_green(spark, write_source(tmp_path, green=[JANUARY]), out).count()
        == 1
    )
    assert {path.suffix for path in landed_files(out)} == {""}


def test_only_newer_delivery_overwrites_month(spark, landing, out):
    landing.land([(GREEN, raw(spark, GREEN, [JANUARY] * 3))])
    landing.redeliver(GREEN, raw(spark, GREEN, [JANUARY | {"delivery_no": 10}]))
    files_before = landed_files(out)
    landing.redeliver(
        GREEN, raw(spark, GREEN, [JANUARY | {"delivery_no": n} for n in (9, 9, 10)])
    )
    assert collect_sorted(landing.scan(GREEN), "delivery_no") == [(10,)]
    assert landed_files(out) == files_before


def test_scan_reads_external_files_with_their_own_schema(spark, landing, out):
    landing.land([(YELLOW, raw(spark, YELLOW, [JANUARY | {"airport_fee": 1.75}]))])
    year_dir = Path(out, "landing/raw/yellow_tripdata/2023")
    year_dir.mkdir()
    legacy_row = to_legacy_row(trip("2023-12-01 08:00:00"), passenger_count=1.5)
    pq.write_table(
        make_feed_table(YELLOW, [legacy_row], file_month=None, **LEGACY_SCHEMA),
        year_dir / "12",
    )
    columns = ("file_month", "tpep_pickup_datetime", "passenger_count", "airport_fee")
    assert collect_sorted(landing.scan(YELLOW), *columns) == [
        ("2023-12", datetime(2023, 12, 1, 8), 2, None),
        ("2024-01", datetime(2024, 1, 10, 10), 1, 1.75),
    ]


def test_downloaded_monthly_files_are_supported_as_source(spark, tmp_path, out):
    int64_table = make_feed_table(
        YELLOW, [JANUARY | {"airport_fee": 1.75}], payment_type=pa.int64()
    )
    files = {
        "yellow_tripdata_2023-12": make_feed_table(
            YELLOW, [to_legacy_row(JANUARY)], **LEGACY_SCHEMA
        ),
        "yellow_tripdata_2024-01": int64_table.rename_columns(
            {"airport_fee": "Airport_fee"}
        ),
        "green_tripdata_2024-02": make_feed_table(
            GREEN, [FEBRUARY, FEBRUARY, trip(dolocationid=3)]
        ),
    }
    for name, table in files.items():
        pq.write_table(table.drop_columns("file_month"), tmp_path / f"{name}.parquet")
    (tmp_path / "taxi_zone_lookup.csv").write_bytes(ZONE_CSV.encode())

    source = str(tmp_path)
    assert collect_sorted(monthly_revenue(spark, source)) == [
        (2024, 1, 20.0, 0.0),
        (2024, 2, 0.0, 10.0),
    ]
    landed_df = queries.scan_yellow(spark, source, out)
    assert collect_sorted(landed_df, "file_month", "airport_fee") == [
        ("2023-12", None),
        ("2024-01", 1.75),
    ]


def test_reads_gzipped_zone_file(spark, tmp_path):
    path = tmp_path / "zones.csv.gz"
    path.write_bytes(gzip.compress(ZONE_CSV.encode()))
    zones = build_zone_lookup(read_zone_file(spark, str(path)))
    assert collect_sorted(zones) == [
        (1, "North", "Harbour", None),
        (2, "South", "Pier", "Boro"),
    ]


def test_zone_lookup_matches_loaded_lines(spark, odd, out, warehouse):
    loaded_df = queries.load_zone_lookup(spark, odd, out).filter("status = 'loaded'")
    assert_same_rows(
        warehouse.read("taxi_zone_lookup"), loaded_df.drop("line_no", "status")
    )


def test_invalid_records_are_quarantined_with_payloads(spark, odd, out, warehouse):
    failures = queries.cast_failures(spark, odd, out)
    invalid_df = (
        open_source(spark, odd).records().join(failures, "record_id", "left_semi")
    )
    assert_same_rows(warehouse.read("quarantined_records").drop("failures"), invalid_df)
    assert ("VendorID", "2147483648") in collect_sorted(
        failures, "field_name", "raw_value"
    )
