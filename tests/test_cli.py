"""End-to-end CLI tests, from a source directory to SQL queries on the published tables."""

from __future__ import annotations

import pytest

from tests.compare import collect_sorted
from tests.rows import trip, write_source
from tripmart.catalog import all_queries
from tripmart.cli import main


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


def test_run_rejects_unsupported_query_option(empty):
    with pytest.raises(SystemExit, match="all_trips takes no --resume"):
        main(["run", "all_trips", "--source", empty, "--resume"])


def test_pipeline_stages_run_individually(spark, tmp_path, out, capsys):
    warehouse_args = ["--warehouse", f"{out}/warehouse"]
    main(
        ["run", "fct_trips", "--source", write_source(tmp_path, [trip()]), "--out", out]
    )
    assert "pickup_time_key" in capsys.readouterr().out
    for _ in range(2):
        main(["reports", *warehouse_args])
    main(["retired", *warehouse_args])
    assert len(capsys.readouterr().out.splitlines()) == 4
    main(
        ["sql", *warehouse_args, "--save", f"{out}/answer", "SELECT * FROM peak_hours"]
    )
    assert collect_sorted(spark.read.parquet(f"{out}/answer")) == [(10, 1, 0)]


def test_rebuild_preserves_replaced_month(tmp_path, out, warehouse):
    redeliveries = [trip(total_amount=77.0, delivery_no=1)]
    path_args = [
        "--source",
        write_source(tmp_path, green=[trip()], redeliveries=redeliveries),
        "--out",
        out,
    ]
    main(["run", "replace_landed_months", *path_args])
    main(["rebuild", *path_args])
    assert collect_sorted(warehouse.read("monthly_revenue")) == [(2024, 1, 0.0, 77.0)]


def test_rezone_appends_newly_matched_trips_once_without_rewriting_facts(
    tmp_path, out, warehouse
):
    rows = [trip(), trip(dolocationid=77), trip(pulocationid=78, dolocationid=77)]
    main(["run", "fct_trips", "--source", write_source(tmp_path, rows), "--out", out])
    tables_before = warehouse.release().tables
    zones_csv = tmp_path / "zones.csv"
    zones_csv.write_text("header\n1,North,Renamed,Boro Zone\n77,North,New,Boro Zone\n")
    for _ in range(2):
        main(["rezone", "--warehouse", warehouse.root, str(zones_csv)])
    assert collect_sorted(warehouse.read("top_yellow_zones")) == [
        ("Renamed", "yellow", 2)
    ]
    fact_df = warehouse.read("fct_trips")
    assert collect_sorted(fact_df, "trip_key", "dropoff_location_key") == [
        (1, 2),
        (2, 77),
    ]
    tables_after = warehouse.release().tables
    assert set(tables_before["fct_trips"].folders) < set(
        tables_after["fct_trips"].folders
    )
    assert tables_before["dim_date"] == tables_after["dim_date"]


def test_register_adds_published_tables_to_catalog(spark, warehouse, out):
    initial_version = warehouse.write("numbers", spark.range(1))
    warehouse.write("numbers", spark.range(5, 9))
    warehouse.publish(
        [warehouse.write("numbers", spark.range(1, 2)).appended_to(initial_version)]
    )
    spark.sql(f"CREATE DATABASE dashboards LOCATION '{out}/database'")
    main(["register", "--warehouse", warehouse.root, "dashboards"])
    assert collect_sorted(spark.newSession().table("dashboards.numbers")) == [
        (0,),
        (1,),
    ]


def test_follow_streams_landed_files(spark, tmp_path, out, capsys):
    path_args = [
        "--source",
        write_source(tmp_path, [trip(total_amount=12.75)]),
        "--out",
        out,
    ]
    main(["run", "land_monthly_files", *path_args, "--years", "2023", "--months", "12"])
    assert "raw/green_tripdata/2023/12" in capsys.readouterr().out
    main(["follow", "monthly_revenue", *path_args])
    main(
        [
            "sql",
            "--warehouse",
            f"{out}/streams/monthly_revenue",
            "TABLE monthly_revenue",
        ]
    )
    assert "12.75" in capsys.readouterr().out
