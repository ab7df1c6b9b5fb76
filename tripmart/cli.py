"""Command-line interface: run a query, query published tables, or stream from the landing area."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tripmart.catalog import all_queries
from tripmart.models.views import TripViews, register_view
from tripmart.plans.refresh import rebuild_landed
from tripmart.plans.star import refresh_reports
from tripmart.plans.zone_editions import apply_edition
from tripmart.session import (
    build_session,
    build_session_for_folder,
    tune_shuffle_partitions,
)
from tripmart.sources.landing import LandingArea
from tripmart.sources.published import open_source
from tripmart.sources.zones import read_zone_file
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming.job import BYTES_PER_BATCH, Arrivals
from tripmart.streaming.star import StarRefresh
from tripmart.streaming.totals import MonthlyRevenue, PeakHours, ZoneHourlyDemand

STREAMS = {
    job.name: job for job in (StarRefresh, MonthlyRevenue, PeakHours, ZoneHourlyDemand)
}

# Query-specific parameters, mapped to their CLI flags and argparse settings.
QUERY_OPTIONS = {
    "out_dir": ("--out", {"help": "folder that keeps the landing area and the tables"}),
    "warehouse": (
        "--warehouse",
        {"help": "read the trips of this published star, not the source"},
    ),
    "database": (
        "--database",
        {"help": "database of the catalog that names the tables"},
    ),
    "resume": (
        "--resume",
        {"action": "store_true", "help": "finish the run that stopped there"},
    ),
    "years": (
        "--years",
        {"type": int, "nargs": "+", "help": "years in which files are expected"},
    ),
    "months": (
        "--months",
        {"type": int, "nargs": "+", "help": "months of those years"},
    ),
    "first_day": (
        "--first-day",
        {"type": date.fromisoformat, "help": "first day to predict"},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(_: argparse.Namespace) -> None:
    """list all queries"""
    for name, query in all_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """run a query on a source folder"""
    query = all_queries()[arguments.query]
    options = {
        name: value for name in QUERY_OPTIONS if (value := getattr(arguments, name))
    }
    query_params = inspect.signature(query).parameters
    unsupported_flags = [
        QUERY_OPTIONS[name][0] for name in options if name not in query_params
    ]
    if unsupported_flags:
        raise SystemExit(f"{arguments.query} takes no {' or '.join(unsupported_flags)}")
    _save_or_show(
        query(build_session_for_folder(arguments.source), arguments.source, **options),
        arguments,
    )


def _rebuild(arguments: argparse.Namespace) -> None:
    """rebuild the star schema and reports from the files currently in the landing area"""
    spark = build_session_for_folder(f"{arguments.out}/landing/raw")
    landing = LandingArea.below(spark, arguments.out)
    warehouse = Warehouse.below(spark, arguments.out)
    rebuild_landed(
        landing, open_source(spark, arguments.source).zone_lookup(), warehouse
    )


def _rezone(arguments: argparse.Namespace) -> None:
    """apply a newer version of the zone lookup to the published star schema"""
    spark = build_session_for_folder(arguments.warehouse)
    apply_edition(
        Warehouse(spark, arguments.warehouse), read_zone_file(spark, arguments.edition)
    )


def _reports(arguments: argparse.Namespace) -> None:
    """rebuild the four reports from the published star schema"""
    refresh_reports(
        Warehouse(build_session_for_folder(arguments.warehouse), arguments.warehouse)
    )


def _sql(arguments: argparse.Namespace) -> None:
    """run Spark SQL over the published tables"""
    warehouse = Warehouse(
        build_session_for_folder(arguments.warehouse), arguments.warehouse
    )
    for name, table in warehouse.load_all(warehouse.release().tables.values()).items():
        register_view(name, table)
    _save_or_show(warehouse.spark.sql(arguments.statement), arguments)


def _register(arguments: argparse.Namespace) -> None:
    """register the published tables in a catalog database, now and after every load"""
    for name in Warehouse(build_session(), arguments.warehouse).register(
        arguments.database
    ):
        print(f"{arguments.database}.{name}")


def _retired(arguments: argparse.Namespace) -> None:
    """list the folders that the published tables no longer use"""
    for folder in Warehouse(build_session(), arguments.warehouse).retired_folders():
        print(folder)


def _follow(arguments: argparse.Namespace) -> None:
    """run a streaming job that updates the star schema or a report as files land"""
    spark = tune_shuffle_partitions(
        build_session(), arguments.batch_bytes or BYTES_PER_BATCH
    )
    landing = LandingArea.below(spark, arguments.out)
    file_stream = Arrivals(landing, bytes_per_batch=arguments.batch_bytes)
    locations = TripViews(spark, arguments.source).locations
    job = STREAMS[arguments.stream].below(arguments.out, file_stream, locations)
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
    else:
        job.catch_up()


def _save_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (
        _list,
        _run,
        _rebuild,
        _rezone,
        _reports,
        _sql,
        _register,
        _retired,
        _follow,
    ):
        parsers[command] = subparsers.add_parser(
            command.__name__[1:], help=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    for command in (_run, _rebuild, _follow):
        parsers[command].add_argument(
            "--source", required=True, help="folder of published files"
        )
    for command in (_rebuild, _follow):
        parsers[command].add_argument(
            "--out", required=True, help="folder with the landing area"
        )
    for command in (_rezone, _reports, _sql, _register, _retired):
        parsers[command].add_argument(
            "--warehouse", required=True, help="such as OUT/warehouse"
        )
    for command in (_run, _sql):
        parsers[command].add_argument(
            "--show", type=int, default=30, help="rows to print"
        )
        parsers[command].add_argument(
            "--save", help="new folder for the whole result instead"
        )

    parsers[_run].add_argument("query", choices=all_queries(), metavar="QUERY")
    for name, (flag, settings) in QUERY_OPTIONS.items():
        parsers[_run].add_argument(flag, dest=name, **settings)
    parsers[_rezone].add_argument("edition", help="CSV file of the lookup")
    parsers[_sql].add_argument("statement")
    parsers[_register].add_argument("database")
    parsers[_follow].add_argument("stream", choices=STREAMS)
    parsers[_follow].add_argument(
        "--every", help='such as "10 minutes"; else catch up and stop'
    )
    parsers[_follow].add_argument(
        "--batch-bytes", type=int, help="default: what suits the stream"
    )
    return parser
