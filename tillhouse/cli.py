"""Command-line interface to list jobs, run a job on a data directory, or load a landing zone."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillhouse.domain import DateRange
from tillhouse.plans.ingest.loading import build_and_test
from tillhouse.plans.quality.data_tests import all_passed
from tillhouse.registry import get_all_jobs
from tillhouse.session import build_session
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.feeds import MASTER_FEEDS, Feed
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw_zone import RawZone
from tillhouse.workspace import stash

_JOB_OPTIONS = (
    "output",
    "strict",
    "overwrite",
    "span",
    "batches",
    "master_feeds",
    "parameters",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if args.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(args.local)
    return (
        _run_job_command(spark, args)
        if args.command == "run"
        else _run_load_command(spark, args)
    )


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> int:
    job = get_all_jobs()[args.job]
    job_kwargs = {
        name: value for name in _JOB_OPTIONS if (value := getattr(args, name))
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} has no use for --{name.replace('_', '-')}")
    result_df = job(spark, args.data, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)
    return 0


def _run_load_command(spark: SparkSession, args: argparse.Namespace) -> int:
    landing_zone = LandingZone(spark, args.landing, "\r\n" if args.crlf else "\n")
    warehouse = Warehouse(spark, args.tables, args.raw_schema, args.staging_schema)
    raw_zone = RawZone(spark, args.raw_zone)
    report_df = stash(build_and_test(landing_zone, raw_zone, warehouse, args.overwrite))
    report_df.orderBy("passed", "model", "column_name").show(
        report_df.count(), truncate=False
    )
    return 0 if all_passed(report_df) else 1


def _parse_date_range(text: str) -> DateRange:
    start, end = map(date.fromisoformat, text.split(".."))
    return DateRange(start, end)


def _parse_master_feed(name: str) -> Feed:
    for feed in MASTER_FEEDS:
        if feed.name == name:
            return feed
    raise argparse.ArgumentTypeError(f"{name} is not a master feed")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillhouse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    run_parser = subparsers.add_parser(
        "run", help="run one job on the tables of a data folder"
    )
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the tables and files that the job keeps"
    )
    run_parser.add_argument(
        "--save", help="new folder for the result; without it, a preview is printed"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on bad values or failed tests"
    )
    run_parser.add_argument(
        "--overwrite", action="store_true", help="take files again that were taken"
    )
    run_parser.add_argument(
        "--span",
        type=_parse_date_range,
        metavar="FIRST..LAST",
        help="the days to cover",
    )
    run_parser.add_argument(
        "--batches", type=int, help="how many batches a backlog is cut into"
    )
    run_parser.add_argument(
        "--master-feeds", type=_parse_master_feed, nargs="+", metavar="FEED"
    )
    run_parser.add_argument(
        "--parameters", help="folder with a stored model to score from"
    )

    load_parser = subparsers.add_parser(
        "load", help="ingest, load, stage and test a landing zone"
    )
    load_parser.add_argument(
        "--landing", required=True, help="folder that senders deliver to"
    )
    load_parser.add_argument(
        "--raw-zone", required=True, help="folder for the converted files"
    )
    load_parser.add_argument(
        "--tables", required=True, help="folder for the raw tables"
    )
    load_parser.add_argument("--raw-schema", default="raw")
    load_parser.add_argument("--staging-schema", default="staging")
    load_parser.add_argument(
        "--crlf", action="store_true", help="CSV lines end in CR LF"
    )
    load_parser.add_argument(
        "--overwrite", action="store_true", help="load unchanged files again too"
    )
    return parser
