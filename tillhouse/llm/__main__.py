"""Run one of the corpus queries on a data directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("tillhouse.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        is_defined_in_module = query.__module__ == queries.__name__
        if is_defined_in_module and "data_dir" in inspect.signature(query).parameters:
            summary = inspect.getdoc(query).splitlines()[0].replace("%", "%%")
            subparser = subparsers.add_parser(name, help=summary)
            subparser.add_argument(
                "--data", required=True, help="folder with the input tables"
            )
            subparser.add_argument(
                "--save", help="new folder for the result; else it is previewed"
            )
            subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    result_df = args.query(spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
