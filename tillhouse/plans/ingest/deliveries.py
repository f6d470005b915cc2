"""Restore a landing zone from the line-level delivery archive and inspect its files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.registry import job
from tillhouse.sources.csv_files import NULL_TOKENS, find_headers, scan_csv_null_tokens
from tillhouse.sources.feeds import POS_SALES
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import read_table
from tillhouse.workspace import overwrite_table, create_temp_folder


def read_archived_deliveries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the lines of all archived deliveries, optionally filtered to one landing folder."""
    deliveries = read_table(spark, data_dir, "landing_lines")
    return (
        deliveries if folder is None else deliveries.filter(F.col("folder") == folder)
    )


def restore_landing(
    spark: SparkSession, data_dir: str, output: str, folder: str | None = None
) -> LandingZone:
    """Write the latest delivery of each archived file under `output/landing`."""
    landing = LandingZone(spark, f"{output}/landing")
    landing.land(read_archived_deliveries(spark, data_dir, folder))
    return landing


@job
def file_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """List the landing zone's files and their sizes; `pattern` is a regex filter on the file name."""
    landing = restore_landing(
        spark, data_dir, output or create_temp_folder(spark, "manifest")
    )
    return landing.manifest(folder, pattern)


@job
def read_csv_null_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read sales CSVs by column position, unescaping doubled quotes and parsing `null_tokens` as null.

    Malformed lines are written to `output/rejected_lines`.
    """
    output = output or create_temp_folder(spark, "positional")
    landing = restore_landing(spark, data_dir, output, POS_SALES.folder)
    csv_files = landing.parts(POS_SALES.folder).filter(
        F.col("file_name").endswith(".csv")
    )
    lines = landing.read_lines(csv_files)
    scan = scan_csv_null_tokens(
        lines, find_headers(lines, landing), POS_SALES.columns, null_tokens
    )
    overwrite_table(scan.rejected, f"{output}/rejected_lines")
    return scan.accepted
