"""Plan the transfer of source files to the landing zone, based on a storage inventory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import map_lookup, total
from tillhouse.functions.text import format_bytes
from tillhouse.operators.frames import union_all
from tillhouse.registry import job
from tillhouse.sources.tables import read_table

log = logging.getLogger(__name__)

# Maps each source folder to the extension of the files to transfer from it.
TRANSFERRED_EXTENSIONS = {"master": ".csv", "sales": ".csv", "competitor": ".json"}

_FILE_KEY = ["folder", "file_name"]


def find_files_to_copy(
    source: DataFrame, landed: DataFrame, overwrite: bool = False
) -> DataFrame:
    """Return the eligible source files not yet in the landing zone, or all with `overwrite`.

    Both listings have `folder`, `file_name` and `size_bytes` columns. Files are matched on folder
    and name only.
    """
    eligible = _offered(source)
    pending = eligible if overwrite else eligible.join(landed, _FILE_KEY, "left_anti")
    return pending.select(
        F.concat_ws("/", *_FILE_KEY).alias("path"),
        "size_bytes",
        format_bytes(F.col("size_bytes")).alias("size_text"),
    )


def warn_about_empty_folders(source: DataFrame) -> None:
    non_empty_folders = {
        folder for (folder,) in _offered(source).select("folder").distinct().collect()
    }
    for folder in TRANSFERRED_EXTENSIONS:
        if folder not in non_empty_folders:
            log.warning("The source folder %s has no files to transfer", folder)


def summarize_transfer(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Count files copied and skipped and bytes copied, per folder and overall.

    Results are reported both with and without overwriting.
    """
    landed_keys = (
        landed.select(*_FILE_KEY).distinct().withColumn("has_landed", F.lit(True))
    )
    counts = (
        _offered(source)
        .join(landed_keys, _FILE_KEY, "left")
        .groupBy("folder", "has_landed")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    folder_names = F.lit(list(TRANSFERRED_EXTENSIONS))
    all_folders = source.sparkSession.tvf.explode(folder_names).toDF("folder")
    is_copied = F.col("overwrite_mode") | F.col("has_landed").isNull()
    return (
        union_all([counts, all_folders])
        .withColumn("overwrite_mode", F.explode(F.lit([False, True])))
        .withColumn("folder", F.explode(F.array("folder", F.lit("all"))))
        .groupBy("overwrite_mode", "folder")
        .agg(
            total("files", is_copied).alias("files_copied"),
            total("files", ~is_copied).alias("files_skipped"),
            total("bytes", is_copied).alias("bytes_copied"),
        )
        .withColumn("size_text", format_bytes(F.col("bytes_copied")))
    )


def _offered(source: DataFrame) -> DataFrame:
    return source.filter(
        F.col("file_name").endswith(map_lookup("folder", TRANSFERRED_EXTENSIONS))
    )


def _read_file_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    listings = read_table(spark, data_dir, "file_listings")
    return listings.filter("storage_area = 'source'"), listings.filter(
        "storage_area = 'landing'"
    )


@job
def pending_files(
    spark: SparkSession, data_dir: str, overwrite: bool = False
) -> DataFrame:
    """List the source files that have not been copied to the landing zone yet."""
    source, landed = _read_file_listings(spark, data_dir)
    warn_about_empty_folders(source)
    return find_files_to_copy(source, landed, overwrite)


@job
def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what a transfer would copy and skip, with and without overwriting."""
    return summarize_transfer(*_read_file_listings(spark, data_dir))
