"""Ingest the landing zone into the raw zone: convert CSV to Parquet, validate and copy JSON.

No type casting happens here and no data is silently dropped: anything that is not ingested is
recorded as a rejection.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import documents
from tillhouse.operators.frames import (
    prevent_filter_pushdown,
    apply_projections,
    union_all,
)
from tillhouse.plans.ingest.deliveries import restore_landing
from tillhouse.registry import job
from tillhouse.sources import feeds
from tillhouse.sources.csv_files import find_headers, scan_csv
from tillhouse.sources.feeds import (
    DOCUMENT,
    MASTER_FEEDS,
    SOURCE_FILE,
    Feed,
    get_distinct_columns,
)
from tillhouse.sources.landing import LandingZone, file_name_matches
from tillhouse.sources.name_keys import file_partition_key
from tillhouse.sources.raw_zone import RawZone
from tillhouse.workspace import run_concurrently, stash, create_temp_folder

UNEXPECTED_FOLDER = "unexpected folder"
UNEXPECTED_NAME = "unexpected file name"
COLON_IN_NAME = "colon in file name"
EMPTY_FILE = "empty file"
INVALID_JSON = "invalid JSON"


def ingest_master(
    landing: LandingZone, raw_zone: RawZone, master_feeds: Sequence[Feed] = MASTER_FEEDS
) -> None:
    """Convert the given master feeds' files to Parquet, keeping each file's base name."""
    ingest_folder(landing, raw_zone, master_feeds)


def ingest_sales(
    landing: LandingZone, raw_zone: RawZone, overwrite: bool = True
) -> None:
    """Convert sales files to Parquet, partitioned by year and month."""
    ingest_folder(landing, raw_zone, [feeds.POS_SALES], overwrite)


def ingest_documents(landing: LandingZone, raw_zone: RawZone, feed: Feed) -> None:
    """Copy a feed's valid JSON documents as single-line files, keeping their file names."""
    ingest_folder(landing, raw_zone, [feed])


def ingest_all(landing: LandingZone, raw_zone: RawZone, overwrite: bool = True) -> None:
    """Ingest all four landing folders into the raw zone."""
    feed_groups = [MASTER_FEEDS, *([feed] for feed in feeds.get_feeds_with_masters(()))]
    tasks = [
        partial(ingest_folder, landing, raw_zone, group, overwrite)
        for group in feed_groups
    ]
    run_concurrently(landing.spark, tasks)


def ingest_folder(
    landing: LandingZone,
    raw_zone: RawZone,
    folder_feeds: Sequence[Feed],
    overwrite: bool = True,
) -> None:
    """Ingest the feeds that share a landing folder, replacing each file's previous output.

    Without `overwrite`, a file is read only if it is new, or its size or modification time has
    changed since it was ingested. Misnamed and empty files are rejected without being read, as is
    a plain file with a colon in its name, which Hadoop cannot open.
    """
    feed = folder_feeds[0]
    metadata_hash = F.xxhash64("uri", "size_bytes", "modified_at")
    fingerprint = F.bit_xor(metadata_hash).over(Window.partitionBy("file_name"))
    parts = landing.parts(feed.folder).withColumn("stamp", fingerprint)
    parts = stash(parts if overwrite else raw_zone.changed_files(feed.folder, parts))

    has_valid_name = file_name_matches("|".join(f.landed_name for f in folder_feeds))
    reason = (
        F.when(~has_valid_name, UNEXPECTED_NAME)
        .when(F.substring_index("uri", "/", -1).contains(":"), COLON_IN_NAME)
        .when(F.col("size_bytes") == 0, EMPTY_FILE)
    )
    invalid_files = parts.select("file_name", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
    valid_parts = parts.filter(reason.isNull())
    if feed.holds_documents:
        raw_zone.names.record(valid_parts.select("file_name"))
        file_format, (rows, rejected) = "text", _read_documents(landing, valid_parts)
    else:
        file_format, (rows, rejected) = "parquet", _read_csv(
            landing, valid_parts, folder_feeds
        )

    file_keys = parts.filter(has_valid_name).select(
        file_partition_key(_raw_file_name(feed))
    )
    partition_cols = list(_parent_folders(feed))
    rejections = union_all([rejected, invalid_files.distinct()])
    run_concurrently(
        landing.spark,
        [
            lambda: raw_zone.replace_files(
                feed.folder, rows, file_keys, partition_cols, file_format
            ),
            lambda: raw_zone.replace_rejections(feed.folder, rejections, parts),
        ],
    )
    raw_zone.note_stamps(feed.folder, parts)


def get_all_rejections(landing: LandingZone, raw_zone: RawZone) -> DataFrame:
    """Return the rejections recorded by `ingest_all`, plus landed files in unexpected folders."""
    folders = list(dict.fromkeys(feed.folder for feed in feeds.FEEDS))
    recorded = (
        raw_zone.rejections(name).select(F.lit(name).alias("folder"), "*")
        for name in folders
    )
    unexpected = (
        landing.manifest()
        .filter(~F.col("folder").isin(folders))
        .select("folder", "file_name")
    )
    return union_all(
        [*recorded, unexpected.withColumn("reason", F.lit(UNEXPECTED_FOLDER))]
    )


def source_file_path(feed: Feed) -> Column:
    """Return the raw zone path of the landed file `file_name`, used for lineage."""
    segments = (
        F.concat(F.lit(f"{name}="), value)
        for name, value in _parent_folders(feed).items()
    )
    return F.concat_ws("/", F.lit(feed.folder), *segments, _raw_file_name(feed))


def _parent_folders(feed: Feed) -> dict[str, Column]:
    """Return a file's partition columns. Sales use the month in the file name, not row dates."""
    tokens = F.split(F.col("file_name"), "[_.]")
    return (
        {"year": F.get(tokens, 2), "month": F.get(tokens, 3)}
        if feed == feeds.POS_SALES
        else {}
    )


def _raw_file_name(feed: Feed) -> Column:
    name = F.col("file_name")
    return (
        name
        if feed.holds_documents
        else F.replace(name, F.lit(".csv"), F.lit(".parquet"))
    )


def _read_csv(
    landing: LandingZone, parts: DataFrame, folder_feeds: Sequence[Feed]
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows with lineage and partition columns, and the rejected lines."""
    feed = folder_feeds[0]
    lines = landing.read_lines(parts)
    path_cols = {
        SOURCE_FILE: source_file_path(feed),
        **_parent_folders(feed),
        "file": file_partition_key(_raw_file_name(feed)),
    }
    headers = find_headers(lines, landing).withColumns(path_cols)
    scan = scan_csv(lines, headers, get_distinct_columns(tuple(folder_feeds)))
    return scan.accepted.drop("file_name"), scan.rejected


def _read_documents(
    landing: LandingZone, parts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid documents with their file partition key, and the rejected files."""
    projections = documents.build_parse_projections(
        "text", {}, keep=["file_name", "text"]
    )
    parsed = prevent_filter_pushdown(
        apply_projections(landing.read_documents(parts), projections).drop("document")
    )
    # In valid JSON a line break can only be whitespace, so replacing it leaves values unchanged.
    valid_documents = parsed.filter("is_valid").select(
        file_partition_key("file_name"),
        F.trim(F.regexp_replace("text", r"[\r\n]+", " ")),
    )
    return valid_documents, parsed.filter("NOT is_valid").selectExpr(
        "file_name", "string(NULL) AS line_text", f"'{INVALID_JSON}' AS reason"
    )


def open_zones(
    spark: SparkSession, data_dir: str, output: str | None, folder: str | None = None
) -> tuple[LandingZone, RawZone]:
    """Restore the landing zone under `output` and return it together with the raw zone."""
    output = output or create_temp_folder(spark, "ingest")
    return restore_landing(spark, data_dir, output, folder), RawZone(
        spark, f"{output}/raw_zone"
    )


@job
def ingest_master_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    master_feeds: Sequence[Feed] = MASTER_FEEDS,
) -> DataFrame:
    """Convert the landed master CSV files to Parquet and return the rows written."""
    landing, raw_zone = open_zones(spark, data_dir, output, "master")
    ingest_master(landing, raw_zone, master_feeds)
    columns = get_distinct_columns(tuple(master_feeds))
    written = raw_zone.scan_parquet("master", columns)
    return written.select(F.col(SOURCE_FILE).alias("source_file"), *columns)


@job
def ingest_sales_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the landed sales CSV files to Parquet by year and month; return the rows written."""
    landing, raw_zone = open_zones(spark, data_dir, output, feeds.POS_SALES.folder)
    ingest_sales(landing, raw_zone)
    return raw_zone.read_sales_by_month().select(
        "year",
        "month",
        F.col(SOURCE_FILE).alias("source_file"),
        *feeds.POS_SALES.columns,
    )


@job
def ingest_competitor_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the landed competitor documents to the raw zone and report on each file."""
    feed = feeds.COMPETITOR_PRICES
    landing, raw_zone = open_zones(spark, data_dir, output, feed.folder)
    ingest_documents(landing, raw_zone, feed)
    schema = {"source": documents.RAW_VALUE, "records": [documents.RAW_VALUE]}
    copied = _parse_raw_documents(raw_zone, feed, schema).selectExpr(
        f"{SOURCE_FILE} AS source_file",
        "true AS copied",
        f"{documents.as_string('document.source')} AS feed_source",
        "bigint(array_size(document.records)) AS record_count",
    )
    invalid = (
        raw_zone.rejections(feed.folder)
        .filter(F.col("reason") == INVALID_JSON)
        .selectExpr(
            f"concat('{feed.folder}/', file_name) AS source_file", "false AS copied"
        )
    )
    return union_all([copied, invalid])


@job
def ingest_weather_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the landed weather document to the raw zone and summarize its daily series."""
    landing, raw_zone = open_zones(spark, data_dir, output, feeds.WEATHER.folder)
    ingest_documents(landing, raw_zone, feeds.WEATHER)
    members = F.expr(documents.as_members("document.daily"))
    return (
        _parse_raw_documents(raw_zone, feeds.WEATHER, {"daily": documents.RAW_VALUE})
        .select(F.posexplode(members).alias("place", "member"), SOURCE_FILE)
        .groupBy(F.col("member.key").alias("series"), SOURCE_FILE)
        .agg(F.max_by("member.value", "place").alias("content"))
        .withColumn("values", F.expr(documents.as_array("content")))
        .filter("values IS NOT NULL")
        .selectExpr(
            "series",
            "bigint(size(values)) AS value_count",
            "bigint(size(values) - size(array_compact(values))) AS null_count",
            f"{SOURCE_FILE} AS source_file",
        )
    )


@job
def ingest_rejections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List every rejected file and line with its reason, for reporting back to the sender."""
    landing, raw_zone = open_zones(spark, data_dir, output)
    ingest_all(landing, raw_zone)
    return get_all_rejections(landing, raw_zone)


def _parse_raw_documents(
    raw_zone: RawZone, feed: Feed, schema: documents.Shape
) -> DataFrame:
    return apply_projections(
        raw_zone.read(feed),
        documents.build_parse_projections(DOCUMENT, schema, [SOURCE_FILE]),
    )
