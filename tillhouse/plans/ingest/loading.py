"""Load raw tables from the raw zone, and run the pipeline from landed files to tested views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import map_lookup, row_count
from tillhouse.operators.frames import union_all
from tillhouse.plans.ingest.files import ingest_all, ingest_sales, open_zones
from tillhouse.plans.quality.data_tests import SUITE, run_suite
from tillhouse.plans.quality.reconcile import count_table_rows, reconcile_counts
from tillhouse.plans.staging import models
from tillhouse.plans.staging.layer import Staging
from tillhouse.plans.staging.views import publish_views
from tillhouse.registry import job
from tillhouse.sources.catalog import Warehouse, resolve_warehouse_root
from tillhouse.sources.feeds import FEEDS, LOADED_AT, POS_SALES, SOURCE_FILE, Feed
from tillhouse.sources.filesystem import Location
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw_zone import RawZone
from tillhouse.sources.tables import create_empty_df
from tillhouse.workspace import run_concurrently

_MONTH_PARTITION_PATTERN = r"/year=\d{4}/month=\d\d/"
_UNKNOWN_MONTH = "unfiled"


def create_raw_table(warehouse: Warehouse, feed: Feed) -> None:
    """Create an empty raw table for a feed, replacing any existing one."""
    warehouse.raw.create().publish_table(
        feed.table, create_empty_df(warehouse.spark, feed.raw_schema)
    )


def with_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the load timestamp lineage column, defaulting to the time the load starts."""
    load_time = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    return df.withColumn(LOADED_AT, load_time)


def load_feed(
    raw_zone: RawZone,
    warehouse: Warehouse,
    feed: Feed,
    loaded_at: datetime | None = None,
) -> None:
    """Append a feed's files to its raw table: Parquet by column name, JSON as whole documents."""
    df = with_load_time(raw_zone.read(feed), loaded_at).select(*feed.raw_schema.names)
    df.write.insertInto(warehouse.raw.qualify(feed.table))


def reload_feeds(
    raw_zone: RawZone, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Rebuild raw tables from the raw zone. Each is recreated empty, so reruns are idempotent."""

    def reload_feed(feed: Feed) -> None:
        create_raw_table(warehouse, feed)
        load_feed(raw_zone, warehouse, feed)

    warehouse.raw.create()
    run_concurrently(warehouse.spark, [partial(reload_feed, feed) for feed in feeds])


def load_sales_months(
    raw_zone: RawZone, warehouse: Warehouse, overwrite: bool = False
) -> None:
    """Sync the raw sales table, which is partitioned by source file month, with the raw zone.

    Only months that changed in the raw zone since they were loaded are written, or all of them with
    `overwrite`. Each partition is overwritten in full, so reruns are idempotent.
    """
    spark = warehouse.spark
    raw = warehouse.raw.create()
    table = Location(spark, f"{raw.root}/{raw.name}/{POS_SALES.table}_by_month")

    def write_partitions(path_pattern: str | None, overwrite_mode: str) -> DataFrame:
        sales = with_load_time(
            raw_zone.scan_parquet(POS_SALES.folder, POS_SALES.columns, path_pattern)
        )
        with_month = sales.withColumn("filed", _partition_month(F.col(SOURCE_FILE)))
        writer = with_month.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(table.claim(), "overwrite", "filed")
        return with_month

    if overwrite or not table.exists():
        write_partitions(None, "static")
    elif months := _find_months_to_load(raw_zone, table):
        written = write_partitions(
            "|".join(map(_month_partition_path, months)), "dynamic"
        )
        # Dynamic overwrite skips months that are now empty, so clear their stale rows explicitly.
        for month in months - {
            month for (month,) in written.select("filed").distinct().collect()
        }:
            empty_df = create_empty_df(spark, POS_SALES.raw_schema)
            empty_df.write.parquet(f"{table.path}/filed={month}", "overwrite")
    raw.attach_table(POS_SALES.table, table.path, POS_SALES.raw_schema, nested=True)


def _find_months_to_load(raw_zone: RawZone, table: Location) -> set[str]:
    """Return months never loaded, or with a raw zone file modified at or after their last load."""
    source = Location(raw_zone.spark, f"{raw_zone.root}/{POS_SALES.folder}")
    reader = raw_zone.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    ingested = reader.load(source.path).groupBy(
        _partition_month(F.col("path")).alias("filed")
    )
    partition = F.regexp_extract("path", "/filed=([^/]+)/[^/]+$", 1).alias("filed")
    loaded = (
        reader.load(table.path)
        .groupBy(partition)
        .agg(F.min("modificationTime").alias("loaded"))
    )
    joined = ingested.agg(F.max("modificationTime").alias("changed")).join(
        loaded, "filed", "left"
    )
    return {
        row.filed
        for row in joined.filter("loaded IS NULL OR changed >= loaded").collect()
    }


def _partition_month(path: Column) -> Column:
    """Extract the year and month from a raw zone path, e.g. `2024-07`."""
    partition_path = F.regexp_substr(path, F.lit(_MONTH_PARTITION_PATTERN))
    year_month = F.concat(
        F.substring(partition_path, 7, 4),
        F.lit("-"),
        F.substring(partition_path, 18, 2),
    )
    return F.coalesce(year_month, F.lit(_UNKNOWN_MONTH))


def _month_partition_path(month: str) -> str:
    if month == _UNKNOWN_MONTH:
        return f"^(?!.*{_MONTH_PARTITION_PATTERN})"
    return "/year={}/month={}/".format(*month.split("-"))


def stage_sales_files(
    landing: LandingZone,
    raw_zone: RawZone,
    warehouse: Warehouse,
    overwrite: bool = False,
) -> DataFrame:
    """Load new and changed sales files into the raw zone and raw table; return the staging view."""
    ingest_sales(landing, raw_zone, overwrite)
    load_sales_months(raw_zone, warehouse, overwrite)
    publish_views(warehouse, [models.POS_SALES])
    return warehouse.staging.read(models.POS_SALES.name)


def build_and_test(
    landing: LandingZone,
    raw_zone: RawZone,
    warehouse: Warehouse,
    overwrite: bool = False,
) -> DataFrame:
    """Ingest, load, reconcile and stage all feeds; return the data test report with row counts.

    Without `overwrite`, only new and changed files are converted and only the affected sales
    months are loaded. Every step is idempotent, so an interrupted run can simply be restarted.
    The run fails if a raw table is missing rows from the raw zone, but not if a data test fails.
    """
    ingest_all(landing, raw_zone, overwrite)
    load_sales_months(raw_zone, warehouse, overwrite)
    reload_feeds(raw_zone, warehouse, [feed for feed in FEEDS if feed != POS_SALES])
    raw_tables = {
        model.name: warehouse.source_table(model.feed) for model in models.MODELS
    }
    raw_counts = reconcile_counts(
        {model.name: raw_zone.read(model.feed) for model in models.MODELS}, raw_tables
    )
    publish_views(warehouse)
    staging = Staging.of_warehouse(warehouse)
    model_counts = count_table_rows(
        {model.name: staging.read(model) for model in models.MODELS}
    )
    return (
        run_suite(staging, SUITE)
        .withColumn("raw_rows", map_lookup("model", raw_counts).cast("long"))
        .join(model_counts.toDF("model", "model_rows"), "model")
    )


def count_non_nulls_per_file(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Count a raw table's rows and non-null values per source file and business column."""
    non_null_counts = (F.count(column).alias(column) for column in feed.columns)
    return (
        warehouse.source_table(feed)
        .groupBy(F.col(SOURCE_FILE).alias("source_file"))
        .agg(row_count(), *non_null_counts)
        .unpivot(
            ["source_file", "row_count"],
            list(feed.columns),
            "column_name",
            "filled_count",
        )
        .select(
            F.lit(feed.table.upper()).alias("table_name"),
            "source_file",
            "column_name",
            "row_count",
            "filled_count",
        )
    )


def _open_zones_and_warehouse(
    spark: SparkSession, data_dir: str, output: str | None, folder: str | None = None
) -> tuple[LandingZone, RawZone, Warehouse]:
    output = resolve_warehouse_root(spark, output)
    return *open_zones(spark, data_dir, output, folder), Warehouse(
        spark, f"{output}/tables"
    )


@job
def load_raw_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the landed files into the seven raw tables; report column completeness per file."""
    landing, raw_zone, warehouse = _open_zones_and_warehouse(spark, data_dir, output)
    ingest_all(landing, raw_zone)
    reload_feeds(raw_zone, warehouse)
    return union_all(count_non_nulls_per_file(warehouse, feed) for feed in FEEDS)


@job
def sales_files_to_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the landed sales CSV files through to staging and return typed rows with revenue."""
    return stage_sales_files(
        *_open_zones_and_warehouse(spark, data_dir, output, POS_SALES.folder)
    )


@job
def landing_to_tested_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline from landed files to staging views, and report each data test."""
    return build_and_test(*_open_zones_and_warehouse(spark, data_dir, output))
