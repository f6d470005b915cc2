"""Replace previously ingested sales data with corrected, redelivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.operators.frames import union_all
from tillhouse.plans.ingest.deliveries import read_archived_deliveries
from tillhouse.plans.ingest.files import ingest_sales
from tillhouse.registry import job
from tillhouse.sources.feeds import POS_SALES, SOURCE_FILE
from tillhouse.sources.landing import LandingZone, file_name_matches
from tillhouse.sources.name_keys import file_partition_key
from tillhouse.sources.raw_zone import RawZone
from tillhouse.workspace import stash, create_temp_folder

_COUNT_COLUMNS = ("rows_before", "rows_after", "rows_removed", "rows_added")


def replace_sales_files(landing: LandingZone, raw_zone: RawZone) -> DataFrame:
    """Re-ingest the landed sales files and report row count changes for every file with rows.

    Old and new rows are matched one-to-one on all fields, and unmatched rows count as removed or
    added. Only the landed files' rows are compared; other files are just counted.
    """
    manifest = landing.manifest(POS_SALES.folder, POS_SALES.landed_name)
    landed_keys = stash(
        manifest.select(
            file_partition_key(F.expr("replace(file_name, '.csv', '.parquet')"))
        )
    )

    def read_stored_rows(join_type: str) -> DataFrame:
        stored = raw_zone.read_sales_by_month().join(landed_keys, "file", join_type)
        file_name = F.substring_index(SOURCE_FILE, "/", -1)
        return stored.select(file_name.alias("file"), *POS_SALES.columns)

    previous_rows = stash(read_stored_rows("left_semi"))
    ingest_sales(landing, raw_zone)
    flagged_dfs = [
        previous_rows.selectExpr("*", "1 AS before", "0 AS after"),
        read_stored_rows("left_semi").selectExpr("*", "0 AS before", "1 AS after"),
        read_stored_rows("left_anti").selectExpr("file", "1 AS before", "1 AS after"),
    ]
    count_diff = F.col("after") - F.col("before")
    return (
        union_all(flagged_dfs)
        .groupBy("file", *POS_SALES.columns)
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .groupBy(F.expr("replace(file, '.parquet', '.csv')").alias("file_name"))
        .agg(
            total("before").alias("rows_before"),
            total("after").alias("rows_after"),
            total(-count_diff, count_diff < 0).alias("rows_removed"),
            total(count_diff, count_diff > 0).alias("rows_added"),
        )
    )


@job
def replace_redelivered_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each sales file's first delivery, replace it with its latest, and report the changes."""
    output = output or create_temp_folder(spark, "redelivery")
    raw_zone = RawZone(spark, f"{output}/raw_zone")
    archive = read_archived_deliveries(spark, data_dir, POS_SALES.folder)
    delivery_counts = stash(
        archive.groupBy("file_name").agg(
            F.count_distinct("arrived_at").alias("deliveries")
        )
    ).filter(file_name_matches(POS_SALES.landed_name))

    initial_landing = LandingZone(spark, f"{output}/landing")
    initial_landing.land(archive, earliest=True)
    ingest_sales(initial_landing, raw_zone)

    redelivery_landing = LandingZone(spark, f"{output}/redelivered")
    redelivered = archive.join(
        delivery_counts.filter("deliveries > 1"), "file_name", "left_semi"
    )
    redelivery_landing.land(redelivered)
    changes = replace_sales_files(redelivery_landing, raw_zone)
    return delivery_counts.join(changes, "file_name", "left").fillna(0, _COUNT_COLUMNS)
