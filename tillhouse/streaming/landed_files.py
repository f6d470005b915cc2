"""Incremental ingestion of sales files from the landing zone, deduplicated by file name."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.batches import DEFAULT_BATCHES, split_by_time
from tillhouse.operators.frames import union_all
from tillhouse.plans.ingest.deliveries import read_archived_deliveries
from tillhouse.plans.ingest.loading import with_load_time
from tillhouse.registry import job
from tillhouse.sources.csv_files import REJECTION_COLUMNS, find_headers, scan_csv
from tillhouse.sources.feeds import POS_SALES, SOURCE_FILE, build_string_schema
from tillhouse.sources.filesystem import Location
from tillhouse.sources.landing import FILE_KEY_COLUMNS, LandingZone, file_name_matches
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.running import run_foreach_batch, get_max_batch_bytes
from tillhouse.workspace import stash, create_temp_folder


class SalesLoader:
    """Loads files from a landing zone into a raw sales table in `folder`.

    Sales, rejected lines and processed file names are partitions of one table, so a batch commits
    all three atomically. `overwrite` starts a new table generation and reprocesses all landed files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, overwrite: bool = False
    ) -> None:
        generation = max(Location(spark, folder).child_numbers(), default=0) + overwrite
        self._folder = f"{folder}/{generation}"
        schema = StructType(
            [*POS_SALES.raw_schema, *build_string_schema(*REJECTION_COLUMNS)]
        )
        self._table = VersionedTable(
            spark, f"{self._folder}/rows", F.col("kind"), schema, gather=False
        )

    def rows(self) -> DataFrame:
        """Return the loaded sales with the raw table's columns."""
        return self._table.read(["sale"]).select(*POS_SALES.raw_schema.names)

    def rejected_lines(self) -> DataFrame:
        return self._table.read(["rejected"]).select(*REJECTION_COLUMNS)

    def taken_files(self) -> DataFrame:
        return self._table.read(["taken"]).select("file_name")

    def load_new_files(self, landing: LandingZone) -> None:
        """Load newly landed files whose names match the feed's pattern and are not yet processed.

        Each micro-batch contains a size-limited set of new file parts. Their files are read in
        full, so any remaining parts of those files are skipped in later batches.
        """

        @cache
        def get_landed_parts() -> DataFrame:
            return stash(
                landing.parts(POS_SALES.folder).filter(
                    file_name_matches(POS_SALES.landed_name)
                )
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_files = landing.identify(batch_df).join(
                self.taken_files(), "file_name", "left_anti"
            )
            lines = landing.read_lines(
                get_landed_parts().join(new_files, list(FILE_KEY_COLUMNS), "left_semi")
            )
            headers = find_headers(lines, landing)
            source_path = F.concat(F.lit(f"{POS_SALES.folder}/"), "file_name")
            scan = scan_csv(
                lines, headers.withColumn(SOURCE_FILE, source_path), POS_SALES.columns
            )
            dfs_by_kind = {
                "sale": with_load_time(scan.accepted),
                "rejected": scan.rejected,
                "taken": headers.filter("is_first").select("file_name"),
            }
            tagged_dfs = (
                df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
            )
            self._table.append(union_all(tagged_dfs), batch_id)

        parts_stream = landing.stream_parts(
            POS_SALES.folder, get_max_batch_bytes(landing.spark)
        )
        run_foreach_batch(parts_stream, self._folder, process_batch)


@job
def incremental_sales_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    overwrite: bool = False,
) -> DataFrame:
    """Replay archived sales deliveries in batches, loading only the first delivery of each file.

    With `overwrite`, the table is rebuilt and previously processed files are loaded again.
    """
    output = output or create_temp_folder(spark, "incremental")
    landing = LandingZone(spark, f"{output}/landing")
    loader = SalesLoader(spark, f"{output}/sales_load", overwrite)
    archive = read_archived_deliveries(spark, data_dir, POS_SALES.folder)
    for batch_df in split_by_time(archive, "arrived_at", 1 if overwrite else batches):
        landing.land(batch_df, earliest=True)
        loader.load_new_files(landing)
    file_name = F.substring_index(SOURCE_FILE, "/", -1).alias("file_name")
    return loader.rows().select(file_name, *POS_SALES.columns)
