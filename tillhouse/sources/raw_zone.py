"""The raw zone: landed files converted to a format that is cheap to load, but still untyped.

    master/file=products.parquet/
    sales/year=2024/month=07/file=pos_sales_2024_07.parquet/
    competitor/file=competitor_prices_2024_07.json/
    weather/file=weather_berlin.json/
    rejected/sales/file=pos_sales_2024_07.csv/

Each landed file maps to one partition, and re-ingesting it overwrites only that partition. If the
new version has no rows, the partition holds a single marker row, which the readers here filter out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.csv_files import REJECTION_COLUMNS
from tillhouse.sources.feeds import (
    DOCUMENT,
    POS_SALES,
    SOURCE_FILE,
    Feed,
    build_string_schema,
)
from tillhouse.sources.filesystem import Location
from tillhouse.sources.landing import relative_path
from tillhouse.sources.name_keys import DigestNameIndex, file_partition_key
from tillhouse.workspace import stash

_COMPRESSION_BY_FORMAT = {"parquet": "snappy", "text": "none"}
# An empty string in this column marks an emptied partition. In text format it is a blank line.
_EMPTY_MARKER_COLUMN = "_emptied"


@dataclass(frozen=True)
class RawZone:
    spark: SparkSession
    root: str

    @property
    def names(self) -> DigestNameIndex:
        return DigestNameIndex(self.spark, self.root)

    def replace_files(
        self,
        folder: str,
        df: DataFrame,
        files_df: DataFrame,
        parent_partitions: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the partitions listed in `files_df` with the rows of `df`.

        Both must have the `file` column from `file_partition_key`. `parent_partitions` are columns
        of `df` to partition by above `file`.
        """
        target = Location(self.spark, f"{self.root}/{folder}")
        previous_parts_df = None
        if target.exists():
            previous_parts_df = stash(
                self._parts(target).join(files_df.select("file"), "file", "left_semi")
            )

        def overwrite_partitions(output_df: DataFrame) -> None:
            writer = output_df.write.options(
                compression=_COMPRESSION_BY_FORMAT[file_format],
                partitionOverwriteMode="dynamic",
            )
            writer.save(
                target.path, file_format, "overwrite", [*parent_partitions, "file"]
            )

        overwrite_partitions(df)
        if previous_parts_df is not None:
            # Dynamic overwrite skips partitions with no new rows, leaving stale part files behind.
            stale_parts_df = previous_parts_df.join(
                self._parts(target), "uri", "left_semi"
            )
            partition_values = (
                _extract_partition_value(F.col("uri"), name)
                for name in (*parent_partitions, "file")
            )
            overwrite_partitions(
                stash(
                    stale_parts_df.select(
                        F.lit("").alias(_EMPTY_MARKER_COLUMN), *partition_values
                    ).distinct()
                )
            )

    def changed_files(self, folder: str, stamps_df: DataFrame) -> DataFrame:
        """Return the (`file_name`, `stamp`) rows that are new or changed since last recorded."""
        schema = "file_name string, stamp bigint, noted_at timestamp"
        history_df = self.spark.read.load(
            self._paths(f"_index/stamps/{folder}"), "parquet", schema
        )
        latest_df = history_df.groupBy("file_name").agg(
            F.max_by("stamp", "noted_at").alias("stamp")
        )
        return stamps_df.join(latest_df, ["file_name", "stamp"], "left_anti")

    def note_stamps(self, folder: str, stamps_df: DataFrame) -> None:
        """Record which version (`stamp`) of each file in a landing folder has been ingested."""
        ingested_df = stamps_df.select(
            "file_name", "stamp", F.current_timestamp().alias("noted_at")
        )
        ingested_df.write.parquet(f"{self.root}/_index/stamps/{folder}", "append")

    def replace_rejections(
        self, folder: str, rejections_df: DataFrame, files_df: DataFrame
    ) -> None:
        """Overwrite the rejections for `files_df`. A file-level rejection has no `line_text`."""
        self.replace_files(
            f"rejected/{folder}",
            rejections_df.select(*REJECTION_COLUMNS, file_partition_key("file_name")),
            files_df.select(file_partition_key("file_name")),
        )

    def rejections(self, folder: str) -> DataFrame:
        """Read a landing folder's rejected files and lines: `file_name`, `line_text`, `reason`."""
        df = self._scan(
            f"rejected/{folder}", "parquet", [*REJECTION_COLUMNS, _EMPTY_MARKER_COLUMN]
        )
        return _drop_empty_markers(df)

    def scan_parquet(
        self, folder: str, columns: Sequence[str], path_pattern: str | None = None
    ) -> DataFrame:
        """Recursively read `columns` and `_source_file` from all Parquet files in a folder.

        Columns are matched by name, case-insensitively: extra ones are dropped and missing ones are
        null. Partition discovery is disabled. `path_pattern` is a regex searched for in each file's
        path; non-matching files are not opened. A missing `_source_file` defaults to the file's
        path relative to the zone root.
        """
        read_columns = [*columns, SOURCE_FILE, _EMPTY_MARKER_COLUMN]
        df = _drop_empty_markers(
            self._scan(folder, "parquet", read_columns, pathGlobFilter="*.parquet")
        )
        if path_pattern is not None:
            df = df.filter(_file_uri().rlike(path_pattern))
        fallback_path = relative_path(_file_uri(), Location(self.spark, self.root))
        return df.select(
            *columns, F.coalesce(SOURCE_FILE, fallback_path).alias(SOURCE_FILE)
        )

    def scan_json_documents(self, folder: str) -> DataFrame:
        """Read every document in a folder as `raw_json` and `_source_file`."""
        lines_df = self._scan(folder, "text", ["value"]).filter("value <> ''")
        keyed_df = lines_df.select(
            F.col("value").alias(DOCUMENT),
            _extract_partition_value(_file_uri(), "file"),
        )
        return self.names.resolve(keyed_df, F.col("file"), "name").select(
            DOCUMENT, F.concat(F.lit(f"{folder}/"), "name").alias(SOURCE_FILE)
        )

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's business columns and `_source_file`."""
        if feed.holds_documents:
            return self.scan_json_documents(feed.folder)
        is_shared_folder = feed.folder == "master"
        path_pattern = (
            f"[/=]{feed.stem}[.]parquet(/[^/]+)?$" if is_shared_folder else None
        )
        return self.scan_parquet(feed.folder, feed.columns, path_pattern)

    def read_sales_by_month(self) -> DataFrame:
        """Read ingested sales with their `year` and `month` columns, for partition pruning."""
        schema = build_string_schema(
            *POS_SALES.columns,
            SOURCE_FILE,
            _EMPTY_MARKER_COLUMN,
            "year",
            "month",
            "file",
        )
        paths = self._paths(POS_SALES.folder)
        return _drop_empty_markers(self.spark.read.load(paths, "parquet", schema))

    def _paths(self, folder: str) -> list[str]:
        location = Location(self.spark, f"{self.root}/{folder}")
        return [location.path] if location.exists() else []

    def _scan(
        self, folder: str, file_format: str, columns: Sequence[str], **options: str
    ) -> DataFrame:
        reader = self.spark.read.options(recursiveFileLookup=True, **options)
        return reader.load(
            self._paths(folder), file_format, build_string_schema(*columns)
        )

    def _parts(self, folder: Location) -> DataFrame:
        listing_df = self.spark.read.load(
            folder.path, "binaryFile", recursiveFileLookup=True
        )
        return listing_df.select(
            _file_uri().alias("uri"), _extract_partition_value(_file_uri(), "file")
        )


def _file_uri() -> Column:
    return F.col("_metadata.file_path")


def _extract_partition_value(uri: Column, column: str) -> Column:
    """Extract the value of a partition column from a part file's URI.

    The value is decoded twice because Spark escapes it for the folder name and again for the URI.
    """
    return F.url_decode(
        F.url_decode(F.regexp_extract(uri, f".*/{column}=([^/]+)/", 1))
    ).alias(column)


def _drop_empty_markers(df: DataFrame) -> DataFrame:
    return df.filter(F.isnull(_EMPTY_MARKER_COLUMN)).drop(_EMPTY_MARKER_COLUMN)
