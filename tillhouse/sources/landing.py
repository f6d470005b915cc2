"""The landing zone: source files exactly as delivered, one folder per feed.

Every reader in this module supports both storage layouts:

- a plain file, `sales/pos_sales_2024_07.csv`, as uploaded by a sender;
- consecutive part files, `folder=sales/file=pos_sales_2024_07.csv/part-*`, as written by `land`
  so that no single task has to write an entire large file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote_plus, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import get_default_partition_count, union_all
from tillhouse.sources.filesystem import Location
from tillhouse.sources.name_keys import (
    DigestNameIndex,
    file_partition_key,
    encode_name_key,
    needs_digest,
)
from tillhouse.workspace import stash

# Lower and upper bounds on the default number of lines per part file.
_LINES_PER_PART_RANGE = (20_000, 4_000_000)
# By default, a file stream skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

FILE_KEY_COLUMNS = ("folder", "file_name")
_PART_PATH_PATTERN = r"^folder=([^/]+)/file=([^/]+)/part-([0-9]+)-[^/]+$"


def file_name_matches(pattern: str) -> Column:
    """Return whether `file_name` fully matches the regex `pattern`."""
    return F.col("file_name").rlike(rf"(?s)^(?:{pattern})\z")


def relative_path(uri: Column, root: Location) -> Column:
    """Convert a Spark file URI to a URL-decoded path relative to `root`."""
    encoded_path = F.regexp_replace(
        uri, rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{root.depth()}}}/", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


@dataclass(frozen=True)
class LandingZone:
    """A landing folder. `line_end` is the line separator; other control characters are data."""

    spark: SparkSession
    root: str
    line_end: str = "\n"

    def land(
        self,
        deliveries_df: DataFrame,
        earliest: bool = False,
        lines_per_part: int | None = None,
    ) -> None:
        """Write each file's latest (or `earliest`) delivery from an archive of lines.

        Landing a file again overwrites it. By default, the longest file is split into about one
        part per task. JSON documents stay in a single part, since they can only be parsed whole.
        """
        arrived_at = F.min("arrived_at") if earliest else F.max("arrived_at")
        grouped_by_file = deliveries_df.groupBy(*FILE_KEY_COLUMNS)
        selected_df = stash(
            grouped_by_file.agg(
                arrived_at.alias("arrived_at"), F.max("line_no").alias("lines")
            )
        )
        keyed_df = selected_df.select(
            "*",
            encode_name_key("folder").alias("folder_key"),
            file_partition_key("file_name"),
        )
        lines_df = deliveries_df.join(keyed_df, [*FILE_KEY_COLUMNS, "arrived_at"])

        any_needs_digest = F.max(needs_digest("folder") | needs_digest("file_name"))
        max_line_count, has_digests = selected_df.agg(
            F.zeroifnull(F.max("lines")), any_needs_digest
        ).first()
        if has_digests:
            self._names.record(
                selected_df.select(F.explode(F.array(*FILE_KEY_COLUMNS)))
            )
        min_part_lines, max_part_lines = _LINES_PER_PART_RANGE
        lines_per_part = lines_per_part or min(
            max(
                max_line_count // get_default_partition_count(self.spark),
                min_part_lines,
            ),
            max_part_lines,
        )
        part_index = F.floor((F.col("line_no") - 1) / lines_per_part)
        output_df = lines_df.select(
            F.col("folder_key").alias("folder"),
            "file",
            F.when(F.col("file_name").endswith(".json"), 0)
            .otherwise(part_index)
            .alias("part"),
            "line_no",
            "line_text",
        )
        partition_columns = ("folder", "file")
        max_part_index = max_line_count // lines_per_part
        write_part_files(
            output_df,
            partition_columns,
            max_part_index,
            self.root,
            "dynamic",
            self.line_end,
        )

    def manifest(
        self, folder: str | None = None, pattern: str | None = None
    ) -> DataFrame:
        """Recursively list files and their sizes without opening them.

        `folder` limits the listing to one folder, and `pattern` is a regex for the full file name.
        """
        files_df = self._listing(folder)
        if pattern is not None:
            files_df = files_df.filter(file_name_matches(pattern))
        path = F.concat_ws("/", F.nullif(F.col("folder"), F.lit("")), "file_name")
        total_size = F.sum("size_bytes").alias("size_bytes")
        return files_df.groupBy(*FILE_KEY_COLUMNS, path.alias("path")).agg(total_size)

    def parts(self, folder: str | None = None) -> DataFrame:
        """List the part files of all landed files, or only of those directly in `folder`.

        Each row has `uri`, `size_bytes`, `modified_at` (null for empty files) and the columns added
        by `identify`. Following Spark's convention, plain files whose names start with `_` or `.`
        are treated as in-progress uploads and ignored.
        """
        listing_df = self._listing(folder)
        return (
            listing_df
            if folder is None
            else listing_df.filter(F.col("folder") == folder)
        )

    def read_lines(self, parts_df: DataFrame) -> DataFrame:
        """Read every line of the given part files as `uri`, `split_start` and `line_text`."""
        return self.spark.read.text(
            _get_escaped_part_paths(parts_df), lineSep=self.line_end
        ).select(
            _file_uri(),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )

    def read_documents(self, parts_df: DataFrame) -> DataFrame:
        """Read each given part file as a single row of `uri`, `file_name` and `text`."""
        whole_text_df = self.spark.read.text(
            _get_escaped_part_paths(parts_df), wholetext=True
        )
        documents_df = whole_text_df.select(_file_uri(), F.col("value").alias("text"))
        return self.identify(documents_df).select("uri", "file_name", "text")

    def stream_parts(self, folder: str, max_bytes_per_trigger: int) -> DataFrame:
        """Stream the `uri` of each part file that lands in `folder`, regardless of file age."""
        return self.spark.readStream.load(
            f"{self.root}/{{{','.join(_get_folder_name_variants(folder))}}}",
            "binaryFile",
            "path string, modificationTime timestamp, length bigint, content binary",
            maxBytesPerTrigger=max_bytes_per_trigger,
            maxFileAge=UNLIMITED_FILE_AGE,
            recursiveFileLookup=True,
        ).select(_file_uri())

    def identify(self, df: DataFrame) -> DataFrame:
        """Add `folder`, `file_name` and `part` columns parsed from each row's `uri`."""
        path = F.col("_path")
        is_part_file = path.rlike(_PART_PATH_PATTERN)
        root = Location(self.spark, self.root)
        df = df.withColumn("_path", relative_path(F.col("uri"), root))
        for group_index, column in enumerate(FILE_KEY_COLUMNS, start=1):
            key = F.url_decode(F.regexp_extract(path, _PART_PATH_PATTERN, group_index))
            df = self._names.resolve(df, F.when(is_part_file, key), column)
        part_number = F.regexp_extract(path, _PART_PATH_PATTERN, 3).cast("long")
        return df.withColumns(
            {
                "folder": F.coalesce("folder", F.regexp_extract(path, "(?s)^(.*)/", 1)),
                "file_name": F.coalesce("file_name", F.substring_index(path, "/", -1)),
                "part": F.when(is_part_file, part_number).otherwise(0),
            }
        ).drop("_path")

    @property
    def _names(self) -> DigestNameIndex:
        return DigestNameIndex(self.spark, self.root)

    def _listing(self, folder: str | None) -> DataFrame:
        paths = self._existing_paths(folder)
        scan_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        non_empty_files_df = scan_df.select(_file_uri(), "length", "modificationTime")
        # The scan skips empty files, so get the complete list from `inputFiles()`.
        jvm = self.spark._jvm
        input_files_ds = self.spark._jsparkSession.createDataset(
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                scan_df._jdf.inputFiles()
            ),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        normalized_uri = F.regexp_replace("value", "^([^/]+):///", "$1:/").alias("uri")
        all_files_df = DataFrame(input_files_ds.toDF(), self.spark).select(
            normalized_uri
        )
        size_bytes = F.coalesce(F.max("length"), F.lit(0)).alias("size_bytes")
        modified_at = F.max("modificationTime").alias("modified_at")
        return self.identify(
            union_all([non_empty_files_df, all_files_df])
            .groupBy("uri")
            .agg(size_bytes, modified_at)
        )

    def _existing_paths(self, folder: str | None) -> list[str]:
        """Return the existing paths for `folder`, or the root path if `folder` is None.

        A feed's folder may be missing until its first delivery, but the root must exist.
        """
        if not Location(self.spark, self.root).exists():
            raise FileNotFoundError(f"There is no landing zone at {self.root}")
        folder_names = [""] if folder is None else _get_folder_name_variants(folder)
        locations = (
            Location(self.spark, f"{self.root}/{name}") for name in folder_names
        )
        return [location.path for location in locations if location.exists()]


def write_part_files(
    lines_df: DataFrame,
    partition_columns: Sequence[str],
    max_part_index: int,
    path: str,
    overwrite_mode: str,
    line_end: str = "\n",
) -> None:
    """Write `line_text` in `line_no` order, partitioned by `partition_columns`.

    Each `part`, from 0 to `max_part_index`, becomes a part file. Concatenated in name order, they
    form the full file. `overwrite_mode` is `dynamic` to keep other files under `path`, or `static`.
    """
    # Assign a file's parts to consecutive partitions, as Spark names part files by partition ID.
    num_partitions = get_default_partition_count(lines_df.sparkSession)
    partition_id = F.pmod(
        F.xxhash64(*partition_columns), F.lit(num_partitions)
    ) + F.col("part")
    (
        lines_df.repartitionById(
            num_partitions + max_part_index, partition_id.cast("int")
        )
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.mode("overwrite")
        .options(partitionOverwriteMode=overwrite_mode, maxRecordsPerFile=0)
        .partitionBy(*partition_columns)
        .text(path, lineSep=line_end)
    )


def _get_folder_name_variants(folder: str) -> list[str]:
    return [folder, f"folder={quote_plus(folder).replace('%', '%25')}"]


def _file_uri() -> Column:
    return F.col("_metadata.file_path").alias("uri")


def _get_escaped_part_paths(parts_df: DataFrame) -> list[str]:
    """Return the paths of non-empty part files, escaped so Spark does not treat them as globs."""
    uris = parts_df.filter("size_bytes > 0").select("uri").collect()
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for (uri,) in uris]
