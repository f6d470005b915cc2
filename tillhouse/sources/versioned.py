"""Versioned Parquet tables with atomic batch commits.

Overwriting files in place loses rows if the job fails midway. Instead, each batch writes to a new
folder and then publishes a small manifest listing the table's active folders and the replaced files
to exclude. Readers use the latest manifest, so they see all of a batch or none of it.

When a partition reaches `FOLDERS_PER_PARTITION` folders, its smaller ones are compacted before the
next batch, so the manifest stays bounded in long-running streams. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from heapq import nsmallest
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import repartition_for_write
from tillhouse.operators.joins import materialize_with_join_hint
from tillhouse.sources.filesystem import Location

ROWS_PER_FILE = 2_000_000
FOLDERS_PER_PARTITION = 32

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
# File paths relative to the table root have the form data/<batch>/<partition>/<name>.
_FILE_DEPTH = 4


@dataclass
class _Manifest:
    version: int = 0
    last_batch: int = -1
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    new_folders: list[str] = field(default_factory=list)
    replaced_files: list[str] = field(default_factory=list)

    def holds(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.last_batch


class VersionedTable:
    """A versioned Parquet table stored at `path`.

    `partition` maps each row to a simple, low-cardinality partition value such as its month.
    `gather` repartitions before writing; disable it if there are too few partitions to cause small
    files. If `schema` is given, the table can be read before its first commit. `rows_per_file`
    limits how much data a merge rewrites for one changed key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        schema: StructType | None = None,
        gather: bool = True,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition = F.lit(_DEFAULT_PARTITION) if partition is None else partition
        self._gather = gather and partition is not None
        self._rows_per_file = rows_per_file
        self._first_schema = None if schema is None else schema.jsonValue()
        self._known_version: int | None = None
        self._own_batches: set[str] = set()

    def exists(self) -> bool:
        return self._version() > 0

    def folders(self) -> dict[str, list[str]]:
        """Return the active folders of each partition, relative to the table root."""
        return self._manifest().folders

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally limited to `partitions`."""
        manifest = self._manifest()
        selected = manifest.folders if partitions is None else partitions
        return self._read(
            manifest, chain(*(manifest.folders.get(name, []) for name in selected))
        )

    def read_last_batch(self) -> DataFrame:
        """Read the rows written by the most recent batch."""
        manifest = self._manifest()
        return self._read(manifest, manifest.new_folders)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df`."""
        values_df = (
            df.select(self._partition.alias("label"))
            .distinct()
            .selectExpr("string(label)")
        )
        return {value for (value,) in values_df.collect()}

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` to the table, unless `batch_id` has already been committed."""
        if not self._manifest().holds(batch_id):
            self._compact()
            self._commit(df, batch_id)

    def replace_partitions(
        self, df: DataFrame, batch_id: int | None = None
    ) -> set[str]:
        """Overwrite the partitions present in `df` and return their partition values."""
        return self._commit(df, batch_id, keep_earlier=False)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert `df` on `keys`, applying `merge_fn` to the new and matching existing rows.

        Without `merge_fn`, new rows replace existing ones. Each key must map to a single partition.
        Matching scans only the key columns of the batch's partitions, and only files that contain
        a matching key are rewritten. Unmatched rows in those files bypass `merge_fn`.
        """
        if self._manifest().holds(batch_id):
            return
        self._compact()
        manifest, keys = self._manifest(), list(keys)
        files, unchanged_df = [], None
        if manifest.folders and (
            overlap := self.partitions_of(df) & manifest.folders.keys()
        ):
            source_keys = df.filter(
                self._partition.cast("string").isin(overlap)
            ).select(*keys)
            target_keys = self.read(overlap).select(*keys, _file().alias("_file"))
            matched_keys = materialize_with_join_hint(
                target_keys.join(source_keys, keys, "left_semi")
            )
            files = [
                file for (file,) in matched_keys.select("_file").distinct().collect()
            ]
            affected_df = self._read(manifest, files)
            unchanged_df = affected_df.join(matched_keys, keys, "left_anti")
            if merge_fn is not None:
                matched_df = affected_df.join(matched_keys, keys, "left_semi")
                df = df.unionByName(matched_df.select(*df.columns))
        merged_df = df if merge_fn is None else merge_fn(df)
        self._commit(
            merged_df.unionByName(unchanged_df) if files else merged_df,
            batch_id,
            replaced=files,
        )

    def superseded(self) -> list[str]:
        """Return the relative paths of folders and files that the latest version no longer uses."""
        manifest = self._manifest()
        active_folders = set(chain(*manifest.folders.values()))
        batch_folders = (f"data/{name}" for name in self._at("data").child_names())
        all_folders = chain(
            *(self._partition_folders(folder).values() for folder in batch_folders)
        )
        return sorted([*(set(all_folders) - active_folders), *manifest.replaced_files])

    def expire(self) -> list[str]:
        """Delete the superseded paths written by this instance and return the remaining ones.

        This invalidates DataFrames read from older versions. Data written by earlier runs is left
        to the storage retention policy.
        """
        remaining_paths = []
        for path in self.superseded():
            if "/".join(path.split("/")[:2]) in self._own_batches:
                self._at(path).remove()
            else:
                remaining_paths.append(path)
        return remaining_paths

    def _compact(self) -> None:
        """Compact the smaller half of the folders in partitions at the limit, in a separate commit."""
        manifest = self._manifest()
        num_to_compact = FOLDERS_PER_PARTITION // 2
        small_folders = [
            folder
            for folders in manifest.folders.values()
            if len(folders) >= FOLDERS_PER_PARTITION
            for folder in nsmallest(
                num_to_compact, folders, key=lambda path: self._at(path).size_bytes()
            )
        ]
        files = [
            f"{folder}/{name}"
            for folder in small_folders
            for name in self._at(folder).child_names()
        ]
        if files:
            self._commit(self._read(manifest, small_folders), None, replaced=files)

    def _commit(
        self,
        df: DataFrame,
        batch_id: int | None,
        keep_earlier: bool = True,
        replaced: Collection[str] = (),
    ) -> set[str]:
        manifest = self._manifest()
        if manifest.holds(batch_id):
            return set()
        if batch_id is not None:
            manifest.last_batch = batch_id
        manifest.version += 1
        manifest.schema = df.schema.jsonValue()

        written_folders = self._write(df, f"data/{manifest.version}-{uuid.uuid4().hex}")
        manifest.new_folders = list(written_folders.values())
        for partition, folder in written_folders.items():
            existing_folders = (
                manifest.folders.get(partition, []) if keep_earlier else []
            )
            manifest.folders[partition] = [*existing_folders, folder]
        self._retire(manifest, replaced)
        self._manifest_file(manifest.version).publish_text(json.dumps(asdict(manifest)))
        return set(written_folders)

    def _retire(self, manifest: _Manifest, files: Collection[str]) -> None:
        """Mark `files` as replaced and drop folders with no active files from the manifest."""
        replaced = {*manifest.replaced_files, *files}
        for folder in set(map(_get_parent_folder, files)):
            if replaced.issuperset(
                f"{folder}/{name}" for name in self._at(folder).child_names()
            ):
                manifest.folders[folder.rpartition("=")[2]].remove(folder)
        active_folders = set(chain(*manifest.folders.values()))
        manifest.replaced_files = sorted(
            file for file in replaced if _get_parent_folder(file) in active_folders
        )

    def _write(self, df: DataFrame, batch_folder: str) -> dict[str, str]:
        """Write `df` to a new batch folder and return the subfolder of each partition."""
        output_df = df.withColumn(_PARTITION_COLUMN, self._partition)
        if self._gather:
            output_df = repartition_for_write(output_df, _PARTITION_COLUMN)
        writer = output_df.write.option("maxRecordsPerFile", self._rows_per_file)
        writer.parquet(self._at(batch_folder).path, partitionBy=_PARTITION_COLUMN)
        self._own_batches.add(batch_folder)
        return self._partition_folders(batch_folder)

    def _partition_folders(self, batch_folder: str) -> dict[str, str]:
        names = (
            name
            for name in self._at(batch_folder).child_names()
            if name.startswith(_PARTITION_COLUMN)
        )
        return {name.partition("=")[2]: f"{batch_folder}/{name}" for name in names}

    def _read(self, manifest: _Manifest, relative_paths: Iterable[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"No batch has been written to {self.path}")
        paths = [f"{self.path}/{relative_path}" for relative_path in relative_paths]
        df = self.spark.read.load(
            paths, "parquet", StructType.fromJson(manifest.schema)
        )
        # Spark prunes on the file path at planning time, so replaced files are never opened.
        return df.filter(~_file().isin(manifest.replaced_files))

    def _manifest(self) -> _Manifest:
        if version := self._version():
            return _Manifest(**json.loads(self._manifest_file(version).read_text()))
        return _Manifest(schema=self._first_schema)

    def _version(self) -> int:
        """Return the latest version, listing manifests once and then probing for newer ones."""
        if self._known_version is None:
            names = (
                name.removesuffix(".json")
                for name in self._at("manifests").child_names()
            )
            self._known_version = max(map(int, filter(str.isdigit, names)), default=0)
        while self._manifest_file(self._known_version + 1).exists():
            self._known_version += 1
        return self._known_version

    def _manifest_file(self, version: int) -> Location:
        return self._at(f"manifests/{version:010d}.json")

    def _at(self, path: str) -> Location:
        return Location(self.spark, f"{self.path}/{path}")


def hash_bucket(column: str, buckets: int = 8) -> Column:
    """Return a hash bucket of `column`, for tables without a natural partition column."""
    return F.pmod(F.xxhash64(column), F.lit(buckets))


def _file() -> Column:
    return F.substring_index("_metadata.file_path", "/", -_FILE_DEPTH)


def _get_parent_folder(file: str) -> str:
    return file.rpartition("/")[0]
