"""Incrementally load new and changed deliveries into the append-only raw tables.

A delivery is a file in its feed's landing folder, with its modification time as the arrival time.
It can also be in an `arrived-<epoch microseconds>` subfolder, which allows several pending
deliveries with the same file name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import documents
from tillhouse.operators.batches import DEFAULT_BATCHES, split_by_time
from tillhouse.operators.frames import apply_projections, union_all
from tillhouse.operators.ranking import add_row_numbers_presorted
from tillhouse.plans.ingest.deliveries import read_archived_deliveries
from tillhouse.plans.ingest.files import source_file_path
from tillhouse.plans.staging.models import MODELS
from tillhouse.plans.staging.views import publish_views
from tillhouse.registry import job
from tillhouse.sources.catalog import Warehouse, resolve_warehouse_root
from tillhouse.sources.csv_files import find_headers, scan_csv
from tillhouse.sources.feeds import (
    DOCUMENT,
    LOADED_AT,
    MASTER_FEEDS,
    SOURCE_FILE,
    Feed,
    get_feeds_with_masters,
)
from tillhouse.sources.filesystem import Location
from tillhouse.sources.landing import FILE_KEY_COLUMNS, LandingZone, file_name_matches
from tillhouse.workspace import run_concurrently, stash

LOADED = "loaded"
UNCHANGED = "unchanged"
REJECTED = "rejected"

_ARRIVAL_PREFIX = "/arrived-"
_DELIVERY_KEY = ["source_file", "arrived_at"]
_LEDGER_SCHEMA = "table_name string, source_file string, arrived_at timestamp, digest string, outcome string"


class DeliveryLoader:
    """Incrementally loads a landing zone into a warehouse's raw tables and staging views.

    Each run gets a sequential load ID. It writes its own subfolder of each table, then its ledger
    entries, and finally a commit marker. An interrupted load has no marker, so the next run reuses
    its ID and overwrites the partial output. `overwrite` starts a new generation of the tables and
    reprocesses every delivery in the landing zone.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        master_feeds: Sequence[Feed] = MASTER_FEEDS,
        overwrite: bool = False,
    ) -> None:
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._feeds = get_feeds_with_masters(master_feeds)
        self._models = [model for model in MODELS if model.feed in self._feeds]
        root = Location(
            self._spark, f"{warehouse.raw.root}/{warehouse.raw.name}/appended"
        )
        self._folder = f"{root.path}/{max(root.child_numbers(), default=0) + overwrite}"

    def load_new_deliveries(self, landing: LandingZone) -> None:
        """Load the deliveries that are not yet in the ledger, without opening any other file."""
        new_parts = stash(
            self._offered(landing).join(self.ledger(), _DELIVERY_KEY, "left_anti")
        )
        pending_tables = {
            name for (name,) in new_parts.select("table_name").distinct().collect()
        }
        if not pending_tables:
            return
        load_id = len(self._finished_loads())
        ledger_entries = stash(
            self._with_outcomes(_compute_content_digests(landing, new_parts))
        )
        parts_to_load = new_parts.join(
            ledger_entries.filter(F.col("outcome") == LOADED),
            _DELIVERY_KEY,
            "left_semi",
        )

        def append_feed(feed: Feed) -> None:
            target = Location(self._spark, f"{self._folder}/{feed.table}/{load_id}")
            if feed.table.upper() in pending_tables or target.exists():
                feed_parts = parts_to_load.filter(
                    F.col("table_name") == feed.table.upper()
                )
                rows = self._read(landing, feed, feed_parts, load_id)
                rows.select(*feed.raw_schema.names).write.parquet(
                    target.path, "overwrite"
                )

        run_concurrently(
            self._spark, [partial(append_feed, feed) for feed in self._feeds]
        )
        ledger_entries.write.parquet(f"{self._folder}/ledger/{load_id}", "overwrite")
        Location(self._spark, f"{self._folder}/done/{load_id}").publish_text("")

    def publish(self) -> None:
        """Register the raw tables over the loaded data and publish the documented staging views."""
        raw = self._warehouse.raw.create()
        for feed in self._feeds:
            folder = Location(self._spark, f"{self._folder}/{feed.table}").make_folder()
            raw.attach_table(feed.table, folder, feed.raw_schema, nested=True)
        publish_views(self._warehouse, self._models)

    def ledger(self) -> DataFrame:
        """Return every processed delivery with its content `digest` and `outcome`."""
        paths = [
            f"{self._folder}/ledger/{load_id}" for load_id in self._finished_loads()
        ]
        return self._spark.read.load(paths, "parquet", _LEDGER_SCHEMA)

    def report(self) -> DataFrame:
        """Return each delivery's outcome and its row counts in the raw table and staging view."""
        warehouse = self._warehouse
        raw_dfs = (
            warehouse.source_table(feed).select(SOURCE_FILE, LOADED_AT, F.lit(True))
            for feed in self._feeds
        )
        staged_dfs = (
            warehouse.staging.read(model.name).select(
                "source_file", "loaded_at", F.lit(False)
            )
            for model in self._models
        )
        row_counts = (
            union_all(
                df.toDF(*_DELIVERY_KEY, "is_raw") for df in (*raw_dfs, *staged_dfs)
            )
            .groupBy(*_DELIVERY_KEY)
            .agg(
                F.expr("count_if(is_raw) raw_rows"),
                F.expr("count_if(NOT is_raw) staged_rows"),
            )
        )
        return (
            self.ledger()
            .join(row_counts, _DELIVERY_KEY, "left")
            .select("table_name", *_DELIVERY_KEY, "outcome", "raw_rows", "staged_rows")
            .fillna(0)
        )

    def _finished_loads(self) -> list[int]:
        return Location(self._spark, f"{self._folder}/done").child_numbers()

    def _offered(self, landing: LandingZone) -> DataFrame:
        """List non-empty file parts matching a feed, with target table, lineage and arrival time."""

        def match_feed(feed: Feed) -> Column:
            in_folder = F.col("folder").rlike(
                rf"^{feed.folder}(?:{_ARRIVAL_PREFIX}-?\d+)?\z"
            )
            destination = F.struct(
                F.lit(feed.table.upper()).alias("table_name"),
                source_file_path(feed).alias("source_file"),
                F.lit(feed.holds_documents).alias("is_document"),
            )
            return F.when(in_folder & file_name_matches(feed.landed_name), destination)

        arrival_micros = F.regexp_extract(
            "folder", f"{_ARRIVAL_PREFIX}(.+)", 1
        ).try_cast("long")
        return (
            landing.parts()
            .withColumn("destination", F.coalesce(*map(match_feed, self._feeds)))
            .filter("destination IS NOT NULL AND size_bytes > 0")
            .withColumn(
                "arrived_at",
                F.coalesce(F.timestamp_micros(arrival_micros), "modified_at"),
            )
            .select(
                "uri",
                *FILE_KEY_COLUMNS,
                "part",
                "size_bytes",
                "arrived_at",
                "destination.*",
            )
        )

    def _with_outcomes(self, new_deliveries: DataFrame) -> DataFrame:
        """Set `outcome` by comparing each digest with that of the file's previous valid delivery.

        That delivery's content is the most recently loaded version of the file.
        """
        history = self.ledger().join(new_deliveries, "source_file", "left_semi")
        arrival_window = Window.partitionBy("source_file").orderBy("arrived_at")
        previous_digest = F.last("digest", True).over(
            arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        digest = F.col("digest")
        outcome = F.when(digest.isNull(), REJECTED).when(
            digest == previous_digest, UNCHANGED
        )
        return (
            union_all([new_deliveries, history])
            .withColumns(
                {"is_new": F.isnull("outcome"), "outcome": outcome.otherwise(LOADED)}
            )
            .filter("is_new")
            .drop("is_new")
        )

    def _read(
        self, landing: LandingZone, feed: Feed, parts: DataFrame, load_id: int
    ) -> DataFrame:
        """Read a feed's deliveries with lineage columns, quarantining malformed CSV lines."""
        lineage = parts.select("uri", *_DELIVERY_KEY).toDF(
            "uri", SOURCE_FILE, LOADED_AT
        )
        if feed.holds_documents:
            raw_documents = landing.read_documents(parts).withColumnRenamed(
                "text", DOCUMENT
            )
            return raw_documents.join(lineage, "uri")
        lines = landing.read_lines(parts)
        scan = scan_csv(
            lines, find_headers(lines, landing).join(lineage, "uri"), feed.columns
        )
        scan.rejected.write.parquet(
            f"{self._folder}/rejected/{feed.table}/{load_id}", "overwrite"
        )
        return scan.accepted


def _compute_content_digests(landing: LandingZone, parts: DataFrame) -> DataFrame:
    """Compute a content `digest` for each delivery, or null for invalid JSON.

    A CSV digest combines the file size with two XOR checksums of its numbered lines. It can be
    computed in parallel and does not depend on how the file is divided into parts or input splits.
    """
    keys = ["table_name", *_DELIVERY_KEY]
    json_parts = parts.filter("is_document")
    csv_parts = parts.filter("NOT is_document")
    raw_documents = landing.read_documents(json_parts).join(
        json_parts.select("uri", *keys), "uri"
    )
    json_digests = apply_projections(
        raw_documents, documents.build_parse_projections("text", {}, [*keys, "text"])
    ).select(*keys, F.when(F.col("is_valid"), F.sha2("text", 256)).alias("digest"))

    line_hashes = [
        F.xxhash64(F.lit(seed), "line_text").alias(f"hash{seed}") for seed in (1, 2)
    ]
    # Number the lines within their input split before any join can reorder them.
    part_key = F.xxhash64("uri").alias("part_key")
    hashed_lines = landing.read_lines(csv_parts).select(
        part_key, "split_start", *line_hashes
    )
    numbered_lines = add_row_numbers_presorted(
        hashed_lines, ["part_key"], F.col("split_start")
    )
    delivery_window = Window.partitionBy(*keys)
    row_offset = F.sum("group_rows").over(delivery_window.orderBy("part")) - F.col(
        "group_rows"
    )
    part_offsets = (
        csv_parts.select("*", part_key)
        .join(numbered_lines.select("part_key", "group_rows").distinct(), "part_key")
        .withColumns(
            {"before": row_offset, "size": F.sum("size_bytes").over(delivery_window)}
        )
        .select("part_key", *keys, "before", "size")
    )
    checksums = (
        F.bit_xor(F.xxhash64(F.expr("before + row_no"), f"hash{seed}"))
        for seed in (1, 2)
    )
    csv_digests = (
        numbered_lines.join(part_offsets, "part_key")
        .groupBy(*keys, "size")
        .agg(F.concat_ws("-", "size", *map(F.hex, checksums)).alias("digest"))
    )
    return stash(union_all([json_digests, csv_digests.drop("size")]))


@job
def append_landed_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    master_feeds: Sequence[Feed] = MASTER_FEEDS,
    overwrite: bool = False,
) -> DataFrame:
    """Append new and changed deliveries to the raw tables in batches and report each outcome."""
    output = resolve_warehouse_root(spark, output)
    landing = LandingZone(spark, f"{output}/arrivals")
    loader = DeliveryLoader(
        Warehouse(spark, f"{output}/tables"), master_feeds, overwrite
    )
    subfolder = F.concat(
        "folder", F.lit(_ARRIVAL_PREFIX), F.unix_micros("arrived_at").cast("string")
    )
    for batch in split_by_time(
        read_archived_deliveries(spark, data_dir), "arrived_at", batches
    ):
        landing.land(batch.withColumn("folder", subfolder))
        loader.load_new_deliveries(landing)
    loader.publish()
    return loader.report()
