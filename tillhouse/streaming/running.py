"""Helpers for reading raw tables as streams and processing all available micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.batches import DEFAULT_BATCHES
from tillhouse.operators.frames import get_default_partition_count
from tillhouse.plans.staging.layer import Staging
from tillhouse.sources.feeds import Feed
from tillhouse.sources.filesystem import Location
from tillhouse.sources.landing import UNLIMITED_FILE_AGE
from tillhouse.sources.tables import table_path
from tillhouse.workspace import stash

BATCH_BYTES_PER_TASK = 256 << 20

_CHUNKS_PER_TASK = 4
_MIN_CHUNK_BYTES = 256 * 1024
# Whole files never fill a batch exactly, so add headroom to avoid an extra batch for the remainder.
_HEADROOM_FACTOR = 1.2


class SourceRewrittenError(Exception):
    """Raised when rows already ingested from a source table have been modified or deleted."""


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch, which scales with cluster size, not table size."""
    return BATCH_BYTES_PER_TASK * get_default_partition_count(spark)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    inbox: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream a raw table, splitting existing rows into about `batches` batches (more if large).

    A table stored as a folder is streamed in place, including files added later. The file source
    cannot split or tail a single file, so single-file tables are copied to `inbox` first.
    """
    source = Location(spark, table_path(data_dir, feed.table))
    if not source.is_folder():
        _copy_new_rows(spark, source, feed, inbox, batches)
        source = Location(spark, inbox)
    bytes_per_batch = math.ceil(_HEADROOM_FACTOR * source.size_bytes() / batches)
    return spark.readStream.load(
        source.path,
        "parquet",
        feed.raw_schema,
        maxBytesPerTrigger=max(min(bytes_per_batch, get_max_batch_bytes(spark)), 1),
        maxFileAge=UNLIMITED_FILE_AGE,
    )


def _copy_new_rows(
    spark: SparkSession, file: Location, feed: Feed, inbox: str, batches: int
) -> None:
    """Append the rows missing from `inbox`, split into enough files to parallelize each batch."""
    marker_file = Location(
        spark, f"{inbox}/_copied-{file.size_bytes()}-{file.modified_millis()}"
    )
    if marker_file.exists():
        return
    target = Location(spark, Location(spark, inbox).claim())
    df = spark.read.schema(feed.raw_schema).parquet(file.path)
    if target.exists():
        existing_df = spark.read.schema(feed.raw_schema).parquet(target.path)
        if not existing_df.exceptAll(df).isEmpty():
            raise SourceRewrittenError(
                f"Rows of {file.path} have changed or gone; use a new output"
            )
        df = stash(df.exceptAll(existing_df))
    max_chunks = batches * spark.sparkContext.defaultParallelism * _CHUNKS_PER_TASK
    num_chunks = max(batches, min(max_chunks, file.size_bytes() // _MIN_CHUNK_BYTES))
    writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_chunks))
    writer.parquet(target.path, "append")
    marker_file.publish_text("")


def build_streaming_staging(
    spark: SparkSession, data_dir: str, folder: str, batches: int
) -> Staging:
    """Build a staging layer over raw table streams, using `folder` as the job's working folder."""
    return Staging(
        lambda model: model.apply(
            read_table_stream(
                spark,
                data_dir,
                model.feed,
                f"{folder}/inbox/{model.feed.table}",
                batches,
            )
        )
    )


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a batch. Unlike `stash`, this frees the data on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_foreach_batch(
    stream: DataFrame, folder: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call `batch_fn` on each micro-batch since the checkpoint in `folder`, until caught up.

    An interrupted batch is replayed with the same batch ID.
    """
    writer = stream.writeStream.foreachBatch(batch_fn).trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
