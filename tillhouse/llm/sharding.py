"""Sharding stratified by source, using proportional interleaving.

Rows are ordered by a seeded hash and ranked within their source. Dividing each rank by the source's
size distributes every source evenly between 0 and 1. Once sorted by that fraction, any contiguous
range of rows has the corpus's source distribution. Shards are equal-sized ranges, so each shard,
and each batch read from it, has that distribution too.

Both rankings use range partitioning, so no task holds an entire source or shard. Only built-in
Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import get_unique_column_name
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.sources.filesystem import Location
from tillhouse.workspace import stash

ROWS_PER_PART = 100_000


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's zero-based `shard` and its zero-based, gapless `slot` within that shard.

    Shard sizes differ by at most one row; with fewer rows than shards, some shards are empty. The
    result depends only on the rows and the `seed`, not on input order or partitioning. A null
    `source` forms its own stratum. Rows with an equal or null `doc_id` are ordered by content, and
    duplicate rows each get a slot. Empty input returns no rows.

    Existing `shard` and `slot` columns are replaced. All other columns are shuffled by both
    rankings, so pass narrow rows, or use `write_shards`, which ranks only the keys.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    df = docs.drop("shard", "slot")
    hashed_df = stash(
        df.select(
            F.struct("*").alias("row"),
            F.xxhash64(F.isnull("source"), "source").alias("stratum"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
            F.xxhash64(_serialize_row()).alias("content"),
        )
    )
    # Give each source its own offset; otherwise all tiny sources would land in the middle shard.
    source_offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 32) / 2**32
    fractional_rank = (F.col("row_no") - 1 + source_offset) / F.col("group_rows")
    ranked_df = add_row_numbers(hashed_df, ["stratum"], ["draw", "content"]).select(
        "row", "stratum", fractional_rank.alias("fraction")
    )
    sharded_df = add_row_numbers(ranked_df, [], ["fraction", "stratum"]).withColumn(
        "shard", F.expr(f"int((row_no - 1) * {shards} DIV group_rows)")
    )
    shard_start = F.expr(f"(shard * group_rows + {shards - 1}) DIV {shards}")
    return sharded_df.select(
        "row.*", "shard", (F.col("row_no") - 1 - shard_start).alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Write `docs` as Parquet under `path/shard=N/part=M`, one file per part, sorted by `slot`.

    Rows are assigned by `assign_shards`. Each part holds `rows_per_part` consecutive slots, so many
    tasks can write one shard in parallel. A rerun overwrites the directory, but a directory that
    was not written by a job is rejected. Existing `shard`, `slot` and `part` columns are replaced.
    """
    df = docs.drop("shard", "slot", "part")
    join_key = get_unique_column_name(df, "digest")
    keyed_df = df.withColumn(join_key, F.unhex(F.sha2(_serialize_row(), 256)))
    assignments_df = assign_shards(
        keyed_df.select("doc_id", "source", join_key), shards, seed
    )
    sharded_df = join_dimension(
        assignments_df.select(join_key, "shard", "slot"),
        keyed_df.dropDuplicates([join_key]),
        join_key,
    ).drop(join_key)
    (
        sharded_df.withColumn("part", F.expr(f"slot DIV {rows_per_part}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .option("partitionOverwriteMode", "static")
        .parquet(Location(docs.sparkSession, path).claim(), "overwrite")
    )


def _serialize_row() -> Column:
    """Serialize the entire row as JSON, which supports any column type."""
    micros_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.to_json(
        F.struct("*"),
        {"timestampFormat": f"{micros_format}XXX", "timestampNTZFormat": micros_format},
    )
