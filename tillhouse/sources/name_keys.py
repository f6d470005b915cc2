"""Encode file and folder names as partition values that are valid on any file system.

A name's key is its URL-encoded form. If that is too long for a folder name, or Spark would skip it
when listing files, a SHA-256 digest is used instead and the original name is stored in a lookup
table next to the partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.filesystem import Location

# Spark's partition escaping can triple a key's length, and folder names are limited to 255 bytes.
_MAX_KEY_LENGTH = 80
# URL encoding always escapes this character, so a digest cannot collide with an encoded name.
_DIGEST_MARKER = "~"


def encode_name_key(name: Column | str) -> Column:
    digest = F.concat(F.lit(_DIGEST_MARKER), F.sha2(name, 256))
    return F.when(needs_digest(name), digest).otherwise(F.url_encode(name))


def needs_digest(name: Column | str) -> Column:
    encoded = F.url_encode(name)
    return ~F.length(encoded).between(1, _MAX_KEY_LENGTH) | encoded.endswith(
        "._COPYING_"
    )


def file_partition_key(name: Column | str) -> Column:
    """Encode a file name as the `file` partition column."""
    return encode_name_key(name).alias("file")


@dataclass(frozen=True)
class DigestNameIndex:
    """A lookup table of the original names for digest keys used under `root`."""

    spark: SparkSession
    root: str

    def record(self, names_df: DataFrame) -> None:
        """Store the names in a single-column DataFrame that need a digest.

        Call this before using the names as partition keys.
        """
        digest_names_df = names_df.toDF("name").filter(needs_digest("name"))
        if not digest_names_df.isEmpty():
            digest_names_df.distinct().write.parquet(self._table.path, "append")

    def resolve(self, df: DataFrame, key: Column, output_column: str) -> DataFrame:
        """Add `output_column` with the original name for each row's `key`."""
        if not self._table.exists():
            return df.withColumn(output_column, F.url_decode(key))
        names_df = (
            self.spark.read.schema("name string").parquet(self._table.path).distinct()
        )
        lookup_df = names_df.select(
            encode_name_key("name").alias("_key"), F.col("name").alias("_name")
        )
        return (
            df.join(lookup_df, key == F.col("_key"), "left")
            .withColumn(output_column, F.coalesce("_name", F.url_decode(key)))
            .drop("_key", "_name")
        )

    @property
    def _table(self) -> Location:
        return Location(self.spark, f"{self.root}/_index/names")
