"""Near-duplicate detection using locality-sensitive hashing (LSH) on min-max hash signatures.

Comparing all pairs in an LSH bucket would be quadratic for large duplicate clusters. Instead:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with one pivot per bucket, which connects almost all duplicates.
3. Buckets that still span several connected components are searched exactly for edges between
   those components, so no match within a bucket is missed, regardless of bucket size.

Every edge is verified on full shingle sets, which are built only for nodes that share a bucket.
Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import row_key_expr, get_unique_column_name, drop_rows_by_key
from tillhouse.llm.minmax_hash import compute_band_keys, compute_signatures
from tillhouse.llm.set_links import verify_similar_pairs, find_cross_component_pairs
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.words import (
    NON_WHITESPACE_WORD_PATTERN,
    HashLists,
    sort_and_deduplicate,
    hash_ngrams,
    hash_words,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_dimension, materialize_with_join_hint
from tillhouse.workspace import stash

_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, buckets array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. `percent` is the Jaccard similarity threshold for word shingles.

    A pair with similarity s collides in no band with a probability of about
    `(1 - s ** band_size) ** bands`. With the defaults, this false negative rate is 5 in a million
    at s = 0.8 and drops quickly as s increases.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 6
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> HashLists:
        return sort_and_deduplicate(
            hash_ngrams(
                hash_words(texts, NON_WHITESPACE_WORD_PATTERN), self.shingle_words
            )
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit set fingerprint and LSH bucket per band."""
        sets = self.shingle_sets(texts)
        signatures = compute_signatures(
            sets, math.ceil(self.bands * self.band_size / 2), self.seed
        )
        shingles_per_text = np.split(sets.values, sets.offsets[1:-1])
        columns = {
            "n_shingles": sets.sizes,
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, shingles_per_text), pa.binary()
            ),
            "buckets": compute_band_keys(
                signatures, self.bands, self.band_size
            ).to_arrow(),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the smallest id in the row's connected component. The full text is split on
    ASCII whitespace, with A-Z lowercased. A text shorter than one shingle forms a single shingle.
    A text that is null or has no words matches nothing. The similarity threshold is inclusive.

    Null ids sort last. If several texts in a component share the smallest id, one is kept, and
    duplicate rows get the same result. Empty input returns no rows, and other columns are ignored.
    """
    return _assign_representatives(docs, likeness).selectExpr(
        "doc.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc = keeper AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `group_near_duplicates` group, leaving all columns unchanged.

    Rows with the same id and text are also deduplicated. Only those rows are shuffled to do so.
    """
    grouped = _assign_representatives(docs, likeness).groupBy(
        "doc", F.expr("doc = keeper").alias("kept")
    )
    duplicate_keys_df = stash(grouped.count().filter("NOT kept OR count > 1"))
    unique_df = drop_rows_by_key(docs, duplicate_keys_df.select("doc"))
    key_col = get_unique_column_name(docs, "key")
    repeated_keys_df = duplicate_keys_df.filter("kept").select(
        F.col("doc").alias(key_col)
    )
    if repeated_keys_df.isEmpty():
        return unique_df
    repeated_rows_df = docs.join(
        materialize_with_join_hint(repeated_keys_df), row_key_expr() == F.col(key_col)
    )
    return unique_df.union(repeated_rows_df.dropDuplicates([key_col]).drop(key_col))


def _assign_representatives(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's key (`doc`), `n_shingles` and the smallest key in its group (`keeper`)."""
    sketch_udf = make_text_udf(docs.sparkSession, likeness.sketch, _SKETCH_SCHEMA)
    nested_sketches_df = docs.select(
        row_key_expr().alias("doc"), sketch_udf("text").alias("sketch")
    )
    sketches_df = stash(nested_sketches_df.select("doc", "sketch.*"))
    nodes_df = stash(
        sketches_df.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members_df = _find_shared_buckets(nodes_df)
    candidates_df = materialize_with_join_hint(
        members_df.groupBy("node").agg(F.sum("mates").alias("centrality"))
    )
    shingles_df = _build_shingle_sets(
        docs, nodes_df.join(candidates_df, "node", "left_semi"), likeness
    )

    pivot_edges_df = verify_similar_pairs(
        _build_pivot_pairs(members_df, candidates_df), shingles_df, likeness.percent
    )
    singletons_df = shingles_df.select("node", F.col("node").alias("component"))
    components_df = _merge_components(
        singletons_df, connected_components(pivot_edges_df, "node", "other")
    )

    unresolved_df = shingles_df.join(
        _find_unresolved_nodes(members_df, components_df), "node"
    )
    cross_pairs_df = find_cross_component_pairs(unresolved_df, likeness.percent)
    cross_edges_df = verify_similar_pairs(
        cross_pairs_df, unresolved_df, likeness.percent
    )
    components_df = _merge_components(
        components_df,
        connected_components(cross_edges_df, "component", "other_component"),
    )

    return sketches_df.join(
        _select_representatives(nodes_df, components_df), "fingerprint", "left"
    ).select("doc", "n_shingles", F.coalesce("keeper", "doc").alias("keeper"))


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    """Return each `node` in a shared `bucket`, with the number of other members (`mates`)."""
    members_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    bucket_counts_df = members_df.groupBy("bucket").agg(
        (F.count("*") - 1).alias("mates")
    )
    return stash(
        members_df.join(
            materialize_with_join_hint(bucket_counts_df.filter("mates > 0")), "bucket"
        )
    )


def _build_shingle_sets(
    docs: DataFrame, nodes_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute the `shingles` of each `node` from the text of its first document."""
    shingles_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: likeness.shingle_sets(texts).to_arrow(),
        "array<bigint>",
    )
    node_keys_df = materialize_with_join_hint(nodes_df.select("doc", "node"))
    texts_df = (
        docs.select(row_key_expr().alias("doc"), "text")
        .join(node_keys_df, "doc")
        .dropDuplicates(["node"])
    )
    return stash(texts_df.select("node", shingles_udf("text").alias("shingles")))


def _build_pivot_pairs(members_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Pair each node with the pivots of its buckets.

    A bucket's pivot is the member with the most collisions across all bands. Among edited copies,
    this is the one closest to the original, so it matches most of them and is the pivot of most of
    their buckets.
    """
    by_bucket = members_df.join(candidates_df, "node").groupBy("bucket")
    pivots_df = by_bucket.agg(
        F.max(F.struct("centrality", "node"))["node"].alias("other")
    )
    pairs_df = members_df.join(materialize_with_join_hint(pivots_df), "bucket")
    return pairs_df.filter("node <> other").select("node", "other").distinct()


def _find_unresolved_nodes(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return `node` and `component` for members of buckets that still have unresolved pairs."""
    labeled_df = members_df.filter("mates > 1").join(components_df, "node")
    buckets_df = labeled_df.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved_df = labeled_df.join(
        materialize_with_join_hint(buckets_df.filter("mixed")), "bucket", "left_semi"
    )
    return materialize_with_join_hint(
        unresolved_df.select("node", "component").distinct()
    )


def _merge_components(components_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Relabel each node with the id of its merged component."""
    joined_df = join_dimension(
        components_df, merges_df.toDF("component", "into"), "component", "left"
    )
    return materialize_with_join_hint(
        joined_df.select("node", F.coalesce("into", "component").alias("component"))
    )


def _select_representatives(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Return the representative (`keeper`) for each duplicated or bucket-sharing `fingerprint`."""
    labeled_df = (
        nodes_df.join(components_df, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "fingerprint", "doc", F.coalesce("component", "node").alias("component")
        )
    )
    representatives_df = materialize_with_join_hint(
        labeled_df.groupBy("component").agg(F.min("doc").alias("keeper"))
    )
    return materialize_with_join_hint(
        labeled_df.join(representatives_df, "component").select("fingerprint", "keeper")
    )
