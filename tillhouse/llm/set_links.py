"""Exact Jaccard similarity joins on sets, given as rows of a `node` and its distinct `shingles`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_dimension
from tillhouse.workspace import stash


def verify_similar_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose full sets meet the Jaccard threshold.

    `other` may occur in many pairs. Its set is joined last so that it is never shuffled per pair.
    """
    node_sets_df = join_dimension(pairs_df, sets_df.select("node", "shingles"), "node")
    pair_sets_df = join_dimension(
        node_sets_df, sets_df.selectExpr("node AS other", "shingles AS others"), "other"
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("shingles"), F.size("others"), threshold_pct
    )
    return pair_sets_df.filter(is_similar).select(*pairs_df.columns)


def find_cross_component_pairs(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return all cross-component pairs that may meet the threshold, with few false positives.

    `sets_df` also has a `component` column; the result has `node`, `component`, `other` and
    `other_component`. This is positional prefix filtering (Xiao et al., "Efficient Similarity
    Joins for Near Duplicate Detection", 2008): with shingles ordered rarest first, two sets can be
    similar only if both have enough shingles left from their first common one onward. Sets that
    share only a template are therefore never paired. For each shingle, sets in the most frequent
    component appear only on the lookup side, to avoid self-joining a large cluster of duplicates.
    """
    prefixes_df = stash(_extract_prefix_shingles(sets_df, threshold_pct))
    component_counts_df = prefixes_df.groupBy("shingle", "component").count()
    cross_component_df = (
        component_counts_df.groupBy("shingle")
        .agg(
            F.max(F.struct("count", "component")).alias("most"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
        .select("shingle", F.col("most.component").alias("commonest"))
    )
    postings_df = stash(join_dimension(prefixes_df, cross_component_df, "shingle"))
    lookup_df = postings_df.selectExpr(
        "shingle",
        "node AS other",
        "component AS other_component",
        "size AS other_size",
        "rest AS other_rest",
    )
    max_overlap = F.least("rest", "other_rest")
    return (
        join_dimension(
            postings_df.filter("component <> commonest"), lookup_df, "shingle"
        )
        .filter("other_component = commonest OR other_component < component")
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("size"), F.col("other_size"), threshold_pct
            )
        )
        .select("node", "component", "other", "other_component")
        .distinct()
    )


def _extract_prefix_shingles(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be a similar pair's rarest common one.

    `rest` counts the set's shared shingles from that position onward.
    """
    size = F.size("shingles").alias("size")
    exploded_df = sets_df.select(
        "node", "component", size, F.explode("shingles").alias("shingle")
    )
    shared_shingles_df = (
        exploded_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("size").alias("smallest"))
        .filter("holders > 1")
    )
    rarest_first = F.sort_array(
        F.collect_list(F.struct("holders", "shingle", "smallest"))
    )
    ranked_df = (
        join_dimension(exploded_df, shared_shingles_df, "shingle")
        .groupBy("node", "component", "size")
        .agg(rarest_first.alias("shared"), F.count("*").alias("n_shared"))
        .select("*", F.posexplode("shared").alias("place", "element"))
        .selectExpr(
            "node", "component", "size", "element.*", "n_shared - place AS rest"
        )
    )
    # The other set is at least as large as both the overlap and the smallest set with this shingle.
    min_other_size = F.greatest("rest", "smallest")
    is_candidate = _meets_jaccard_threshold(
        F.col("rest"), F.col("size"), min_other_size, threshold_pct
    )
    return ranked_df.filter(is_candidate).select(
        "shingle", "node", "component", "size", "rest"
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Check that 100 * intersection >= threshold_pct * union, using integer arithmetic."""
    return (100 + threshold_pct) * overlap.cast("long") >= threshold_pct * (
        size.cast("long") + other_size
    )
