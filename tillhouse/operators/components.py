"""Connected components using the alternating large-star/small-star algorithm.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths
shrink geometrically and the edge count never grows. A node's neighbours are only aggregated and
joined, never collected into an array, so high-degree nodes are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_dimension
from tillhouse.workspace import stash


def connected_components(pairs_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked `node` to its `component`, the smallest node that it is connected to.

    The smallest node of each component is omitted from the `node` column.
    """
    ordered_df = pairs_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges_df = stash(ordered_df.filter("high <> low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = stash(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbour_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    )
    joined_df = join_dimension(edges_df, min_neighbour_df, "low", "left")
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    joined_df = join_dimension(edges_df, min_neighbour_df, "high")
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (F.max("is_high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
