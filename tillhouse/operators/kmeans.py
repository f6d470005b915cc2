"""Deterministic k-means that never produces an empty cluster.

Each iteration is one aggregation, and only the centroids are collected to the driver. MLlib's
implementation may return fewer clusters than requested, and its result depends on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = list[float]


def k_means(
    points_df: DataFrame,
    id_col: str,
    features: Sequence[str],
    num_clusters: int,
    tolerance: float,
) -> DataFrame:
    """Add each point's `cluster` and its `distance` to the mean of that cluster.

    Produces `num_clusters` clusters, or one per distinct point if there are fewer. Clusters are
    numbered from 1 in order of their smallest `id_col`. No other cluster's mean is closer to a
    point than its own by more than `tolerance`. `points_df` is scanned on every iteration, so it
    should be materialized.
    """
    vectors_df = points_df.withColumn("_point", F.array(*features))
    centroids: list[Centroid] = []
    while True:
        centroids = _seed_centroids(vectors_df, id_col, centroids, num_clusters)
        clusters_df = vectors_df.groupBy(_nearest_centroid(centroids)).agg(
            F.min(id_col), F.array(*map(F.avg, features))
        )
        clusters = sorted(clusters_df.collect(), key=lambda cluster: cluster[1])
        max_shift = max(
            (math.dist(centroids[index], mean) for index, _, mean in clusters),
            default=0.0,
        )
        if len(clusters) == len(centroids) and 2 * max_shift <= tolerance:
            break
        centroids = [mean for _, _, mean in clusters]

    indices = F.lit([index for index, _, _ in clusters]).cast("array<int>")
    cluster_mean = F.get(
        _centroids_literal([mean for _, _, mean in clusters]), F.col("cluster") - 1
    )
    return (
        vectors_df.withColumn(
            "cluster",
            F.array_position(indices, _nearest_centroid(centroids)).cast("int"),
        )
        .withColumn("distance", F.sqrt(_squared_distance(cluster_mean)))
        .drop("_point")
    )


def _seed_centroids(
    vectors_df: DataFrame, id_col: str, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Add missing centroids using k-means++, sampling by a hash of `id_col` for determinism."""
    while len(centroids) < num_clusters:
        weight = F.array_min(_squared_distances(centroids)) if centroids else F.lit(1.0)
        uniform = (
            F.pmod(F.xxhash64(id_col, F.lit(len(centroids))), F.lit(2**30)) + 0.5
        ) / 2**30
        sampling_key = F.struct(weight / -F.log(uniform), id_col)
        (new_centroid,) = (
            vectors_df.filter(weight > 0).agg(F.max_by("_point", sampling_key)).first()
        )
        if new_centroid is None:
            break
        centroids = [*centroids, new_centroid]
    return centroids


def _centroids_literal(centroids: Sequence[Centroid]) -> Column:
    return F.lit(list(centroids)).cast("array<array<double>>")


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("_point", centre, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    return F.transform(_centroids_literal(centroids), _squared_distance)


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
