"""Estimate store size factors and segment stores by category mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import CATEGORIES
from tillhouse.functions.measures import safe_divide, total, total_units
from tillhouse.operators.frames import not_null
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.kmeans import k_means
from tillhouse.plans.marts.facts import filter_known_categories
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.workspace import stash

SHARE_COLUMNS = {category: f"share_{category.lower()}" for category in CATEGORIES}

# K-means tolerance: how much closer a store may be to another segment's centroid than to its own.
_SEGMENT_TOLERANCE = 0.005
_CHECKPOINT_INTERVAL = 2


def fit_size_factors(sales: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit each store's size relative to the average store, controlling for its assortment.

    Units are modelled as a store factor times a product factor. The two are fitted alternately on
    totals per store and product, so the sales are scanned only once.
    """
    store_product_totals = stash(
        not_null(sales, "store_id", "product_id")
        .filter("units_sold > 0")
        .groupBy("store_id", "product_id")
        .agg(F.count("*").alias("rows"), total_units().alias("units"))
    )
    store_count, product_count = store_product_totals.agg(
        *map(F.count_distinct, ("store_id", "product_id"))
    ).first()

    def fit_scale(scaled_totals: DataFrame, key: str) -> DataFrame:
        return scaled_totals.groupBy(key).agg(
            F.sum("rows").alias("observation_count"),
            F.sum("units").alias("units"),
            F.expr("sum(units) / sum(rows * scale)").alias("scale"),
        )

    def join_scale(scales: DataFrame, key: str, key_count: int) -> DataFrame:
        return join_dimension(
            store_product_totals,
            scales.select(key, "scale"),
            key,
            dimension_rows=key_count,
        )

    scaled = store_product_totals.withColumn("scale", F.lit(1.0))
    for iteration in range(1, num_iterations + 1):
        factors = fit_scale(
            join_scale(fit_scale(scaled, "product_id"), "product_id", product_count),
            "store_id",
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == num_iterations:
            factors = stash(factors)
        scaled = join_scale(factors, "store_id", store_count)
    (mean_scale,) = factors.agg(F.avg("scale")).first()
    return factors.withColumn("size_factor", F.col("scale") / F.lit(mean_scale)).drop(
        "scale"
    )


def compute_category_mix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each known category's share of revenue per store."""
    per_product = (
        sales.filter("store_id IS NOT NULL AND revenue_eur > 0")
        .groupBy("store_id", "product_id")
        .agg(F.sum("revenue_eur").alias("revenue_eur"))
    )
    # Whole cents are exact in floating point, so stores with the same mix get identical shares.
    cents = F.col("revenue_eur") * 100
    shares = (
        safe_divide(total(cents, F.col("category") == category), total(cents)).alias(
            column
        )
        for category, column in SHARE_COLUMNS.items()
    )
    return (
        filter_known_categories(per_product, products).groupBy("store_id").agg(*shares)
    )


def segment_stores(category_mix: DataFrame, segments: int) -> DataFrame:
    """Cluster stores with k-means, adding each store's `segment` and `distance` to its centroid."""
    share_cols = list(SHARE_COLUMNS.values())
    clustered = k_means(
        stash(category_mix), "store_id", share_cols, segments, _SEGMENT_TOLERANCE
    )
    return clustered.withColumnRenamed("cluster", "segment")


@job
def fit_store_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each store's size factor, controlling for demand for the products it carries."""
    staging = Staging.of_folder(spark, data_dir)
    return fit_size_factors(staging.sales("store_id", "product_id", "units_sold"))


@job
def cluster_stores(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """Cluster stores into segments with a similar category mix."""
    staging = Staging.of_folder(spark, data_dir)
    sales = staging.sales("store_id", "product_id", "revenue_eur")
    return segment_stores(
        compute_category_mix(sales, staging.current_products()), segments
    )
