"""Find products whose competitor quotes are ambiguous because they have shared a barcode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import not_null, union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job


def group_by_shared_barcodes(products: DataFrame) -> DataFrame:
    """Group products into connected components, where a shared barcode forms an edge.

    Each product is linked only to the smallest product ID with the same barcode, so the number of
    edges grows linearly rather than quadratically with the products per barcode.
    """
    product_barcodes = not_null(products, "product_id").select("product_id", "ean")
    barcode_owners = (
        product_barcodes.filter("ean <> ''")
        .groupBy("ean")
        .agg(F.min("product_id").alias("owner"))
    )
    components = connected_components(
        join_dimension(product_barcodes, barcode_owners, "ean"), "product_id", "owner"
    )

    owned_barcodes = barcode_owners.selectExpr("owner AS product_id", "ean")
    members = (
        union_all([product_barcodes.select("product_id"), owned_barcodes])
        .groupBy("product_id")
        .agg(F.count("ean").alias("owned"))
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .withColumn("group_id", F.coalesce("component", "product_id"))
    )
    group_counts = members.groupBy("group_id").agg(
        F.count("*").alias("product_count"), F.sum("owned").alias("ean_count")
    )
    return join_dimension(members, group_counts, "group_id").select(
        "product_id", *group_counts.columns
    )


@job
def product_barcode_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products connected by shared or reassigned barcodes across all loads."""
    return group_by_shared_barcodes(Staging.of_folder(spark, data_dir).products())
