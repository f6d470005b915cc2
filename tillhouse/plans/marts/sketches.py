"""Approximate reports built on sketches, whose size stays bounded as sales volume grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import distinct_sketch, row_count
from tillhouse.operators.frames import not_null
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.workspace import resolve_job_folder, overwrite_table

_SKETCH_KEYS = {
    "stores": ("store_id",),
    "products": ("product_id",),
    "pairs": ("store_id", "product_id"),
}
_PERCENTILES = (10, 50, 90)
# The relative rank error of a reported quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build monthly row counts and HLL sketches of stores, products and store-product pairs.

    Only rows with positive `units_sold` are included.
    """
    sketches = (
        distinct_sketch(*columns).alias(name) for name, columns in _SKETCH_KEYS.items()
    )
    return (
        not_null(sales, "sale_date", "store_id", "product_id")
        .filter("units_sold > 0")
        .groupBy(month_start("sale_date").alias("sale_month"))
        .agg(row_count(), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, quarter and year by merging monthly sketches."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _SKETCH_KEYS
    )
    return (
        sketches.withColumn("grain", F.explode(F.lit(["month", "quarter", "year"])))
        .groupBy("grain", F.expr("trunc(sale_month, grain)").alias("period_start"))
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def compute_price_percentiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the min, max and approximate percentiles of unit price per category and month."""
    categories = not_null(products, "category").select("product_id", "category")
    valid_sales = sales.filter("sale_date IS NOT NULL AND unit_price_eur > 0")
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = F.percentile_approx("unit_price_eur", probabilities, _QUANTILE_ACCURACY)
    return (
        join_dimension(valid_sales, categories, "product_id")
        .groupBy("category", month_start("sale_date").alias("sale_month"))
        .agg(
            row_count(),
            F.min("unit_price_eur").alias("min_price_eur"),
            *(
                quantiles[i].alias(f"p{percentile}_eur")
                for i, percentile in enumerate(_PERCENTILES)
            ),
            F.max("unit_price_eur").alias("max_price_eur"),
        )
    )


@job
def approx_monthly_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct stores, products and their pairs with sales per month, quarter and year.

    The monthly sketches are stored in `output/monthly_reach`; all figures come from those alone.
    """
    sales = Staging.of_folder(spark, data_dir).sales(
        "sale_date", "store_id", "product_id", "units_sold"
    )
    path = resolve_job_folder(spark, output, "monthly_reach")
    return estimate_distinct_counts(
        overwrite_table(build_monthly_sketches(sales), path)
    )


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of unit prices per category and month."""
    staging = Staging.of_folder(spark, data_dir)
    sales = staging.sales("sale_date", "product_id", "unit_price_eur")
    return compute_price_percentiles(sales, staging.current_products())
