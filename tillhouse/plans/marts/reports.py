"""Standard sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.domain import TRADING_DATE_RANGE, DateRange
from tillhouse.functions.dates import month_start, weekday_factor
from tillhouse.functions.measures import (
    sum_subtotals,
    safe_divide,
    row_count,
    total,
    total_units,
)
from tillhouse.operators.calendar import GRAINS, calendar
from tillhouse.operators.frames import not_null, union_all
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.marts.facts import enrich_sales_with_margin
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.workspace import stash


def compute_calendar_totals(sales: DataFrame, span: DateRange) -> DataFrame:
    """Aggregate sales per day, week and month in `span`, and sum each period's weekday factors."""
    daily_sales = sales.groupBy("sale_date").agg(
        row_count(),
        total_units().alias("units"),
        total("revenue_eur").alias("revenue_eur"),
    )
    periods = union_all(calendar(sales.sparkSession, span, grain) for grain in GRAINS)
    weight = F.sum(weekday_factor("sale_date").cast("decimal(5,2)")).cast(
        "decimal(5,2)"
    )
    return (
        periods.withColumn(
            "sale_date", F.explode(F.sequence("period_start", "period_end"))
        )
        .join(daily_sales, "sale_date", "left")
        .groupBy(*periods.columns)
        .agg(
            weight.alias("weekday_weight"),
            *sum_subtotals(daily_sales, "row_count", "units", "revenue_eur"),
        )
    )


def build_margin_cube(margins: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of month, category and region.

    `total_level` is the grouping ID: 4 if month is rolled up, plus 2 for category and 1 for region.
    Sales are pre-aggregated before the cube to avoid expanding every sales row eightfold.
    """
    dimensions = ("sale_month", "category", "region")
    base_totals = (
        margins.withColumn("sale_month", month_start("sale_date"))
        .groupBy(*dimensions)
        .agg(
            row_count(),
            total_units().alias("units"),
            total("revenue_eur").alias("revenue_eur"),
            total("margin_eur").alias("margin_eur"),
        )
    )
    measures = sum_subtotals(
        base_totals, "row_count", "units", "revenue_eur", "margin_eur"
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"), *measures
    )
    return cube.select("total_level", *base_totals.columns)


def compute_monthly_revenue(sales: DataFrame, key: str) -> DataFrame:
    """Sum `revenue_eur` per `key` and `sale_month`, excluding rows with null revenue."""
    return (
        not_null(sales, "revenue_eur")
        .groupBy(key, month_start("sale_date").alias("sale_month"))
        .agg(F.sum("revenue_eur").alias("revenue_eur"))
    )


def rank_best_sellers(sales: DataFrame, products: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` products by revenue per month and category, with revenue share."""
    group_cols = ["sale_month", "category"]
    categories = not_null(products, "category").select("product_id", "category")
    revenue = stash(
        compute_monthly_revenue(sales, "product_id").join(categories, "product_id")
    )
    category_totals = revenue.groupBy(*group_cols).agg(
        F.sum("revenue_eur").alias("category_revenue")
    )
    order_by = [F.desc("revenue_eur"), F.asc("product_id")]
    share = safe_divide(F.col("revenue_eur"), F.col("category_revenue"))
    return (
        top_n_per_group(revenue, group_cols, order_by, limit, "revenue_rank")
        .join(category_totals, group_cols)
        .select(
            *group_cols,
            "revenue_rank",
            "product_id",
            "revenue_eur",
            share.alias("revenue_share"),
        )
    )


def compute_same_store_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each region's year-over-year revenue ratio for stores trading in both months.

    Only stores that had opened by the start of the prior-year month are included.
    """
    yoy_window = Window.partitionBy("store_id", F.month("sale_month")).orderBy(
        F.year("sale_month")
    )
    prior_year_revenue = F.max("revenue_eur").over(yoy_window.rangeBetween(-1, -1))
    comparable = (
        compute_monthly_revenue(sales, "store_id")
        .join(stores.select("store_id", "region", "opened_date"), "store_id")
        .withColumn("prior_revenue_eur", prior_year_revenue)
        .filter("opened_date <= add_months(sale_month, -12)")
    )
    return (
        not_null(comparable, "region", "prior_revenue_eur")
        .groupBy("region", "sale_month")
        .agg(
            F.count("*").alias("store_count"),
            *sum_subtotals(comparable, "revenue_eur", "prior_revenue_eur"),
        )
        .withColumn(
            "growth_ratio",
            safe_divide(F.col("revenue_eur"), F.col("prior_revenue_eur")),
        )
    )


@job
def sales_calendar(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Report sales for every day, week and month, without gaps, with each one's weekday weight."""
    sales = Staging.of_folder(spark, data_dir).sales(
        "sale_date", "units_sold", "revenue_eur"
    )
    return compute_calendar_totals(sales, span)


@job
def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, revenue and margin by month, category and region, with all subtotals."""
    staging = Staging.of_folder(spark, data_dir)
    products = staging.current_products()
    stores = staging.current_stores()
    return build_margin_cube(
        enrich_sales_with_margin(staging.current_sales(), products, stores)
    )


@job
def top_products(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Report the top products by revenue for each category and month."""
    staging = Staging.of_folder(spark, data_dir)
    return rank_best_sellers(staging.current_sales(), staging.current_products(), limit)


@job
def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's year-over-year revenue growth, excluding new stores."""
    staging = Staging.of_folder(spark, data_dir)
    return compute_same_store_growth(staging.current_sales(), staging.current_stores())
