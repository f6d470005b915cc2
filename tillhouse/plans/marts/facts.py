"""Fact tables: sales with cost and margin, and daily category sales joined with weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import CATEGORIES, TRADING_DATE_RANGE, DateRange
from tillhouse.functions.dates import in_date_range, month_start
from tillhouse.functions.measures import total, total_units
from tillhouse.operators.calendar import build_date_spine
from tillhouse.operators.frames import get_partition_count_for_rows, union_all
from tillhouse.operators.joins import join_dimension, is_broadcastable
from tillhouse.operators.ranking import Bucketing
from tillhouse.plans.staging import current
from tillhouse.plans.staging.current import DeduplicationRule
from tillhouse.plans.staging.views import stage_folder
from tillhouse.registry import job
from tillhouse.sources.catalog import Warehouse, resolve_warehouse_root

_MIN_BUCKETS_PER_MONTH = 16
_TASKS_PER_MONTHLY_BUCKET = 4


def enrich_sales_with_margin(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    dimension_rows: int | None = None,
) -> DataFrame:
    """Add product and store attributes, cost and margin to current sales. Unmatched IDs get nulls.

    `dimension_rows` is the row count of the larger of the two dimensions, if known.
    """
    product_dim = products.select("product_id", "category", "brand", "unit_cost_eur")
    store_dim = stores.select("store_id", "region", "store_format")
    with_product = join_dimension(
        sales, product_dim, "product_id", "left", dimension_rows
    )
    return join_dimension(
        with_product, store_dim, "store_id", "left", dimension_rows
    ).selectExpr(
        "sale_date",
        "store_id",
        "product_id",
        "category",
        "brand",
        "region",
        "store_format",
        "units_sold",
        "is_promo",
        "revenue_eur",
        "units_sold * unit_cost_eur AS cost_eur",
        "revenue_eur - units_sold * unit_cost_eur AS margin_eur",
    )


def filter_known_categories(
    sales: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Keep sales of current products in `CATEGORIES`, adding `category` and any `attributes`."""
    known_products = products.filter(F.col("category").isin(*CATEGORIES))
    return join_dimension(
        sales,
        known_products.select("product_id", "category", *attributes),
        "product_id",
    )


def group_by_day_and_category(
    sales: DataFrame, products: DataFrame, span: DateRange
) -> GroupedData:
    """Group sales by each day in `span` and each known category, including those with no sales."""
    spine = build_date_spine(sales.sparkSession, span, "sale_date").withColumn(
        "category", F.explode(F.lit(list(CATEGORIES)))
    )
    category_sales = filter_known_categories(
        sales.filter(in_date_range("sale_date", span)), products
    )
    return union_all([category_sales, spine]).groupBy("sale_date", "category")


def join_sales_with_weather(
    sales: DataFrame, products: DataFrame, weather: DataFrame, span: DateRange
) -> DataFrame:
    """Join daily units and revenue per category with `weather`, which must be unique by date."""
    daily_sales = group_by_day_and_category(sales, products, span).agg(
        total_units().alias("units"), total("revenue_eur").alias("revenue_eur")
    )
    daily_weather = weather.selectExpr(
        "weather_date AS sale_date", "temp_max_c", "temp_min_c", "precipitation_mm"
    )
    return daily_sales.join(daily_weather, "sale_date", "left")


def _build_monthly_bucketing(sales: DataFrame) -> Bucketing:
    """Bucket sales by month and product hash, so that each task writes only a few files."""
    num_partitions = get_partition_count_for_rows(sales.sparkSession, sales.count())
    buckets_per_month = max(
        num_partitions // _TASKS_PER_MONTHLY_BUCKET, _MIN_BUCKETS_PER_MONTH
    )
    return Bucketing(
        num_partitions,
        f"hash(trunc(sale_date, 'month'), pmod(hash(product_id), {buckets_per_month}))",
    )


def _publish_current_views(
    warehouse: Warehouse, data_dir: str, *rules: DeduplicationRule
) -> list[DataFrame]:
    """Publish the staging views and the deduplicated intermediate views built on them."""
    stage_folder(warehouse, data_dir, [rule.model for rule in rules])
    for rule in rules:
        view_name = rule.model.name
        bucketing = (
            _build_monthly_bucketing(warehouse.staging.read(view_name))
            if rule is current.POS_SALES
            else None
        )
        query = rule.sql(warehouse.staging.qualify(view_name), bucketing)
        warehouse.publish_model(rule.name, query)
    return [warehouse.staging.read(rule.name) for rule in rules]


@job
def sales_margin_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the table `marts.sales_margin`: one row per day, store and product, with its margin."""
    warehouse = Warehouse(spark, resolve_warehouse_root(spark, output))
    sales, products, stores = _publish_current_views(
        warehouse, data_dir, current.POS_SALES, current.PRODUCTS, current.STORES
    )
    dimension_rows = max(products.count(), stores.count())
    facts = enrich_sales_with_margin(sales, products, stores, dimension_rows)
    mart = facts.withColumn("sale_month", month_start("sale_date"))
    warehouse.publish_mart(
        "sales_margin", mart, ["sale_month"], gathered=is_broadcastable(dimension_rows)
    )
    return warehouse.marts.read("sales_margin").drop("sale_month")


@job
def weather_sales_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    span: DateRange = TRADING_DATE_RANGE,
) -> DataFrame:
    """Build the table `marts.weather_sales`: daily sales per category, joined with weather."""
    warehouse = Warehouse(spark, resolve_warehouse_root(spark, output))
    inputs = _publish_current_views(
        warehouse, data_dir, current.POS_SALES, current.PRODUCTS, current.WEATHER
    )
    warehouse.publish_mart("weather_sales", join_sales_with_weather(*inputs, span))
    return warehouse.marts.read("weather_sales")
