"""Impact of promotions and list price changes: before-and-after comparisons and a price index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.domain import TRADING_DATE_RANGE, DateRange
from tillhouse.functions.dates import (
    in_date_range,
    is_trading_day,
    month_start,
    count_trading_days,
)
from tillhouse.functions.measures import safe_divide, total, total_units
from tillhouse.operators.frames import not_null, union_all
from tillhouse.operators.intervals import DateBins, explode_days, range_join_on_day
from tillhouse.plans.pricing.shelf import (
    build_list_price_ranges,
    build_promotion_ranges,
)
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.workspace import stash

COMPARISON_DAYS = 28


def compute_promotion_uplift(
    sales: DataFrame, promo_ranges: DataFrame, span: DateRange
) -> DataFrame:
    """Compute each promotion's units per trading day relative to the non-promoted days before it.

    Sales are aggregated per product and day before the range join. Each day then matches at most
    one promotion, plus the baselines of promotions that start in the next four weeks.
    """
    promo_ranges = stash(
        promo_ranges.withColumn("on_promo", F.lit(True)).drop("discount_pct")
    )
    promo_periods = not_null(promo_ranges, "promo_id").drop("on_promo")
    promo_start = F.min("first_day")
    baseline_periods = promo_periods.groupBy("product_id", "promo_id").agg(
        F.date_sub(promo_start, COMPARISON_DAYS).alias("first_day"),
        F.date_sub(promo_start, 1).alias("last_day"),
        F.lit(True).alias("is_baseline"),
    )
    # Include promotion days with no sales so that they are counted.
    promo_days = explode_days(promo_ranges, ["product_id"], "sale_date")
    is_trading = is_trading_day("sale_date")
    daily_sales = (
        union_all(
            [sales.filter(in_date_range("sale_date", span) & is_trading), promo_days]
        )
        .groupBy("product_id", "sale_date")
        .agg(
            total_units().alias("units"),
            F.max("on_promo").isNotNull().alias("on_promo"),
        )
    )
    in_promo_period = F.isnull("is_baseline")
    on_promo = F.col("on_promo")
    first_day = F.min(F.when(in_promo_period, F.col("sale_date")))
    baseline_start = F.greatest(
        F.date_sub(first_day, COMPARISON_DAYS), F.lit(span.start)
    )
    baseline_days = count_trading_days(baseline_start, first_day) - F.count_if(
        ~in_promo_period & on_promo & is_trading
    )
    date_bins = DateBins.of_span(span)
    promo_totals = (
        range_join_on_day(
            daily_sales,
            union_all([promo_periods, baseline_periods]),
            "product_id",
            "sale_date",
            date_bins,
            "inner",
        )
        .groupBy("product_id", "promo_id")
        .agg(
            first_day.alias("first_day"),
            F.count_if(in_promo_period & is_trading).cast("int").alias("promo_days"),
            baseline_days.cast("int").alias("baseline_days"),
            total("units", in_promo_period).alias("promo_units"),
            total("units", ~on_promo).alias("baseline_units"),
        )
    )
    promo_rate = safe_divide(F.col("promo_units"), F.col("promo_days"))
    baseline_rate = safe_divide(F.col("baseline_units"), F.col("baseline_days"))
    return promo_totals.withColumn("uplift", safe_divide(promo_rate, baseline_rate))


def find_list_price_changes(list_prices: DataFrame) -> DataFrame:
    """Find the dates on which a product changes from one positive list price to another.

    `list_prices` holds contiguous ranges, so a product has at most one row per day.
    """
    previous_price = F.lag("list_price_eur").over(
        Window.partitionBy("product_id").orderBy("first_day")
    )
    return list_prices.select(
        "product_id",
        F.col("first_day").alias("change_date"),
        previous_price.alias("old_price_eur"),
        F.col("list_price_eur").alias("new_price_eur"),
    ).filter(
        "old_price_eur > 0 AND new_price_eur > 0 AND old_price_eur <> new_price_eur"
    )


def compare_units_around_changes(
    sales: DataFrame, changes: DataFrame, span: DateRange
) -> DataFrame:
    """Compare units sold before and after each price change, if both periods lie within `span`."""
    comparison_ranges = changes.withColumns(
        {
            "first_day": F.date_sub("change_date", COMPARISON_DAYS),
            "last_day": F.date_add("change_date", COMPARISON_DAYS - 1),
        }
    )
    comparison_ranges = stash(
        comparison_ranges.filter(
            in_date_range("first_day", span) & in_date_range("last_day", span)
        )
    )
    daily_sales = (
        sales.filter(in_date_range("sale_date", span))
        .groupBy("product_id", "sale_date")
        .agg(total_units().alias("units"))
    )
    is_after = F.col("sale_date") >= F.col("change_date")
    matched_sales = range_join_on_day(
        daily_sales,
        comparison_ranges,
        "product_id",
        "sale_date",
        DateBins.of_span(span),
        "inner",
    )
    unit_totals = (
        union_all([matched_sales, comparison_ranges])
        .groupBy(*changes.columns)
        .agg(
            total("units", ~is_after).alias("units_before"),
            total("units", is_after).alias("units_after"),
        )
    )
    # F.log returns null for non-positive input.
    log_units_ratio = F.log(safe_divide(F.col("units_after"), F.col("units_before")))
    log_price_ratio = F.log(safe_divide(F.col("new_price_eur"), F.col("old_price_eur")))
    return unit_totals.withColumn("arc_elasticity", log_units_ratio / log_price_ratio)


def compute_fixed_basket_index(
    sales: DataFrame, products: DataFrame, price_history: DataFrame, span: DateRange
) -> DataFrame:
    """Index first-of-month list prices against initial prices, weighted by total units sold."""
    weights = (
        sales.groupBy("product_id")
        .agg(total_units().alias("weight"))
        .filter("weight > 0")
    )
    eligible_products = products.filter(
        "initial_list_price_eur > 0 AND category IS NOT NULL"
    )
    basket = eligible_products.join(weights, "product_id")
    months = F.sequence(
        month_start("first_day"), "last_day", F.expr("INTERVAL 1 MONTH")
    )
    monthly_prices = (
        build_list_price_ranges(
            basket,
            price_history,
            span,
            ["category", "initial_list_price_eur", "weight"],
        )
        .filter("list_price_eur > 0")
        .withColumn("index_month", F.explode(months))
        .filter("index_month >= first_day")
    )
    weight = F.col("weight").cast("double")
    current_cost, base_cost = (
        F.sum(weight * F.col(price_col))
        for price_col in ("list_price_eur", "initial_list_price_eur")
    )
    return monthly_prices.groupBy("category", "index_month").agg(
        F.count("*").alias("product_count"),
        (100 * current_cost / base_cost).alias("price_index"),
    )


@job
def promotion_uplift(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Compare each promotion's daily units with the product's non-promoted days just before it."""
    staging = Staging.of_folder(spark, data_dir)
    sales = staging.sales("product_id", "sale_date", "units_sold")
    return compute_promotion_uplift(
        sales, build_promotion_ranges(staging.promotions(), span), span
    )


@job
def price_change_impact(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Compute units sold in the four weeks before and after each list price change, and elasticity."""
    staging = Staging.of_folder(spark, data_dir)
    list_prices = build_list_price_ranges(
        staging.products(), staging.price_history(), span
    )
    sales = staging.sales("product_id", "sale_date", "units_sold")
    return compare_units_around_changes(
        sales, find_list_price_changes(list_prices), span
    )


@job
def list_price_index(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Compute the monthly list price index per category, with initial prices as base 100."""
    staging = Staging.of_folder(spark, data_dir)
    sales = staging.sales("product_id", "units_sold")
    return compute_fixed_basket_index(
        sales, staging.current_products(), staging.price_history(), span
    )
