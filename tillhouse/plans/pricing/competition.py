"""Compare our prices with competitor quotes, which are joined to products by barcode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.domain import (
    COMPETITOR_BIASES,
    COMPETITOR_PRICE_FLOOR,
    TRADING_DATE_RANGE,
    DateRange,
)
from tillhouse.functions.dates import month_start, week_start
from tillhouse.functions.measures import safe_divide, row_count, total
from tillhouse.functions.money import PRICE_TYPE, clip_lower, round_cents
from tillhouse.operators.frames import (
    prevent_filter_pushdown,
    not_null,
    repartition_for_explode,
)
from tillhouse.operators.intervals import DateBins, range_join_on_day, resolve_overlaps
from tillhouse.operators.joins import join_dimension, materialize_with_join_hint
from tillhouse.plans.pricing.shelf import (
    build_list_price_ranges,
    build_staged_shelf_prices,
)
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.workspace import stash

# Days a quote stays valid, including the day it was observed, unless a newer one supersedes it.
QUOTE_LIFETIME_DAYS = 14


def compute_benchmark_prices(
    products: DataFrame,
    price_history: DataFrame,
    span: DateRange,
    biases: Mapping[str, float] = COMPETITOR_BIASES,
) -> DataFrame:
    """Compute the expected price per competitor type and product for each Monday.

    Benchmarks are derived from our list price and ignore promotions.
    """
    price_floor = F.lit(COMPETITOR_PRICE_FLOOR).cast(PRICE_TYPE)
    list_price = F.col("list_price_eur").cast("double")
    benchmarks = (
        F.struct(
            F.lit(competitor).alias("competitor"),
            clip_lower(round_cents(list_price * bias), price_floor).alias(
                "benchmark_price_eur"
            ),
        )
        for competitor, bias in biases.items()
    )
    ranges = (
        build_list_price_ranges(products, price_history, span, carry=["ean"])
        .withColumn("first_day", F.next_day(F.date_sub("first_day", 1), "Monday"))
        .filter("first_day <= last_day")
    )
    mondays = F.expr("sequence(first_day, last_day, INTERVAL 7 DAYS)")
    return (
        repartition_for_explode(ranges, "product_id", "first_day")
        .select("*", F.inline(F.array(*benchmarks)))
        .withColumn("observed_at", F.explode(mondays))
        .select("competitor", "product_id", "observed_at", "ean", "benchmark_price_eur")
    )


def compute_price_gaps(
    quotes: DataFrame, products: DataFrame, shelf_prices: DataFrame, span: DateRange
) -> DataFrame:
    """Compare each usable quote with the shelf price of every product that has its barcode."""
    matched_quotes = join_dimension(
        quotes, products.select("ean", "product_id", "category"), "ean"
    )
    prices = materialize_with_join_hint(
        shelf_prices.select("product_id", "first_day", "last_day", "shelf_price_eur")
    )
    our_price = F.col("shelf_price_eur")
    competitor_price = F.col("competitor_price_eur")
    return range_join_on_day(
        matched_quotes, prices, "product_id", "observed_at", DateBins.of_span(span)
    ).select(
        "competitor_name",
        "product_id",
        "category",
        "observed_at",
        "ean",
        competitor_price,
        our_price,
        (our_price - competitor_price).alias("gap_eur"),
        safe_divide(our_price, competitor_price).alias("price_ratio"),
    )


def compute_weekly_price_index(price_gaps: DataFrame) -> DataFrame:
    """Compute 100 times the geometric mean of `price_ratio` per competitor, category and week."""
    gap = F.col("gap_eur")
    return (
        price_gaps.filter("shelf_price_eur > 0 AND category IS NOT NULL")
        .groupBy(
            "competitor_name", "category", week_start("observed_at").alias("week_start")
        )
        .agg(
            F.count("*").alias("quote_count"),
            F.count_if(gap > 0).alias("dearer_count"),
            F.count_if(gap < 0).alias("cheaper_count"),
            (100 * F.exp(F.avg(F.log("price_ratio")))).alias("price_index"),
        )
    )


def build_lowest_quote_ranges(quotes: DataFrame, date_bins: DateBins) -> DataFrame:
    """Build disjoint date ranges per barcode with the lowest active quote, `lowest_quote_eur`.

    `quotes` must hold usable quotes, at most one per barcode, competitor and day, which bounds the
    window partition size.
    """
    quote_window = Window.partitionBy("ean", "competitor_name").orderBy("observed_at")
    expiry_date = F.date_add("observed_at", QUOTE_LIFETIME_DAYS - 1)
    day_before_next_quote = F.date_sub(F.lead("observed_at").over(quote_window), 1)
    quote_ranges = quotes.select(
        "ean",
        F.col("observed_at").alias("first_day"),
        F.least(expiry_date, day_before_next_quote).alias("last_day"),
        (-F.col("competitor_price_eur")).alias("cheapness"),
    )
    return resolve_overlaps(quote_ranges, "ean", date_bins).selectExpr(
        "ean", "first_day", "last_day", "-cheapness AS lowest_quote_eur"
    )


def compute_undercut_revenue(
    sales: DataFrame, products: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Sum revenue per product and month: overall, while a quote was active, and while undercut."""
    valid_sales = not_null(sales, "sale_date", "product_id", "revenue_eur")
    # If the aggregation below reused this join's partitioning, a skewed product could not be split.
    sales_with_ean = prevent_filter_pushdown(
        join_dimension(
            valid_sales, products.select("product_id", "ean"), "product_id", "left"
        )
    )
    quotes = stash(quotes)
    date_bins = DateBins.of_days(
        sales.select("sale_date"), quotes.select("observed_at")
    )
    quote_ranges = materialize_with_join_hint(
        build_lowest_quote_ranges(quotes, date_bins)
    )
    lowest_quote = F.col("lowest_quote_eur")
    is_undercut = lowest_quote < F.col("unit_price_eur")
    return (
        range_join_on_day(sales_with_ean, quote_ranges, "ean", "sale_date", date_bins)
        .groupBy("product_id", month_start("sale_date").alias("sale_month"))
        .agg(
            row_count(),
            total("revenue_eur").alias("revenue_eur"),
            total("revenue_eur", lowest_quote.isNotNull()).alias("quoted_revenue_eur"),
            F.count_if(is_undercut).alias("undercut_rows"),
            total("revenue_eur", is_undercut).alias("undercut_revenue_eur"),
        )
    )


def _compute_staged_price_gaps(staging: Staging, span: DateRange) -> DataFrame:
    shelf_prices = build_staged_shelf_prices(staging, span)
    return compute_price_gaps(
        staging.usable_quotes(), staging.current_products(), shelf_prices, span
    )


@job
def weekly_benchmark_prices(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Estimate weekly discount and premium competitor prices for products that have quotes."""
    staging = Staging.of_folder(spark, data_dir)
    quoted_eans = staging.quotes("ean").distinct()
    quoted_products = join_dimension(
        staging.current_products(), quoted_eans, "ean", "left_semi"
    )
    return compute_benchmark_prices(quoted_products, staging.price_history(), span)


@job
def competitor_price_gap(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Compare each quote with our shelf price that day. A positive gap means we charge more."""
    return _compute_staged_price_gaps(Staging.of_folder(spark, data_dir), span).drop(
        "category"
    )


@job
def competitor_price_index(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Compute the weekly price index per competitor and category. Above 100, we charge more."""
    return compute_weekly_price_index(
        _compute_staged_price_gaps(Staging.of_folder(spark, data_dir), span)
    )


@job
def undercut_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per product earned while a competitor quoted a lower price."""
    staging = Staging.of_folder(spark, data_dir)
    sales = staging.sales("sale_date", "product_id", "unit_price_eur", "revenue_eur")
    return compute_undercut_revenue(
        sales, staging.current_products(), staging.usable_quotes()
    )
