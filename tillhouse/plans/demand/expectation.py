"""Expected unit demand based on category, season, weekday, price, promotion and store size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import (
    DEMAND_PROFILES,
    PROMOTION_BOOST,
    STORE_SIZE_FACTORS,
    TRADING_DATE_RANGE,
    DemandProfile,
    DateRange,
)
from tillhouse.functions.dates import (
    month_start,
    summer_curve,
    weekday_factor,
    winter_curve,
)
from tillhouse.functions.measures import map_lookup, safe_divide, total_units
from tillhouse.functions.money import clip_lower
from tillhouse.operators.frames import not_null, repartition_for_explode
from tillhouse.operators.intervals import DateBins, explode_days, range_join_on_day
from tillhouse.operators.joins import join_dimension, materialize_with_join_hint
from tillhouse.plans.pricing.shelf import build_shelf_price_ranges
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.sources.tables import read_table
from tillhouse.workspace import stash

Profiles = Mapping[str, DemandProfile]

# Price floor in euros, which keeps demand finite for free items.
MIN_PRICE = 0.01


def with_profile(products: DataFrame, profiles: Profiles) -> DataFrame:
    """Add the category's `DemandProfile` fields as columns, or nulls if it has no profile."""
    values = map_lookup(
        "category", {category: list(profile) for category, profile in profiles.items()}
    )
    return products.withColumns(
        {name: values[i] for i, name in enumerate(DemandProfile._fields)}
    )


def get_store_size_factors(stores: DataFrame) -> DataFrame:
    """Return `store_id` and `size_factor`, which is null for an unknown store format."""
    size_factor = map_lookup("store_format", STORE_SIZE_FACTORS)
    return stores.select("store_id", size_factor.alias("size_factor"))


def compute_seasonality(
    products: DataFrame, span: DateRange, profiles: Profiles = DEMAND_PROFILES
) -> DataFrame:
    """Compute the seasonal demand multiplier per product and day."""
    ranges = with_profile(products, profiles).select(
        "product_id",
        "summer_amp",
        "winter_amp",
        F.lit(span.start).alias("first_day"),
        F.lit(span.end).alias("last_day"),
    )
    return explode_days(ranges, ["product_id"], "demand_date").select(
        "product_id", "demand_date", _season_factor().alias("season_factor")
    )


def build_demand_ranges(
    products: DataFrame,
    price_history: DataFrame,
    promotions: DataFrame,
    span: DateRange,
    profiles: Profiles = DEMAND_PROFILES,
) -> DataFrame:
    """Return the demand `level` and seasonal amplitudes for each shelf price date range.

    `level` excludes season and weekday effects. The price effect is relative to the product's
    initial list price.
    """
    product_columns = ["category", "initial_list_price_eur"]
    shelf_prices = build_shelf_price_ranges(
        products, price_history, promotions, span, product_columns
    )
    price = clip_lower(F.col("shelf_price_eur").cast("double"), F.lit(MIN_PRICE))
    price_effect = F.pow(
        safe_divide(price, F.col("initial_list_price_eur")), "elasticity"
    )
    promo_boost = F.when(F.col("on_promo"), PROMOTION_BOOST).otherwise(1.0)
    return with_profile(shelf_prices, profiles).select(
        "product_id",
        "first_day",
        "last_day",
        (F.col("base_units") * price_effect * promo_boost).alias("level"),
        "summer_amp",
        "winter_amp",
    )


def compute_daily_demand(demand_ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Explode the demand ranges into one row per day and compute `expected_units`."""
    expected_units = F.col("level") * _season_factor() * weekday_factor("demand_date")
    daily_rows = explode_days(demand_ranges, keys, "demand_date")
    return daily_rows.select(
        *keys, "demand_date", expected_units.alias("expected_units")
    )


def get_assortment_pairs(assortment: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the distinct store-product pairs of known stores, with each store's `size_factor`."""
    pairs = assortment.select("store_id", "product_id").distinct()
    return join_dimension(pairs, get_store_size_factors(stores), "store_id")


def compute_store_demand(demand_ranges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute daily `expected_units` for each store-product pair."""
    store_ranges = repartition_for_explode(pairs, "store_id", "product_id").join(
        materialize_with_join_hint(demand_ranges), "product_id"
    )
    scaled_ranges = store_ranges.withColumn("level", F.expr("level * size_factor"))
    return compute_daily_demand(scaled_ranges, ["store_id", "product_id"])


def attainment(
    sales: DataFrame, demand_ranges: DataFrame, pairs: DataFrame, span: DateRange
) -> DataFrame:
    """Compare expected and actual units per store and month, reporting unplanned sales separately.

    To avoid building the store-product-day grid, demand is aggregated by product and month before
    the join to stores, and sales are joined to the pairs and the demand ranges separately.
    """
    demand_ranges = stash(not_null(demand_ranges, "level"))
    pairs = stash(not_null(pairs, "size_factor"))
    product_demand = (
        compute_daily_demand(demand_ranges, ["product_id"])
        .groupBy("product_id", month_start("demand_date").alias("sale_month"))
        .agg(F.sum("expected_units").alias("units"))
    )
    expected = (
        join_dimension(pairs, product_demand, "product_id")
        .groupBy("store_id", "sale_month")
        .agg(F.sum(F.col("units") * F.col("size_factor")).alias("expected_units"))
    )
    is_planned = F.expr("size_factor IS NOT NULL AND level IS NOT NULL")
    sales_with_size = join_dimension(sales, pairs, ["store_id", "product_id"], "left")
    actual = (
        range_join_on_day(
            sales_with_size,
            demand_ranges,
            "product_id",
            "sale_date",
            DateBins.of_span(span),
        )
        .groupBy("store_id", month_start("sale_date").alias("sale_month"))
        .agg(
            total_units(is_planned).alias("actual_units"),
            total_units(~is_planned).alias("unplanned_units"),
        )
    )
    return (
        expected.join(actual, ["store_id", "sale_month"], "left")
        .fillna(0, ["actual_units", "unplanned_units"])
        .withColumn(
            "attainment", safe_divide(F.col("actual_units"), F.col("expected_units"))
        )
    )


def _season_factor() -> Column:
    summer_effect = F.col("summer_amp") * summer_curve("demand_date")
    return 1 + summer_effect + F.col("winter_amp") * winter_curve("demand_date")


def _build_staged_demand_ranges(staging: Staging, span: DateRange) -> DataFrame:
    products = staging.current_products()
    return build_demand_ranges(
        products, staging.price_history(), staging.promotions(), span
    )


@job
def product_seasonality(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Compute the seasonal demand multiplier per product and day."""
    return compute_seasonality(
        Staging.of_folder(spark, data_dir).current_products(), span
    )


@job
def expected_demand(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Compute expected units per product and day for a standard-size store."""
    return compute_daily_demand(
        _build_staged_demand_ranges(Staging.of_folder(spark, data_dir), span),
        ["product_id"],
    )


@job
def store_demand_grid(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Compute expected daily units for every product in each store's assortment."""
    staging = Staging.of_folder(spark, data_dir)
    pairs = get_assortment_pairs(
        read_table(spark, data_dir, "store_assortment"), staging.current_stores()
    )
    return compute_store_demand(_build_staged_demand_ranges(staging, span), pairs)


@job
def demand_vs_actual(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Compare each store's monthly units sold with the expected demand for its assortment."""
    staging = Staging.of_folder(spark, data_dir)
    pairs = get_assortment_pairs(
        read_table(spark, data_dir, "store_assortment"), staging.current_stores()
    )
    return attainment(
        staging.current_sales(), _build_staged_demand_ranges(staging, span), pairs, span
    )
