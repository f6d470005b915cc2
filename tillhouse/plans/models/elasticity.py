"""Estimate price elasticity and promotion lift from sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    is_trading_day,
    summer_curve,
    weekday_factor,
    winter_curve,
)
from tillhouse.functions.measures import total_units, zero_if_negligible
from tillhouse.operators.frames import not_null
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.least_squares import fit_least_squares
from tillhouse.operators.poisson import fit_poisson_regression
from tillhouse.plans.demand.expectation import get_store_size_factors
from tillhouse.plans.marts.facts import filter_known_categories
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.sources.tables import create_literal_df
from tillhouse.workspace import resolve_job_folder, stash, overwrite_table

DEMAND_PARAMETERS = (
    "base_units",
    "elasticity",
    "promo_lift",
    "summer_lift",
    "winter_lift",
)

_PRICED_SALE_COLUMNS = ("product_id", "units_sold", "unit_price_eur", "is_promo")
_ZERO_TOLERANCE = 1e-9


def build_price_observations(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Filter to valid sales in known categories and add the `promo` and `log_price` features.

    `log_price` is the log of the ratio of the unit price to the initial list price.
    """
    valid_sales = sales.filter(
        "units_sold > 0 AND unit_price_eur > 0 AND is_promo IS NOT NULL"
    )
    priced_products = products.filter("initial_list_price_eur > 0")
    return filter_known_categories(
        valid_sales, priced_products, "initial_list_price_eur"
    ).selectExpr(
        "*",
        "ln(double(unit_price_eur) / double(initial_list_price_eur)) AS log_price",
        "double(is_promo) AS promo",
    )


def fit_category_elasticities(observations: DataFrame) -> DataFrame:
    """Regress log units on log relative price and promotion per category, using least squares."""
    training = observations.withColumn("log_units", F.log("units_sold"))
    return fit_least_squares(
        training, ["category"], "log_units", ["log_price", "promo"]
    ).select(
        "category",
        "observation_count",
        _snap_to_zero(F.exp("intercept")).alias("base_units"),
        _snap_to_zero(F.col("log_price")).alias("elasticity"),
        _snap_to_zero(F.exp("promo")).alias("promo_lift"),
        _snap_to_zero(F.col("rmse")).alias("rmse"),
    )


def fit_product_elasticities(sales: DataFrame, min_observations: int = 30) -> DataFrame:
    """Fit each product's price elasticity on non-promotional sales.

    The model has store fixed effects, so only within-store price variation contributes.
    """
    training = (
        not_null(sales, "store_id", "product_id")
        .filter("units_sold > 0 AND unit_price_eur > 0 AND NOT is_promo")
        .withColumns(
            {"log_units": F.log("units_sold"), "log_price": F.log("unit_price_eur")}
        )
    )
    return (
        fit_least_squares(
            training, ["product_id"], "log_units", ["log_price"], levels=["store_id"]
        )
        .filter(F.col("observation_count") >= min_observations)
        .select(
            "product_id",
            "observation_count",
            F.col("level_count").alias("store_count"),
            _snap_to_zero(F.col("log_price")).alias("elasticity"),
        )
    )


def build_observations_with_store_size(staging: Staging) -> DataFrame:
    """Build price observations with `size_factor`, for trading days and known store formats."""
    sales = staging.sales("sale_date", "store_id", *_PRICED_SALE_COLUMNS).filter(
        is_trading_day("sale_date")
    )
    size_factors = not_null(
        get_store_size_factors(staging.current_stores()), "size_factor"
    )
    return join_dimension(
        build_price_observations(sales, staging.current_products()),
        size_factors,
        "store_id",
    ).select(
        "category",
        "store_id",
        "size_factor",
        "sale_date",
        "units_sold",
        "log_price",
        "promo",
    )


def poisson_demand(observations: DataFrame) -> DataFrame:
    """Fit a Poisson regression of units on price, promotion and seasonality per category.

    Store size and weekday are known exposures. Rows with identical features are pre-aggregated,
    which leaves the likelihood unchanged and lets each iteration scan far fewer rows.
    """
    features = ["log_price", "promo", "summer", "winter"]
    seasonal_cols = {
        "summer": summer_curve("sale_date"),
        "winter": winter_curve("sale_date"),
    }
    aggregated = stash(
        observations.withColumns(seasonal_cols)
        .groupBy("category", *features)
        .agg(
            F.count("*").alias("rows"),
            total_units().alias("events"),
            F.sum(F.col("size_factor") * weekday_factor("sale_date")).alias("exposure"),
        )
    )
    coefficients = create_literal_df(
        aggregated.sparkSession,
        fit_poisson_regression(aggregated, "category", features).items(),
        "category string, fit array<double>",
    )
    counts = aggregated.groupBy("category").agg(
        F.sum("rows").alias("observation_count")
    )
    return counts.join(coefficients, "category").selectExpr(
        *counts.columns,
        "exp(fit[0]) AS base_units",
        "fit[1] AS elasticity",
        "exp(fit[2]) AS promo_lift",
        "exp(fit[3]) AS summer_lift",
        "exp(fit[4]) AS winter_lift",
    )


def _snap_to_zero(value: Column) -> Column:
    return zero_if_negligible(value, _ZERO_TOLERANCE)


@job
def fit_category_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each category's price elasticity and promotion lift with a log-log demand model."""
    staging = Staging.of_folder(spark, data_dir)
    sales = staging.sales(*_PRICED_SALE_COLUMNS)
    return fit_category_elasticities(
        build_price_observations(sales, staging.current_products())
    )


@job
def fit_product_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's price elasticity on regular-price sales, with store fixed effects."""
    return fit_product_elasticities(
        Staging.of_folder(spark, data_dir).sales("store_id", *_PRICED_SALE_COLUMNS)
    )


@job
def fit_poisson_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit price, promotion and seasonal effects per category; write to `output/poisson_demand`."""
    observations = build_observations_with_store_size(
        Staging.of_folder(spark, data_dir)
    )
    return overwrite_table(
        poisson_demand(observations),
        resolve_job_folder(spark, output, "poisson_demand"),
    )
