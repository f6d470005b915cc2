"""Estimate seasonal and weather effects on each category's daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import TRADING_DATE_RANGE, DateRange
from tillhouse.functions.dates import (
    is_trading_day,
    month_start,
    summer_curve,
    weekday_factor,
    winter_curve,
)
from tillhouse.functions.measures import safe_divide, total_units
from tillhouse.operators.frames import not_null
from tillhouse.operators.least_squares import fit_least_squares
from tillhouse.plans.marts.facts import (
    group_by_day_and_category,
    join_sales_with_weather,
)
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job


def fit_seasonal_amplitudes(
    sales: DataFrame, products: DataFrame, span: DateRange
) -> DataFrame:
    """Fit each category's summer and winter amplitudes relative to its baseline daily units."""
    training = (
        group_by_day_and_category(sales, products, span)
        .agg(total_units().alias("units"))
        .filter(is_trading_day("sale_date"))
        .select(
            "category",
            (F.col("units") / weekday_factor("sale_date")).alias("level"),
            summer_curve("sale_date").alias("summer"),
            winter_curve("sale_date").alias("winter"),
        )
    )
    baseline = F.col("intercept")
    return fit_least_squares(
        training, ["category"], "level", ["summer", "winter"]
    ).select(
        "category",
        baseline.alias("base_level"),
        safe_divide(F.col("summer"), baseline).alias("summer_amp"),
        safe_divide(F.col("winter"), baseline).alias("winter_amp"),
    )


def fit_weather_lifts(daily_sales: DataFrame) -> DataFrame:
    """Fit each category's multiplicative lift in units per degree and per millimetre of rain.

    Month fixed effects prevent seasonality from confounding the weather effects.
    """
    weather_cols = ["temp_max_c", "precipitation_mm"]
    training = (
        not_null(daily_sales, *weather_cols)
        .filter(is_trading_day("sale_date") & (F.col("units") > 0))
        .select(
            "category",
            month_start("sale_date").alias("month"),
            F.log(F.col("units") / weekday_factor("sale_date")).alias("log_level"),
            *(F.col(name).cast("double") for name in weather_cols),
        )
    )
    return fit_least_squares(
        training, ["category"], "log_level", weather_cols, levels=["month"]
    ).selectExpr(
        "category",
        "observation_count AS day_count",
        "exp(temp_max_c) AS lift_per_degree",
        "exp(precipitation_mm) AS lift_per_mm",
    )


@job
def fit_seasonality(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Fit each category's summer and winter amplitudes from its daily sales."""
    staging = Staging.of_folder(spark, data_dir)
    sales = staging.sales("sale_date", "product_id", "units_sold")
    return fit_seasonal_amplitudes(sales, staging.current_products(), span)


@job
def fit_weather_effect(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Fit temperature and rain effects on category sales, controlling for season and weekday."""
    staging = Staging.of_folder(spark, data_dir)
    products = staging.current_products()
    weather = staging.current_weather()
    return fit_weather_lifts(
        join_sales_with_weather(staging.current_sales(), products, weather, span)
    )
