"""Weekly demand model used for forecasts, price recommendations and promotion accounting.

Weekly units are modeled as counts whose mean is a per-product baseline times
`exp(dot(effects, features))`, with effects shared within a category. Every week since a product's
first sale is included, even weeks with no sales. The panel has one row per product and week of the
span, which bounds the size of every per-product window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.domain import CATEGORIES, WEEKDAY_FACTORS, DateRange
from tillhouse.functions.dates import (
    in_date_range,
    summer_curve,
    week_start,
    weekday_weight,
    winter_curve,
)
from tillhouse.functions.measures import safe_divide, total, total_units
from tillhouse.operators.frames import get_partition_count_for_rows, union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.poisson import fit_fixed_effects_poisson
from tillhouse.plans.pricing.shelf import build_staged_shelf_prices
from tillhouse.plans.staging.layer import Staging
from tillhouse.sources.tables import create_literal_df

FEATURES = ("log_price", "promo", "summer", "winter")
OTHER_CATEGORY = "other"
# Weeks that sell more than this multiple of the product's 90th percentile are down-weighted.
OUTLIER_FACTOR = 20.0

# Keeps an effect finite when a feature is constant or perfectly predicts zero sales. The penalty
# carries about as much weight as a quarter of a unit sold.
_RIDGE_PENALTY = 0.25
_ESTIMATE_FIELDS = ("effect", "error", "significance")


def build_weekly_panel(
    sales: DataFrame, products: DataFrame, shelf_prices: DataFrame, span: DateRange
) -> DataFrame:
    """Build one row per current product and week with `units` sold, `FEATURES` and `exposure`.

    Features are averaged over the days of the week, weighted by weekday. `log_price` is relative to
    the product's median list price, and `log_discount` is the part of it due to promotions.
    `exposure` is 1 except for partial weeks at the edges of the span. Products outside the known
    categories share the `pool` "other". The result is partitioned by product, so per-product
    windows need no further shuffle until the panel is materialized.
    """
    weekly_prices = split_into_weeks(
        shelf_prices.selectExpr(
            "product_id",
            "first_day",
            "last_day",
            "ln(list_price_eur) AS log_list",
            "double(on_promo) AS promo",
            "coalesce(ln(1 - double(discount_pct) / 100), 0) AS log_discount",
        )
    )
    weekly_sales = (
        sales.filter(in_date_range("sale_date", span) & (F.col("units_sold") > 0))
        .groupBy("product_id", week_start("sale_date").alias("week_start"))
        .agg(total_units().alias("units"))
    )

    def weighted_mean(name: str) -> Column:
        weight = F.col("weight")
        return safe_divide(
            F.sum(weight * F.col(name)), total(weight, F.isnotnull(name))
        ).alias(name)

    num_partitions = get_partition_count_for_rows(
        sales.sparkSession, products.count() * (span.days // 7 + 1)
    )
    product_weeks = (
        union_all([weekly_prices, weekly_sales])
        .repartition(num_partitions, "product_id")
        .groupBy("product_id", "week_start")
        .agg(
            total("units").alias("units"),
            F.sum("weight").alias("exposure"),
            *map(weighted_mean, ("log_list", "promo", "log_discount")),
        )
        .filter("exposure > 0")
    )
    median_log_list = F.median("log_list").over(Window.partitionBy("product_id"))
    log_price = F.coalesce(F.col("log_list") - median_log_list, F.lit(0.0)) + F.col(
        "log_discount"
    )
    category = F.col("category")
    return (
        join_dimension(
            product_weeks,
            products.select("product_id", "category", "brand"),
            "product_id",
        )
        .withColumn("midweek", F.date_add("week_start", 3))
        .withColumns(
            {
                "log_price": log_price,
                "summer": summer_curve("midweek"),
                "winter": winter_curve("midweek"),
                "pool": F.when(category.isin(*CATEGORIES), category).otherwise(
                    OTHER_CATEGORY
                ),
            }
        )
        .drop("log_list", "midweek")
    )


def split_into_weeks(ranges: DataFrame) -> DataFrame:
    """Split ranges on Mondays, adding `week_start` and `weight`, the share of the week's trade."""
    mondays = F.sequence(
        F.unix_date(week_start("first_day")), F.unix_date("last_day"), F.lit(7)
    )
    first_day = F.greatest("first_day", "week_start")
    last_day = F.least("last_day", F.date_add("week_start", 6))
    weight = weekday_weight(first_day, last_day) / sum(WEEKDAY_FACTORS)
    return (
        ranges.withColumn("week_start", F.explode(mondays))
        .withColumn("week_start", F.date_from_unix_date("week_start"))
        .withColumns({"first_day": first_day, "last_day": last_day, "weight": weight})
    )


def build_staged_panel(
    staging: Staging, sales: DataFrame, span: DateRange
) -> DataFrame:
    """Build the weekly panel from `sales` and the staged products, prices and promotions."""
    shelf_prices = build_staged_shelf_prices(staging, span)
    return build_weekly_panel(sales, staging.current_products(), shelf_prices, span)


def repartition_by_product(panel: DataFrame) -> DataFrame:
    """Repartition a materialized panel for per-product windows, sized by its row count.

    Calling this before `with_effects` also keeps the effect columns out of the shuffle.
    """
    return panel.repartition(
        get_partition_count_for_rows(panel.sparkSession, panel.count()), "product_id"
    )


def with_weights(panel: DataFrame, outlier_factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Add each week's regression `weight`: 0 before the product's first sale, usually 1 from then.

    A single mistyped quantity could dominate a whole category, so above `outlier_factor` times the
    product's 90th percentile, a week's weight falls with the square of its units. Also adds `noise`,
    the product's dispersion (variance-to-mean ratio, at least 1), which is 1 for Poisson counts.
    """
    units = F.col("units")
    product_window = Window.partitionBy("product_id")
    launch_week = F.min(F.when(units > 0, F.col("week_start"))).over(product_window)
    is_launched = F.col("week_start") >= F.col("launch")
    p90_units = F.percentile_approx(F.when(is_launched, units), 0.9).over(
        product_window
    )
    outlier_ratio = F.greatest(units / (outlier_factor * (p90_units + 1)), F.lit(1.0))
    weight = F.when(is_launched, 1 / outlier_ratio**2).otherwise(0.0)
    sum_weights, sum_units, sum_squares = (
        F.sum(F.col("weight") * units**n).over(product_window) for n in range(3)
    )
    dispersion = F.greatest(
        safe_divide(sum_squares, sum_units) - safe_divide(sum_units, sum_weights),
        F.lit(1.0),
    )
    weighted = (
        panel.withColumn("launch", launch_week)
        .withColumn("weight", weight)
        .drop("launch")
    )
    return weighted.withColumn("noise", dispersion)


def fit_effects(
    weighted_panel: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate each feature's `_effect`, standard `_error` and `_significance` per `pool`.

    `weighted_panel` should be the materialized output of `with_weights`, since it is scanned once
    per iteration. Products with higher dispersion get less weight.
    """
    observations = weighted_panel.withColumns(
        {"events": F.col("units"), "weight": F.expr("weight / noise")}
    )
    fits = fit_fixed_effects_poisson(
        observations, "pool", "product_id", features, _RIDGE_PENALTY
    )
    schema_fields = (
        f"{name}_{estimate} double"
        for estimate in _ESTIMATE_FIELDS
        for name in features
    )
    rows = [(pool, *chain(*estimates)) for pool, estimates in fits.items()]
    return create_literal_df(
        weighted_panel.sparkSession, rows, ", ".join(["pool string", *schema_fields])
    )


def with_effects(panel: DataFrame, effects: DataFrame) -> DataFrame:
    """Join each row to its pool's effects, defaulting to 0 for pools with no sales."""
    joined = join_dimension(
        panel, effects, "pool", "left", dimension_rows=len(CATEGORIES) + 1
    )
    return joined.fillna(0.0, effects.columns[1:])


def log_response(features: Sequence[str] = FEATURES) -> Column:
    """Return the linear predictor (log demand multiplier) for rows from `with_effects`."""
    return F.expr(" + ".join(f"{name} * {name}_effect" for name in features))


def with_expected_units(
    panel: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add `expected` units to weighted rows from `with_effects`; 0 before the first sale."""
    weight = F.col("weight")
    product_window = Window.partitionBy("product_id")
    rate = F.col("exposure") * F.exp(log_response(features))
    sum_units, sum_rates = (
        F.sum(weight * value).over(product_window) for value in (F.col("units"), rate)
    )
    expected = F.when(weight > 0, safe_divide(sum_units, sum_rates) * rate).otherwise(
        0.0
    )
    return panel.withColumn("expected", expected)
