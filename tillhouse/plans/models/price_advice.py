"""Recommend the list price that maximizes margin within the guardrails."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import LIST_PRICE_FLOOR, TRADING_DATE_RANGE, DateRange
from tillhouse.functions.measures import safe_divide
from tillhouse.functions.money import round_cents
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.models.weekly import (
    repartition_by_product,
    fit_effects,
    build_staged_panel,
    with_effects,
    with_expected_units,
    with_weights,
)
from tillhouse.plans.pricing.competition import QUOTE_LIFETIME_DAYS
from tillhouse.plans.pricing.shelf import build_list_price_ranges
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.workspace import stash

# Prior standard deviation of product elasticities within a category.
_ELASTICITY_PRIOR_STD = 0.3


@dataclass(frozen=True)
class Guardrails:
    """Limits on a recommended price, as fractions, listed in order of precedence.

    The elasticity's confidence interval extends `certainty` standard errors either side of the
    estimate. A price changes only if the same direction is profitable across the whole interval,
    or if the margin of error is at most `precise_share` of the estimate's magnitude.
    """

    max_step: float = 0.10
    min_markup: float = 0.05
    max_premium_over_competitors: float = 0.05
    certainty: float = 1.645
    precise_share: float = 0.05


def estimate_shrunk_elasticities(panel: DataFrame) -> DataFrame:
    """Estimate the elasticity of each product with sales, shrunk toward its category's elasticity.

    Noisier sales and less price variation lead to stronger shrinkage and a larger standard error,
    `elasticity_error`.
    """
    weighted = stash(with_weights(panel).filter("weight > 0"))
    fitted = with_expected_units(
        with_effects(repartition_by_product(weighted), fit_effects(weighted))
    )
    product_stats = fitted.groupBy(
        "product_id", "log_price_effect", "log_price_error"
    ).agg(
        F.expr("sum(weight * (units - expected) * log_price)").alias("pull"),
        F.expr(
            "sum(weight * expected * log_price * log_price)"
            " - pow(sum(weight * expected * log_price), 2) / sum(weight * expected)"
        ).alias("evidence"),
        # A few weeks can fit well by chance, so the dispersion estimate starts from Poisson noise.
        F.expr(
            "(sum(weight * pow(units - expected, 2) / expected) + 4) / (sum(weight) + 2)"
        ).alias("noise"),
    )
    precision = F.expr("evidence / noise") + 1 / _ELASTICITY_PRIOR_STD**2
    # Propagate the category's standard error in proportion to the shrinkage weight.
    propagated_error = F.col("log_price_error") / _ELASTICITY_PRIOR_STD**2 / precision
    return product_stats.select(
        "product_id",
        (F.col("log_price_effect") + F.expr("pull / noise") / precision).alias(
            "elasticity"
        ),
        F.sqrt(1 / precision + propagated_error**2).alias("elasticity_error"),
    )


def get_lowest_quotes_on(quotes: DataFrame, as_of_date: date) -> DataFrame:
    """Return the lowest of the competitors' latest unexpired quotes per EAN on `as_of_date`."""
    earliest_valid_date = as_of_date - timedelta(days=QUOTE_LIFETIME_DAYS - 1)
    return (
        quotes.filter(F.col("observed_at").between(earliest_valid_date, as_of_date))
        .groupBy("ean", "competitor_name")
        .agg(F.max_by("competitor_price_eur", "observed_at").alias("price"))
        .groupBy("ean")
        .agg(F.min("price").alias("competitor_price_eur"))
    )


def recommend_prices(
    pricing_inputs: DataFrame, guardrails: Guardrails = Guardrails()
) -> DataFrame:
    """Add `recommended_price_eur`, its `reason`, and the expected units and margin ratios.

    `pricing_inputs` must contain `list_price_eur`, `unit_cost_eur`, `elasticity`,
    `elasticity_error` and `competitor_price_eur`. For a constant elasticity e below -1, margin is
    maximized at cost * e / (1 + e); for inelastic demand it always increases with price. The price
    is left unchanged if there is no positive cost or no negative elasticity, or if the estimate is
    too uncertain to establish that demand falls with price or in which direction the optimum lies.
    """
    price = F.col("list_price_eur").cast("double")
    cost = F.col("unit_cost_eur").cast("double")
    elasticity = F.col("elasticity")
    optimal_price = F.when(
        elasticity < -1, cost * elasticity / (1 + elasticity)
    ).otherwise(float("inf"))
    competitor_price = F.col("competitor_price_eur").cast("double")
    margin_of_error = guardrails.certainty * F.col("elasticity_error")
    is_direction_ambiguous = (
        F.abs(elasticity + safe_divide(price, price - cost)) < margin_of_error
    )
    is_imprecise = margin_of_error > guardrails.precise_share * F.abs(elasticity)
    is_inconclusive = (elasticity + margin_of_error >= 0) | (
        is_direction_ambiguous & is_imprecise
    )

    candidate = _price_candidate(optimal_price, "optimum")
    candidate = _cap_price(
        candidate,
        competitor_price * (1 + guardrails.max_premium_over_competitors),
        "competitor",
    )
    candidate = _lift(candidate, cost * (1 + guardrails.min_markup), "markup")
    candidate = _cap_price(candidate, price * (1 + guardrails.max_step), "step")
    candidate = _lift(candidate, price * (1 - guardrails.max_step), "step")
    candidate = _lift(candidate, F.lit(LIST_PRICE_FLOOR), "floor")
    candidate = (
        F.when(~_is_true(price > 0), _price_candidate(F.lit(None), "no_price"))
        .when(~_is_true(cost > 0), _price_candidate(price, "no_cost"))
        .when(~_is_true(elasticity < 0), _price_candidate(price, "no_elasticity"))
        .when(is_inconclusive, _price_candidate(price, "weak_evidence"))
        .otherwise(candidate)
    )

    new_price = F.col("recommended_price_eur").cast("double")
    units_ratio = F.pow(
        safe_divide(new_price, price), F.coalesce(elasticity, F.lit(0.0))
    )
    return (
        pricing_inputs.select("*", F.inline(F.array(candidate)))
        .withColumn(
            "recommended_price_eur", round_cents(F.col("recommended_price_eur"))
        )
        .withColumns(
            {
                "expected_units_ratio": units_ratio,
                "expected_margin_ratio": units_ratio
                * safe_divide(new_price - cost, price - cost),
            }
        )
    )


def _price_candidate(price: Column, reason: str) -> Column:
    return F.struct(
        price.cast("double").alias("recommended_price_eur"),
        F.lit(reason).alias("reason"),
    )


def _cap_price(candidate: Column, upper_bound: Column, reason: str) -> Column:
    """Cap the candidate price at `upper_bound` rounded down to the cent, ignoring a null bound."""
    cents = F.floor(F.round(upper_bound * 100, 6))
    return F.least(
        candidate,
        F.when(upper_bound.isNotNull(), _price_candidate(cents / 100, reason)),
    )


def _lift(candidate: Column, lower_bound: Column, reason: str) -> Column:
    """Raise the candidate price to at least `lower_bound` rounded up to the cent."""
    return F.greatest(
        candidate, _price_candidate(F.ceil(F.round(lower_bound * 100, 6)) / 100, reason)
    )


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


@job
def recommend_list_prices(
    spark: SparkSession,
    data_dir: str,
    span: DateRange = TRADING_DATE_RANGE,
    guardrails: Guardrails = Guardrails(),
) -> DataFrame:
    """Recommend each product's next list price from its elasticity, cost and competitor prices."""
    staging = Staging.of_folder(spark, data_dir)
    products = staging.current_products().select(
        "product_id", "category", "ean", "unit_cost_eur"
    )
    last_day = DateRange(span.end, span.end)
    prices = build_list_price_ranges(
        staging.products(), staging.price_history(), last_day
    )
    elasticities = estimate_shrunk_elasticities(
        build_staged_panel(staging, staging.current_sales(), span)
    )
    pricing_inputs = (
        join_dimension(
            products,
            get_lowest_quotes_on(staging.usable_quotes(), span.end),
            "ean",
            "left",
        )
        .join(prices.select("product_id", "list_price_eur"), "product_id")
        .join(elasticities, "product_id", "left")
    )
    return recommend_prices(pricing_inputs.drop("ean"), guardrails)
