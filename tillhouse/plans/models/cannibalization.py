"""Decompose promotional uplift into cannibalization, pull-forward and net incremental demand.

Week-to-week comparisons would mostly measure noise. Instead, the weekly demand model is extended
with features for promotions on related products and for a product's own lagged promotions, and is
fitted per category. The unit losses that the model predicts from these effects are then attributed
to each promotion. Effects that are not statistically significant are reported as zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.domain import TRADING_DATE_RANGE, DateRange
from tillhouse.functions.measures import safe_divide, total
from tillhouse.operators.frames import prevent_filter_pushdown, not_null
from tillhouse.plans.models.weekly import (
    FEATURES,
    repartition_by_product,
    fit_effects,
    log_response,
    split_into_weeks,
    build_staged_panel,
    with_effects,
    with_expected_units,
    with_weights,
)
from tillhouse.plans.pricing.shelf import build_promotion_ranges
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.workspace import stash

# Products that match on these columns are related, i.e. belong to the same family.
FAMILY_COLUMNS = ("category", "brand")
# An effect is significant if it is at least this many standard errors from zero.
SIGNIFICANCE_THRESHOLD = 3.0

# Promotions on related products may cannibalize a product less while it is also on promotion.
_PRESSURE_FEATURES = ("pressure", "pressure_if_promoted")
_PROMO_LAGS = {f"promo_{weeks}_weeks_ago": weeks for weeks in (1, 2)}
_ALL_FEATURES = (*FEATURES, *_PRESSURE_FEATURES, *_PROMO_LAGS)
_EFFECT_COLUMNS = ("extra_units", "cannibalized_units", "pulled_forward_units")
_SIGNIFICANCE_FEATURES = {
    "cannibalization_is_clear": _PRESSURE_FEATURES,
    "pull_forward_is_clear": tuple(_PROMO_LAGS),
}


def estimate_weekly_promotion_effects(
    panel: DataFrame,
    family_cols: Sequence[str] = FAMILY_COLUMNS,
    z_threshold: float = SIGNIFICANCE_THRESHOLD,
) -> DataFrame:
    """Estimate promotional uplift, cannibalized units and pulled-forward units per product-week.

    A product's lost units are attributed equally to the other promoted products in its family.
    Attribution uses totals per family and week, which avoids a pairwise product join.
    """
    weighted = stash(_with_promo_lags(with_weights(panel)))
    weeks = stash(_with_promo_pressure(weighted, family_cols))
    fitted = with_effects(
        repartition_by_product(weeks), fit_effects(weeks, _ALL_FEATURES)
    )
    is_significant = {
        name: F.abs(f"{name}_significance") >= z_threshold for name in _ALL_FEATURES
    }
    significance_flags = {
        name: F.greatest(*map(is_significant.get, cols))
        for name, cols in _SIGNIFICANCE_FEATURES.items()
    }
    pressure_effect = sum(
        F.when(is_significant[name], log_response([name])).otherwise(0)
        for name in _PRESSURE_FEATURES
    )

    def units_lost_to(log_effect: Column) -> Column:
        """Return the expected units without the effect minus the expected units with it."""
        return F.col("expected") * F.expm1(-log_effect)

    product_window = Window.partitionBy("product_id").orderBy("week_start")
    post_promo_dips = (
        F.lead(units_lost_to(log_response([name])), lag, 0).over(product_window)
        for name, lag in _PROMO_LAGS.items()
    )
    loss_per_promo = safe_divide(
        units_lost_to(pressure_effect), F.col("promoted_relatives")
    )
    own_promo_effect = F.expr("promo * promo_effect + log_discount * log_price_effect")
    scored = stash(
        with_expected_units(fitted, _ALL_FEATURES)
        .withColumns(significance_flags)
        .select(
            "product_id",
            *family_cols,
            "week_start",
            *significance_flags,
            "promo",
            (F.col("promo") * F.col("exposure")).alias("promoted_weight"),
            (-units_lost_to(own_promo_effect)).alias("extra_units"),
            F.when(F.col("pull_forward_is_clear"), sum(post_promo_dips)).alias(
                "pulled_forward_units"
            ),
            F.zeroifnull(loss_per_promo).alias("loss"),
        )
    )
    return _with_family_totals(
        scored, family_cols, family_loss=F.sum("loss")
    ).withColumn("cannibalized_units", F.expr("promo * (family_loss - loss)"))


def attribute_effects_to_promotions(
    weekly_effects: DataFrame, promo_ranges: DataFrame
) -> DataFrame:
    """Allocate each week's effects to its active promotions and sum per product and promotion.

    A negative loss means that sales of related products or in later weeks rose significantly.
    """
    promo_weeks = split_into_weeks(not_null(promo_ranges, "promo_id"))
    share = safe_divide(F.col("weight"), F.col("promoted_weight"))
    uplift, cannibalized, pulled_forward = map(F.col, _EFFECT_COLUMNS)
    return (
        promo_weeks.join(weekly_effects.hint("merge"), ["product_id", "week_start"])
        .groupBy("product_id", "promo_id")
        .agg(
            F.min("first_day").alias("first_day"),
            *(total(share * F.col(name)).alias(name) for name in _EFFECT_COLUMNS),
            *(F.max(name).alias(name) for name in _SIGNIFICANCE_FEATURES),
        )
        .withColumns(
            {
                "net_extra_units": uplift - cannibalized - pulled_forward,
                "cannibalized_share": safe_divide(cannibalized, uplift),
                "pulled_forward_share": safe_divide(pulled_forward, uplift),
            }
        )
    )


def _with_promo_lags(panel: DataFrame) -> DataFrame:
    """Add lag features for each product's own promotions in the preceding weeks."""
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    lag_cols = {
        name: F.lag("promo", lag, 0.0).over(product_window)
        for name, lag in _PROMO_LAGS.items()
    }
    return panel.withColumns(lag_cols)


def _with_promo_pressure(panel: DataFrame, family_cols: Sequence[str]) -> DataFrame:
    """Add promotion pressure features: the share of related products that are on promotion."""
    aggregates = {"relatives": F.count("*") - 1, "family_promoted": F.sum("promo")}
    related_promos = F.col("family_promoted") - F.col("promo")
    own_promo = F.col("promo")
    share = F.zeroifnull(safe_divide(related_promos, F.col("relatives")))
    return _with_family_totals(panel, family_cols, **aggregates).withColumns(
        {
            "promoted_relatives": related_promos,
            **dict(
                zip(_PRESSURE_FEATURES, (share * (1 - own_promo), share * own_promo))
            ),
        }
    )


def _with_family_totals(
    weeks: DataFrame, family_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add family-week aggregates to the materialized `weeks`; null if the family is unknown.

    Each family's aggregates are collected into a single map keyed by week, so the week is not part
    of the join key. Joining on the week would spread each product across all partitions, and every
    fitting iteration would then shuffle a product's partial sums once per task instead of once.
    """
    map_entry = F.struct("week_start", F.struct(*aggregates))
    family_totals = (
        not_null(weeks, "week_start", *family_cols)
        .groupBy(*family_cols, "week_start")
        .agg(*(value.alias(name) for name, value in aggregates.items()))
        .groupBy(*family_cols)
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("calendar"))
    )
    return (
        weeks.join(
            prevent_filter_pushdown(family_totals).hint("shuffle_hash"),
            list(family_cols),
            "left",
        )
        .withColumn("totals", F.try_element_at("calendar", F.col("week_start")))
        .select(*weeks.columns, "totals.*")
    )


def _compute_staged_promotion_effects(staging: Staging, span: DateRange) -> DataFrame:
    weekly_effects = estimate_weekly_promotion_effects(
        build_staged_panel(staging, staging.current_sales(), span)
    )
    return attribute_effects_to_promotions(
        weekly_effects, build_promotion_ranges(staging.promotions(), span)
    )


@job
def promotion_cannibalization(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Estimate each promotion's unit uplift, net of cannibalization and pull-forward."""
    return _compute_staged_promotion_effects(Staging.of_folder(spark, data_dir), span)


@job
def pickup_cannibalization(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Estimate net promotion uplift in pickup orders, where customers substitute and stockpile."""
    return _compute_staged_promotion_effects(
        Staging.of_pickup_orders(spark, data_dir), span
    )
