"""Forecast weekly units from planned prices and promotions, and backtest on a holdout period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import TRADING_DATE_RANGE, DateRange
from tillhouse.functions.measures import safe_divide, total
from tillhouse.operators.least_squares import fit_least_squares
from tillhouse.plans.models.weekly import (
    repartition_by_product,
    fit_effects,
    log_response,
    build_staged_panel,
    with_effects,
    with_expected_units,
    with_weights,
)
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.workspace import resolve_job_folder, stash, overwrite_table

HORIZON_WEEKS = 8
# Half-life of the exponential decay that weights past weeks in a product's baseline level.
HALF_LIFE_WEEKS = 20.0

# Groups of category-level effects, each scaled by a product-specific sensitivity.
_FEATURE_GROUPS = {
    "price": ["log_price"],
    "display": ["promo"],
    "season": ["summer", "winter"],
}
# Prior standard deviation of those sensitivities around 1.
_SENSITIVITY_PRIOR_STD = 0.5


@dataclass(frozen=True)
class Forecaster:
    """A trained model: effects per category, plus each product's baseline and sensitivities."""

    effects: DataFrame
    products: DataFrame

    @classmethod
    def train(
        cls,
        panel: DataFrame,
        cutoff: date,
        folder: str,
        half_life: float = HALF_LIFE_WEEKS,
    ) -> Forecaster:
        """Train on all weeks before `cutoff`, a Monday, and save the model to `folder`."""
        week = F.col("week_start")
        training = stash(
            with_weights(repartition_by_product(panel.filter(week < cutoff))).filter(
                "weight > 0"
            )
        )
        effects = overwrite_table(fit_effects(training), f"{folder}/effects")
        fitted = with_effects(repartition_by_product(training), effects)
        sensitivities = _fit_sensitivities(with_expected_units(fitted))
        weight = F.col("weight") * F.pow(
            0.5, F.datediff(F.lit(cutoff), week) / 7 / half_life
        )
        products = (
            fitted.join(sensitivities, "product_id")
            .groupBy(*sensitivities.columns)
            .agg(
                safe_divide(
                    F.sum(weight * F.col("units")),
                    F.sum(weight * _predicted_response()),
                ).alias("level"),
                total("units", week == cutoff - timedelta(weeks=1)).alias(
                    "last_week_units"
                ),
            )
        )
        return cls(effects, overwrite_table(products, f"{folder}/products"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forecaster:
        return cls(
            *(
                spark.read.parquet(f"{folder}/{name}")
                for name in ("effects", "products")
            )
        )

    def predict(self, panel: DataFrame) -> DataFrame:
        """Add `forecast_units` to the panel, keeping only products with sales during training."""
        joined = with_effects(panel, self.effects).join(self.products, "product_id")
        return joined.withColumn(
            "forecast_units", F.col("level") * _predicted_response()
        )


def get_holdout_span(span: DateRange, num_weeks: int = HORIZON_WEEKS) -> DateRange:
    """Return the last `num_weeks` complete weeks of `span`."""
    last_sunday = span.end - timedelta(days=span.end.isoweekday() % 7)
    return DateRange(last_sunday - timedelta(weeks=num_weeks, days=-1), last_sunday)


def backtest(panel: DataFrame, holdout_span: DateRange, folder: str) -> DataFrame:
    """Return forecasts for `holdout_span` with actuals and a naive last-week baseline."""
    model = Forecaster.train(panel, holdout_span.start, folder)
    holdout = panel.filter(
        F.col("week_start").between(holdout_span.start, holdout_span.end)
    )
    return model.predict(holdout).selectExpr(
        "product_id",
        "week_start",
        "units AS actual_units",
        "last_week_units AS naive_units",
        "forecast_units",
    )


def _fit_sensitivities(panel: DataFrame) -> DataFrame:
    """Fit each product's sensitivities: 1 matches its category's response, 0 means no response.

    Estimates are shrunk toward 1 and deviate only as far as the residuals show signal over noise.
    Residuals apply `log1p` to actual and expected units so that zero-sales weeks stay defined.
    """
    expected = F.col("expected")
    features = {
        name: log_response(cols) * expected / (expected + 1)
        for name, cols in _FEATURE_GROUPS.items()
    }
    residual = F.col("weight") * (F.log1p("units") - F.log1p(expected))
    training = panel.withColumns({**features, "departure": residual})
    fit = fit_least_squares(
        training,
        ["product_id"],
        "departure",
        list(features),
        (),
        _SENSITIVITY_PRIOR_STD,
    )
    return fit.selectExpr(
        "product_id", *(f"1 + {name} AS {name}_sensitivity" for name in features)
    )


def _predicted_response() -> Column:
    terms = (
        F.col(f"{name}_sensitivity") * log_response(cols)
        for name, cols in _FEATURE_GROUPS.items()
    )
    return F.col("exposure") * F.exp(sum(terms))


@job
def forecast_weekly_units(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    span: DateRange = TRADING_DATE_RANGE,
) -> DataFrame:
    """Forecast each product's last eight weeks from earlier data, alongside the actual units.

    The trained model is saved to `output/forecast`.
    """
    staging = Staging.of_folder(spark, data_dir)
    panel = build_staged_panel(
        staging, staging.sales("product_id", "sale_date", "units_sold"), span
    )
    folder = resolve_job_folder(spark, output, "forecast")
    return backtest(stash(panel), get_holdout_span(span), folder)
