"""Decompose a store's revenue change into price, volume, product mix and assortment effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import TRADING_DATE_RANGE, DateRange
from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import (
    safe_divide,
    total,
    total_units,
    zero_if_negligible,
)
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job

_ZERO_TOLERANCE = 1e-6


def build_yoy_revenue_bridge(sales: DataFrame, span: DateRange) -> DataFrame:
    """Build the price-volume-mix bridge from prior-year to current revenue per store and month.

    A month is included if both it and the same month a year earlier are in `span`. For products
    sold in both, volume is the change in units at the prior average price, mix is the shift between
    products at their prior prices, and price is the residual. Products sold in only one of the two
    months are reported as new or lost.
    """
    first_month, last_month = (
        F.trunc(F.lit(day), "month") for day in (span.start, span.end)
    )
    monthly_sales = (
        sales.filter("units_sold > 0 AND revenue_eur IS NOT NULL")
        .groupBy("store_id", "product_id", month_start("sale_date").alias("month"))
        .agg(total_units().alias("units"), total("revenue_eur").alias("revenue"))
    )
    # Emit each month twice: as the current period, and as the prior period for the following year.
    stack_expr = (
        "stack(2, month, true, add_months(month, 12), false) AS (sale_month, is_later)"
    )
    is_current = F.col("is_later")
    product_totals = (
        monthly_sales.selectExpr("*", stack_expr)
        .filter(F.col("sale_month").between(F.add_months(first_month, 12), last_month))
        .groupBy("store_id", "product_id", "sale_month")
        .agg(
            *(
                total(name, ~is_current).alias(f"{name}_before")
                for name in ("units", "revenue")
            ),
            *(total(name, is_current).alias(name) for name in ("units", "revenue")),
        )
    )
    is_new = F.col("units_before") == 0
    is_lost = F.col("units") == 0

    def sum_eur(name: str, condition: Column | None = None) -> Column:
        return total(name, condition).cast("decimal(31,2)")

    def sum_comparable(value: Column | str) -> Column:
        return total(value, ~is_new & ~is_lost).cast("double")

    prior_revenue = sum_comparable("revenue_before")
    revenue_at_prior_mix = prior_revenue * F.zeroifnull(
        safe_divide(sum_comparable("units"), sum_comparable("units_before"))
    )
    prior_price = safe_divide(F.col("revenue_before"), F.col("units_before"))
    revenue_at_prior_prices = sum_comparable(F.col("units") * prior_price)
    effects = {
        "volume_eur": revenue_at_prior_mix - prior_revenue,
        "mix_eur": revenue_at_prior_prices - revenue_at_prior_mix,
        "price_eur": sum_comparable("revenue") - revenue_at_prior_prices,
    }
    return product_totals.groupBy("store_id", "sale_month").agg(
        sum_eur("revenue_before").alias("prior_revenue_eur"),
        *(
            zero_if_negligible(effect, _ZERO_TOLERANCE).alias(name)
            for name, effect in effects.items()
        ),
        sum_eur("revenue", is_new).alias("new_products_eur"),
        sum_eur("revenue_before", is_lost).alias("lost_products_eur"),
        sum_eur("revenue").alias("revenue_eur"),
    )


@job
def revenue_bridge(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Break down each store's year-over-year change in monthly revenue by driver."""
    return build_yoy_revenue_bridge(
        Staging.of_folder(spark, data_dir).current_sales(), span
    )
