"""Score daily store demand and simulate price changes with the fitted demand model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import TRADING_DATE_RANGE, DateRange
from tillhouse.functions.dates import (
    month_start,
    summer_curve,
    weekday_factor,
    winter_curve,
)
from tillhouse.functions.measures import (
    safe_divide,
    row_count,
    total,
    total_units,
    zero_if_negligible,
)
from tillhouse.functions.money import clip_lower
from tillhouse.operators.frames import (
    prevent_filter_pushdown,
    not_null,
    repartition_for_explode,
)
from tillhouse.operators.intervals import DateBins, explode_days, range_join_on_day
from tillhouse.operators.joins import join_dimension, materialize_with_join_hint
from tillhouse.plans.demand.expectation import MIN_PRICE, get_store_size_factors
from tillhouse.plans.merges.price_history import merge_price_periods
from tillhouse.plans.models.elasticity import (
    DEMAND_PARAMETERS,
    poisson_demand,
    build_observations_with_store_size,
)
from tillhouse.plans.pricing.shelf import (
    build_list_price_calendar,
    build_shelf_price_ranges,
)
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.sources.tables import read_table
from tillhouse.workspace import resolve_job_folder, stash, overwrite_table

_ZERO_TOLERANCE = 1e-6


@dataclass(frozen=True)
class DemandModel:
    """Parameter tables for demand scoring, either fitted or supplied by a planner.

    `products` holds `product_id`, `initial_list_price_eur` and the `DEMAND_PARAMETERS`, and
    `stores` holds `store_id` and `size_factor`, each with one row per id.
    """

    products: DataFrame
    stores: DataFrame

    @classmethod
    def fit(cls, staging: Staging, folder: str) -> DemandModel:
        """Fit product parameters by category and store size factors, and write both to `folder`.

        A store's size factor is its units sold divided by the units expected at size 1. Stores
        without usable sales fall back to the default for their format.
        """
        observations = stash(build_observations_with_store_size(staging))
        parameters = stash(poisson_demand(observations)).select(
            "category", *DEMAND_PARAMETERS
        )
        expected_units = _demand_level(
            F.exp("log_price"), F.col("promo")
        ) * _calendar_factor("sale_date")
        fitted_sizes = (
            observations.join(not_null(parameters, "base_units"), "category")
            .groupBy("store_id")
            .agg(safe_divide(total_units(), F.sum(expected_units)).alias("shown"))
        )
        sizes = get_store_size_factors(staging.current_stores()).join(
            fitted_sizes, "store_id", "left"
        )
        stores = sizes.select(
            "store_id", F.coalesce("shown", "size_factor").alias("size_factor")
        )
        product_parameters = staging.current_products().join(
            parameters, "category", "left"
        )
        products = product_parameters.select(
            "product_id", "initial_list_price_eur", *DEMAND_PARAMETERS
        )
        return cls(
            overwrite_table(products, f"{folder}/products"),
            overwrite_table(stores, f"{folder}/stores"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DemandModel:
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in ("products", "stores"))
        )

    def score(
        self,
        assortment: DataFrame,
        price_history: DataFrame,
        promotions: DataFrame,
        span: DateRange,
    ) -> DataFrame:
        """Predict `expected_units` for each store-product pair and day in `span`.

        The prediction is conditional on the day having sales. It is null if the size factor,
        parameters or shelf price are missing, or if there is no positive initial price.
        """
        product_columns = ["initial_list_price_eur", *DEMAND_PARAMETERS]
        shelf_price = clip_lower(
            F.col("shelf_price_eur").cast("double"), F.lit(MIN_PRICE)
        )
        level = _demand_level(
            safe_divide(shelf_price, F.col(product_columns[0])),
            F.col("on_promo").cast("double"),
        )
        demand_ranges = (
            build_shelf_price_ranges(
                self.products, price_history, promotions, span, product_columns
            )
            .withColumn("level", level)
            .select(
                "product_id",
                "first_day",
                "last_day",
                "level",
                "summer_lift",
                "winter_lift",
            )
        )
        keys = ["store_id", "product_id"]
        pairs = join_dimension(
            assortment.select(*keys).distinct(), self.stores, "store_id"
        )
        store_ranges = repartition_for_explode(pairs, *keys).join(
            materialize_with_join_hint(demand_ranges), "product_id"
        )
        expected_units = F.expr("size_factor * level") * _calendar_factor("demand_date")
        return explode_days(store_ranges, keys, "demand_date").select(
            *keys, "demand_date", "size_factor", expected_units.alias("expected_units")
        )


def simulate_monthly_repricing(
    sales: DataFrame,
    price_history: DataFrame,
    requested_prices: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Compare actual sales with simulated sales at `requested_prices`, per product and month.

    `requested_prices` holds periods with a new list price, and `products` holds `elasticity` and
    `unit_cost_eur`. Selling prices scale with the list price, and units respond according to the
    elasticity. Both ratios depend only on product and day, so sales are pre-aggregated to that grain.
    """
    daily_sales = stash(
        sales.filter("units_sold > 0 AND unit_price_eur > 0")
        .groupBy("product_id", "sale_date")
        .agg(
            row_count(),
            total_units().alias("units"),
            total("revenue_eur").alias("revenue_eur"),
        )
    )
    new_prices = requested_prices.selectExpr(
        "product_id",
        "valid_from AS first_day",
        "valid_to AS last_day",
        "list_price_eur AS new",
    )
    date_bins = DateBins.of_days(daily_sales.select("sale_date"))
    for price_ranges in (
        build_list_price_calendar(price_history, date_bins),
        materialize_with_join_hint(new_prices),
    ):
        daily_sales = prevent_filter_pushdown(
            range_join_on_day(
                daily_sales, price_ranges, "product_id", "sale_date", date_bins
            )
        )

    is_repriced = F.expr(
        "new > 0 AND list_price_eur > 0 AND new <> list_price_eur AND elasticity IS NOT NULL"
    )
    price_ratio = F.when(
        is_repriced, safe_divide(F.col("new"), F.col("list_price_eur"))
    ).otherwise(1.0)
    units_ratio = F.when(is_repriced, F.pow(price_ratio, "elasticity")).otherwise(1.0)
    monthly_sales = (
        join_dimension(daily_sales, products, "product_id", "left")
        .groupBy(
            "product_id", month_start("sale_date").alias("sale_month"), "unit_cost_eur"
        )
        .agg(
            total("row_count").alias("row_count"),
            total("row_count", is_repriced).alias("repriced_rows"),
            total("units").alias("units"),
            total("revenue_eur").cast("decimal(31,2)").alias("revenue_eur"),
            F.sum(F.col("units") * units_ratio).alias("new_units"),
            F.sum(F.col("revenue_eur") * units_ratio * price_ratio).alias(
                "new_revenue_eur"
            ),
        )
        .withColumn(
            "new_margin_eur", F.expr("new_revenue_eur - new_units * unit_cost_eur")
        )
    )
    estimate_columns = ("new_units", "new_revenue_eur", "new_margin_eur")
    return monthly_sales.select(
        *monthly_sales.drop("unit_cost_eur", *estimate_columns).columns,
        F.expr("revenue_eur - units * unit_cost_eur")
        .cast("decimal(32,2)")
        .alias("margin_eur"),
        *(
            zero_if_negligible(F.col(name), _ZERO_TOLERANCE).alias(name)
            for name in estimate_columns
        ),
    )


def _demand_level(relative_price: Column, promo: Column) -> Column:
    return (
        F.col("base_units")
        * F.pow(relative_price, "elasticity")
        * F.pow("promo_lift", promo)
    )


def _calendar_factor(date_column: str) -> Column:
    season_factor = F.pow("summer_lift", summer_curve(date_column)) * F.pow(
        "winter_lift", winter_curve(date_column)
    )
    return weekday_factor(date_column) * season_factor


@job
def score_fitted_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    span: DateRange = TRADING_DATE_RANGE,
    parameters: str | None = None,
) -> DataFrame:
    """Score daily demand for each store's assortment from saved product and store parameters.

    `parameters` is a folder containing the tables of a `DemandModel`. If omitted, the model is
    fitted first and saved to `output/demand_model`.
    """
    staging = Staging.of_folder(spark, data_dir)
    if parameters is None:
        model = DemandModel.fit(
            staging, resolve_job_folder(spark, output, "demand_model")
        )
    else:
        model = DemandModel.load(spark, parameters)
    assortment = read_table(spark, data_dir, "store_assortment")
    return model.score(assortment, staging.price_history(), staging.promotions(), span)


@job
def evaluate_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly units, revenue and margin at actual and requested prices."""
    staging = Staging.of_folder(spark, data_dir)
    elasticities = stash(poisson_demand(build_observations_with_store_size(staging)))
    products = staging.current_products().join(elasticities, "category", "left")
    price_periods = merge_price_periods(
        staging.price_history(), read_table(spark, data_dir, "price_changes")
    )
    return simulate_monthly_repricing(
        staging.current_sales(),
        staging.price_history(),
        price_periods.filter("origin = 'change'"),
        products.select("product_id", "elasticity", "unit_cost_eur"),
    )
