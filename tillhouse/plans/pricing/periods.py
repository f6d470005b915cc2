"""Build price periods from effective-dated changes and assign promotion IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import LIST_PRICE_FLOOR, TRADING_DATE_RANGE, DateRange
from tillhouse.functions.money import round_cents
from tillhouse.functions.text import format_padded_id
from tillhouse.operators.compounding import compound_with_floor
from tillhouse.operators.frames import not_null
from tillhouse.operators.intervals import build_periods, clip_intervals
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ranking import (
    get_max_group_size,
    add_row_numbers,
    deduplicate_by_key,
)
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.sources.tables import read_table

PERIOD_COLUMNS = (
    "product_id",
    "valid_from",
    "valid_to",
    "list_price_eur",
    "is_current",
)


def clip_periods(price_history: DataFrame, span: DateRange) -> DataFrame:
    """Return the periods that overlap `span`, with both their original and clipped bounds."""
    source_cols = ("product_id", "list_price_eur", "valid_from", "valid_to")
    ranges = price_history.selectExpr(
        *source_cols, "valid_from AS first_day", "valid_to AS last_day"
    )
    return clip_intervals(ranges, span).selectExpr(
        *source_cols,
        "first_day AS clipped_from",
        "last_day AS clipped_to",
        "datediff(last_day, first_day) + 1 AS day_count",
    )


def get_requested_prices(changes: DataFrame) -> DataFrame:
    """Return the change requests that set a new list price, using price period column names."""
    return not_null(changes, "new_list_price").selectExpr(
        "product_id",
        "effective_date AS valid_from",
        "received_at",
        "change_id",
        "new_list_price AS list_price_eur",
    )


def build_periods_from_changes(changes: DataFrame) -> DataFrame:
    """Build contiguous periods per product, keeping the last received request for each date."""
    latest_requests = deduplicate_by_key(
        get_requested_prices(changes),
        ["product_id", "valid_from"],
        ["received_at", "change_id", "list_price_eur"],
    )
    return build_periods(latest_requests, "product_id").select(*PERIOD_COLUMNS)


def apply_percentage_changes(
    changes: DataFrame, products: DataFrame, floor: float = LIST_PRICE_FLOOR
) -> DataFrame:
    """Compute the price after each percentage change, starting from the product's initial price.

    The running price is never rounded; only the output `list_price_eur` is.
    """
    requests = (
        not_null(changes, "product_id", "effective_date", "change_pct")
        .select("product_id", "effective_date", "change_id", "change_pct")
        .distinct()
    )
    initial_prices = not_null(products, "initial_list_price_eur").selectExpr(
        "product_id", "double(initial_list_price_eur) AS start"
    )
    max_group_size = get_max_group_size(changes, ["product_id"])
    numbered_requests = add_row_numbers(
        join_dimension(requests, initial_prices, "product_id"),
        ["product_id"],
        ["effective_date", "change_id"],
        max_group_size,
    )
    steps = numbered_requests.selectExpr(
        "product_id",
        "row_no AS step_no",
        "change_id",
        "effective_date",
        "start",
        "1 + double(change_pct) / 100 AS factor",
    )
    return compound_with_floor(steps, "product_id", floor, max_group_size).select(
        "change_id",
        "product_id",
        "effective_date",
        F.col("step_no").cast("int"),
        F.col("value").alias("running_price"),
        round_cents(F.col("value")).alias("list_price_eur"),
    )


def assign_promotion_ids(promotions: DataFrame) -> DataFrame:
    """Assign sequential IDs from PR00001 to distinct, complete promotions in start date order."""
    key_cols = ("promo_start_date", "product_id", "promo_end_date", "discount_pct")
    distinct_promotions = (
        not_null(promotions, *key_cols)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("source_rows"))
    )
    return add_row_numbers(distinct_promotions, [], key_cols).select(
        format_padded_id("PR", F.col("row_no"), 5).alias("new_promo_id"),
        *distinct_promotions.columns,
    )


@job
def clip_price_periods(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Clip price periods to the trading span, closing open-ended periods at its end date."""
    return clip_periods(Staging.of_folder(spark, data_dir).price_history(), span)


@job
def build_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods without gaps or overlaps from the requested list prices."""
    return build_periods_from_changes(read_table(spark, data_dir, "price_changes"))


@job
def compound_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound the requested percentage changes into list prices, subject to the price floor."""
    products = Staging.of_folder(spark, data_dir).current_products()
    return apply_percentage_changes(
        read_table(spark, data_dir, "price_changes"), products
    )


@job
def assign_promo_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new sequential, zero-padded promotion IDs in start date order."""
    return assign_promotion_ids(Staging.of_folder(spark, data_dir).promotions())
