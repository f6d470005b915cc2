"""Resolve the effective list price, promotion and shelf price for each product and date.

Price periods and promotions may overlap, so they are first resolved into disjoint date ranges, a
few dozen per product. Sales are joined to those ranges, which are only exploded into daily rows as
the last step of a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import TRADING_DATE_RANGE, DateRange
from tillhouse.functions.money import shelf_price
from tillhouse.functions.text import id_sort_key
from tillhouse.operators.frames import not_null, union_all
from tillhouse.operators.intervals import (
    DateBins,
    clip_intervals,
    explode_days,
    range_join_on_day,
    resolve_overlaps,
)
from tillhouse.operators.joins import materialize_with_join_hint
from tillhouse.plans.staging import models
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job

PRICE_COLUMNS = ("list_price_eur", "on_promo", "discount_pct", "shelf_price_eur")

_RANGE_COLUMNS = ("product_id", "first_day", "last_day")


def build_list_price_ranges(
    products: DataFrame,
    price_history: DataFrame,
    span: DateRange,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build contiguous ranges over `span` per product, with a null price where no period applies.

    The product columns in `carry` are passed through to avoid joining them back later.
    """
    ranges = _resolve_overlaps_in_span(
        span,
        _build_listing_ranges(products, span, carry),
        _build_price_candidates(price_history),
    )
    return _filter_listed(ranges).select(
        *_RANGE_COLUMNS, "price.list_price_eur", *carry
    )


def build_promotion_ranges(promotions: DataFrame, span: DateRange) -> DataFrame:
    """Build each product's promoted date ranges within `span`, with the effective promotion."""
    ranges = _resolve_overlaps_in_span(span, _build_promotion_candidates(promotions))
    return ranges.selectExpr(
        *_RANGE_COLUMNS, "promotion.rank.id AS promo_id", "promotion.discount_pct"
    )


def build_shelf_price_ranges(
    products: DataFrame,
    price_history: DataFrame,
    promotions: DataFrame,
    span: DateRange,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build ranges like `build_list_price_ranges`, but with all `PRICE_COLUMNS`."""
    listings = _build_listing_ranges(products, span, carry)
    ranges = _resolve_overlaps_in_span(
        span,
        listings,
        _build_price_candidates(price_history),
        _build_promotion_candidates(promotions),
    )
    return _with_price_columns(_filter_listed(ranges)).select(
        *_RANGE_COLUMNS, *PRICE_COLUMNS, *carry
    )


def build_staged_shelf_prices(staging: Staging, span: DateRange) -> DataFrame:
    """Build shelf price ranges from the staged products, price history and promotions."""
    return build_shelf_price_ranges(
        staging.products(), staging.price_history(), staging.promotions(), span
    )


def build_list_price_calendar(
    price_history: DataFrame, date_bins: DateBins
) -> DataFrame:
    """Materialize `list_price_eur` ranges for every product and date that has a list price."""
    ranges = resolve_overlaps(
        _build_price_candidates(price_history), "product_id", date_bins
    )
    return materialize_with_join_hint(
        ranges.select(*_RANGE_COLUMNS, "price.list_price_eur")
    )


def build_price_calendar(
    price_history: DataFrame, promotions: DataFrame, date_bins: DateBins
) -> DataFrame:
    """Materialize `PRICE_COLUMNS` ranges for every product and date with a price or discount."""
    candidates = union_all(
        [
            _build_price_candidates(price_history),
            _build_promotion_candidates(promotions),
        ]
    )
    ranges = _with_price_columns(resolve_overlaps(candidates, "product_id", date_bins))
    return materialize_with_join_hint(ranges.select(*_RANGE_COLUMNS, *PRICE_COLUMNS))


def build_pricing_bins(staging: Staging, *sale_dates: DataFrame) -> DateBins:
    """Build date bins from the price and promotion start dates, plus any `sale_dates` given."""
    return DateBins.of_days(
        *sale_dates,
        staging.read(models.PRICE_HISTORY).select("valid_from"),
        staging.read(models.PROMOTIONS).select("promo_start_date"),
    )


def with_prices(
    sales: DataFrame, calendar: DataFrame, date_bins: DateBins
) -> DataFrame:
    """Add the `PRICE_COLUMNS` in effect on the sale date to batch or streaming sales."""
    return range_join_on_day(
        sales, calendar, "product_id", "sale_date", date_bins
    ).withColumns(
        {
            "on_promo": F.coalesce("on_promo", F.lit(False)),
            "discount_pct": _discount_or_zero("discount_pct"),
        }
    )


def _resolve_overlaps_in_span(span: DateRange, *candidates: DataFrame) -> DataFrame:
    clipped = clip_intervals(union_all(candidates), span)
    return resolve_overlaps(clipped, "product_id", DateBins.of_span(span))


def _build_listing_ranges(
    products: DataFrame, span: DateRange, carry: Sequence[str]
) -> DataFrame:
    """Build a full-span range for each product to fill the gaps between its price periods."""
    return not_null(products, "product_id").select(
        "product_id",
        F.lit(span.start).alias("first_day"),
        F.lit(span.end).alias("last_day"),
        F.struct(F.lit(True).alias("is_listed"), *carry).alias("listing"),
    )


def _filter_listed(ranges: DataFrame) -> DataFrame:
    return ranges.select("*", "listing.*").filter("is_listed")


def _build_price_candidates(price_history: DataFrame) -> DataFrame:
    """Build candidate price ranges. Overlaps resolve to the latest start, then the latest load."""
    return not_null(price_history, "product_id", "list_price_eur").selectExpr(
        "product_id",
        "valid_from AS first_day",
        "valid_to AS last_day",
        "struct(valid_from, loaded_at, list_price_eur) AS price",
    )


def _build_promotion_candidates(promotions: DataFrame) -> DataFrame:
    """Build candidate promotion ranges. Overlaps resolve to the highest ID; discounts never stack."""
    rank = id_sort_key(F.col("promo_id")).alias("rank")
    return not_null(promotions, "product_id", "discount_pct").select(
        "product_id",
        F.col("promo_start_date").alias("first_day"),
        F.col("promo_end_date").alias("last_day"),
        F.struct(rank, "loaded_at", "discount_pct").alias("promotion"),
    )


def _with_price_columns(ranges: DataFrame) -> DataFrame:
    return ranges.withColumns(
        {
            "list_price_eur": F.col("price.list_price_eur"),
            "on_promo": F.isnotnull("promotion"),
            "discount_pct": _discount_or_zero("promotion.discount_pct"),
        }
    ).withColumn(
        "shelf_price_eur", shelf_price(F.col("list_price_eur"), F.col("discount_pct"))
    )


def _discount_or_zero(discount_col: str) -> Column:
    return F.coalesce(discount_col, F.lit(0).cast("decimal(5,2)"))


@job
def daily_list_price(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Return the list price per product and day. Prices are not forward-filled across gaps."""
    staging = Staging.of_folder(spark, data_dir)
    ranges = build_list_price_ranges(staging.products(), staging.price_history(), span)
    return explode_days(ranges, ["product_id"], "price_date")


@job
def daily_promotions(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Return one row per product and promotion day, with the effective discount."""
    ranges = build_promotion_ranges(
        Staging.of_folder(spark, data_dir).promotions(), span
    )
    return explode_days(ranges, ["product_id"], "promo_date")


@job
def daily_shelf_price(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Return the shelf price (list price less any discount) per product and day."""
    ranges = build_staged_shelf_prices(Staging.of_folder(spark, data_dir), span)
    return explode_days(ranges, ["product_id"], "price_date")


@job
def price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale with the list price, promotion and shelf price on its sale date."""
    staging = Staging.of_folder(spark, data_dir)
    date_bins = build_pricing_bins(staging, staging.sales("sale_date"))
    calendar = build_price_calendar(
        staging.price_history(), staging.promotions(), date_bins
    )
    sales = staging.sales(
        "sale_date", "store_id", "product_id", "units_sold", "unit_price_eur"
    )
    return with_prices(sales, calendar, date_bins)
