"""Audits for model invariants that the declarative data tests cannot express."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.domain import OPEN_END_DATE, TRADING_DATE_RANGE, DateRange
from tillhouse.functions.dates import in_date_range
from tillhouse.functions.measures import total
from tillhouse.functions.text import id_sort_key
from tillhouse.operators.calendar import build_date_spine
from tillhouse.operators.frames import (
    prevent_filter_pushdown,
    not_null,
    get_partition_count_for_rows,
    union_all,
)
from tillhouse.operators.intervals import clip_intervals, find_overlapping_pairs
from tillhouse.operators.ranking import deduplicate_by_key
from tillhouse.plans.staging import models
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job

_GRAIN_COLUMNS = ["sale_date", "store_id", "product_id"]
_READING_COLUMNS = ("temp_max_c", "temp_min_c", "precipitation_mm")


def find_grain_violations(sales: DataFrame) -> DataFrame:
    """Find duplicate (date, store, product) keys and report whether their rows conflict.

    Duplicates are rare, so map-side aggregation would hold nearly every key of an input split in
    memory. Rows are repartitioned first instead, and only those that share a key are compared.
    """
    value_cols = ("units_sold", "unit_price_eur", "is_promo")
    grain_window = Window.partitionBy("product_id", "store_id", "sale_date")
    return (
        not_null(
            prevent_filter_pushdown(
                sales.select(*_GRAIN_COLUMNS, *value_cols, *models.LINEAGE)
            ),
            *_GRAIN_COLUMNS,
        )
        .repartition(
            get_partition_count_for_rows(sales.sparkSession, sales.count()),
            "product_id",
            "store_id",
        )
        .withColumn("row_count", F.count("*").over(grain_window))
        .filter("row_count > 1")
        .groupBy(*_GRAIN_COLUMNS, "row_count")
        .agg(
            F.count_distinct(F.struct(*value_cols)).alias("version_count"),
            F.count_distinct(F.struct(*models.LINEAGE)).alias("load_count"),
        )
        .withColumn(
            "kind", F.when(F.col("version_count") == 1, "repeat").otherwise("conflict")
        )
    )


def check_period_coverage(
    products: DataFrame, price_history: DataFrame, span: DateRange
) -> DataFrame:
    """Check that each product's price periods cover `span` exactly once, with one open-ended."""
    periods = (
        not_null(price_history, "product_id")
        .selectExpr(
            "product_id", "list_price_eur", "valid_from first_day", "valid_to last_day"
        )
        .distinct()
        .selectExpr(
            "*",
            "list_price_eur IS NOT NULL AND (first_day <= last_day) IS TRUE AS intact",
        )
    )
    is_valid = F.col("intact")
    coverage_inputs = [
        not_null(products.select("product_id"), "product_id"),
        periods.select(
            "product_id",
            "intact",
            (F.col("last_day") == OPEN_END_DATE).alias("is_open"),
        ),
        _compute_overlap_depths(clip_intervals(periods.filter(is_valid), span)),
    ]
    return (
        union_all(coverage_inputs)
        .groupBy("product_id")
        .agg(
            F.count(is_valid).alias("period_count"),
            F.count_if(~is_valid).alias("broken_periods"),
            F.count_if(is_valid & F.col("is_open")).alias("open_periods"),
            (span.days - total("days", F.col("depth") > 0)).alias("gap_days"),
            total("days", F.col("depth") > 1).alias("overlap_days"),
        )
        .withColumn(
            "is_sound",
            F.expr("open_periods = 1 AND broken_periods + gap_days + overlap_days = 0"),
        )
    )


def _compute_overlap_depths(periods: DataFrame) -> DataFrame:
    """Return segments per product with their length (`days`) and active period count (`depth`).

    Start and end events are summed per day first, so the window has at most one row per day.
    """
    boundary_events = periods.selectExpr(
        "product_id", "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (day, step)"
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    return (
        boundary_events.groupBy("product_id", "day")
        .agg(F.sum("step").alias("step"))
        .select(
            "product_id",
            F.sum("step").over(product_window).alias("depth"),
            F.datediff(F.lead("day").over(product_window), "day").alias("days"),
        )
    )


def count_barcode_usage(products: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count the current products and competitor quotes for each barcode."""
    quote_counts = quotes.groupBy("ean", "competitor_name").agg(
        F.count("*").alias("quotes"), F.max("observed_at").alias("observed_at")
    )
    barcode_usage = (
        not_null(
            union_all([products.selectExpr("ean", "1 AS products"), quote_counts]),
            "ean",
        )
        .groupBy("ean")
        .agg(
            total("products").alias("product_count"),
            total("quotes").alias("quote_count"),
            F.count("competitor_name").alias("competitor_count"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )
    status = (
        F.when(F.col("product_count") == 0, "unknown")
        .when(F.col("quote_count") == 0, "unquoted")
        .when(F.col("product_count") > 1, "ambiguous")
        .otherwise("matched")
    )
    return barcode_usage.select(
        "ean", status.alias("status"), *barcode_usage.columns[1:]
    )


def find_weather_issues(weather: DataFrame, span: DateRange) -> DataFrame:
    """Find dates that do not have exactly one complete weather row or that fall outside `span`."""
    readings = not_null(weather, "weather_date").select(
        "weather_date",
        F.struct(*_READING_COLUMNS).alias("readings"),
        F.expr(" OR ".join(f"{name} IS NULL" for name in _READING_COLUMNS)).alias(
            "incomplete"
        ),
    )
    row_count = F.count("readings")
    problem = (
        F.when(row_count == 0, "missing")
        .when(~in_date_range("weather_date", span), "outside_span")
        .when(F.min("readings") != F.max("readings"), "conflicting")
        .when(row_count > 1, "repeated")
        .when(F.max("incomplete"), "incomplete")
    )
    return (
        union_all(
            [readings, build_date_spine(weather.sparkSession, span, "weather_date")]
        )
        .groupBy("weather_date")
        .agg(problem.alias("problem"), row_count.alias("row_count"))
        .filter("problem IS NOT NULL")
    )


def find_promotion_overlaps(promotions: DataFrame) -> DataFrame:
    """Find overlapping pairs of promotions per product, using the latest valid version of each."""
    promo_ranges = promotions.withColumnsRenamed(
        {"promo_start_date": "first_day", "promo_end_date": "last_day"}
    )
    latest_promotions = deduplicate_by_key(
        promo_ranges.filter("first_day <= last_day"),
        ["product_id", "promo_id"],
        ["loaded_at", "first_day", "last_day"],
    ).drop("loaded_at")
    sort_keys = (
        id_sort_key(F.col("earlier.promo_id")),
        id_sort_key(F.col("later.promo_id")),
    )
    return (
        find_overlapping_pairs(latest_promotions, "product_id", "promo_id")
        .select(
            "product_id",
            F.least(*sort_keys)["id"].alias("first_promo_id"),
            F.greatest(*sort_keys)["id"].alias("second_promo_id"),
            F.col("later.first_day").alias("overlap_from"),
            F.least("earlier.last_day", "later.last_day").alias("overlap_to"),
        )
        .withColumn("overlap_days", F.datediff("overlap_to", "overlap_from") + 1)
    )


@job
def check_sales_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report (date, store, product) keys with multiple sales rows, as repeats or conflicts."""
    return find_grain_violations(
        Staging.of_folder(spark, data_dir).read(models.POS_SALES)
    )


@job
def check_price_periods(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Report gaps, overlaps, and invalid or open-ended periods in each product's price history."""
    staging = Staging.of_folder(spark, data_dir)
    return check_period_coverage(staging.products(), staging.price_history(), span)


@job
def check_ean_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each barcode's quote-to-product link as matched, ambiguous, unquoted or unknown."""
    staging = Staging.of_folder(spark, data_dir)
    quotes = staging.quotes("ean", "competitor_name", "observed_at")
    return count_barcode_usage(staging.current_products(), quotes)


@job
def check_weather_days(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Report dates with missing, duplicate, conflicting, incomplete or out-of-range weather data."""
    return find_weather_issues(Staging.of_folder(spark, data_dir).weather(), span)


@job
def overlapping_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of promotions that run on the same product at the same time."""
    return find_promotion_overlaps(Staging.of_folder(spark, data_dir).promotions())
