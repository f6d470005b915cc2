"""Detect sales anomalies per store and product: long gaps and spikes in units sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.domain import TRADING_DATE_RANGE, DateRange
from tillhouse.functions.dates import in_date_range, count_trading_days
from tillhouse.operators.frames import not_null
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job

_STORE_PRODUCT_KEY = ("store_id", "product_id")
_BITMAP_DAYS = 64


def find_sales_gaps(
    sales: DataFrame,
    span: DateRange,
    min_selling_days: int = 150,
    min_missed_days: int = 18,
) -> DataFrame:
    """Find gaps of at least `min_missed_days` trading days between a pair's consecutive sales.

    Only store-product pairs with at least `min_selling_days` selling days are reported. Sales are
    pre-aggregated into date bins with their first sale, last sale and a bitmap of selling days. A
    bin is too short to contain a qualifying gap, so only gaps between bins need checking.
    """
    bin_days = min(min_missed_days + 1, _BITMAP_DAYS)
    binned_sales = (
        not_null(sales, *_STORE_PRODUCT_KEY)
        .filter(in_date_range("sale_date", span) & (F.col("units_sold") > 0))
        .withColumn("day_no", F.datediff("sale_date", F.lit(span.start)))
        .groupBy(*_STORE_PRODUCT_KEY, F.expr(f"day_no div {bin_days}"))
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.expr(f"bit_count(bit_or(shiftleft(1L, day_no % {bin_days})))").alias(
                "days"
            ),
        )
    )
    pair_window = Window.partitionBy(*_STORE_PRODUCT_KEY)
    next_sale = F.lead("first_sale").over(pair_window.orderBy("first_sale"))
    return binned_sales.select(
        *_STORE_PRODUCT_KEY,
        F.col("last_sale").alias("last_sale_date"),
        next_sale.alias("next_sale_date"),
        count_trading_days(F.date_add("last_sale", 1), next_sale).alias("missed_days"),
        F.sum("days").over(pair_window).alias("selling_days"),
    ).filter(f"selling_days >= {min_selling_days} AND missed_days >= {min_missed_days}")


def find_unit_spikes(
    sales: DataFrame, min_days: int = 20, min_score: float = 8.0
) -> DataFrame:
    """Find sales more than `min_score` median absolute deviations above the store-product median.

    `sales` has one row per day, store and product, so the number of days bounds each window's size.
    """
    # Current sales are already ordered by these keys, which avoids a sort.
    pair_window = Window.partitionBy("product_id", "store_id")
    deviation = F.col("units") - F.col("median_units")
    return (
        sales.filter("units_sold > 0")
        .select(
            "sale_date",
            *_STORE_PRODUCT_KEY,
            "units_sold",
            F.col("units_sold").cast("long").alias("units"),
        )
        .withColumns(
            {
                "days": F.count("*").over(pair_window),
                "peak": F.max("units").over(pair_window),
                "median_units": F.median("units").over(pair_window),
            }
        )
        # The score never exceeds the deviation, so drop low-peak pairs before computing the MAD.
        .filter(f"days >= {min_days} AND peak - median_units > {min_score}")
        .withColumn("mad_units", F.median(F.abs(deviation)).over(pair_window))
        .withColumn("score", deviation / F.greatest("mad_units", F.lit(1.0)))
        .filter(F.col("score") > min_score)
        .drop("units", "days", "peak")
    )


@job
def sales_gaps(
    spark: SparkSession, data_dir: str, span: DateRange = TRADING_DATE_RANGE
) -> DataFrame:
    """Find likely stock-outs: sales gaps of three weeks or more in products a store sells often."""
    sales = Staging.of_folder(spark, data_dir).sales(
        "sale_date", *_STORE_PRODUCT_KEY, "units_sold"
    )
    return find_sales_gaps(sales, span)


@job
def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose units are far above the median for that store and product."""
    return find_unit_spikes(Staging.of_folder(spark, data_dir).current_sales())
