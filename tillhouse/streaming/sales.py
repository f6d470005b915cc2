"""Streaming sales jobs: running totals, deduplication, price alerts and load validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import sum_subtotals, row_count
from tillhouse.operators.batches import DEFAULT_BATCHES
from tillhouse.operators.frames import not_null, union_all
from tillhouse.operators.intervals import DateBins
from tillhouse.plans.pricing.shelf import (
    build_price_calendar,
    build_pricing_bins,
    with_prices,
)
from tillhouse.plans.quality.data_tests import get_required_columns
from tillhouse.plans.staging import models
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.running import (
    computed_once,
    run_foreach_batch,
    build_streaming_staging,
)
from tillhouse.workspace import resolve_job_folder, stash

_SALE_COLUMNS = (
    "sale_date",
    "store_id",
    "product_id",
    "units_sold",
    "unit_price_eur",
    "is_promo",
)
_VALIDATION_STATUSES = ("incomplete", "unknown_store", "unknown_product", "accepted")


def write_daily_totals(sales: DataFrame, folder: str) -> VersionedTable:
    """Incrementally aggregate a sales stream into `folder/totals`, one row per day and store."""
    totals_table = VersionedTable(
        sales.sparkSession, f"{folder}/totals", month_start("sale_date")
    )
    keys = ("sale_date", "store_id")

    def merge_totals(df: DataFrame) -> DataFrame:
        # Rebalance because cached data keeps all its partitions, each writing a small file per month.
        return _sum_by(df, keys).hint("rebalance", "sale_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(_sum_by(batch_df, keys)) as subtotals:
            totals_table.merge(subtotals, keys, merge_totals, batch_id)

    # Project sales to the totals schema so one aggregation handles both sales and stored totals.
    increments = not_null(sales, *keys).selectExpr(
        *keys,
        "1L AS row_count",
        "bigint(units_sold) AS units",
        "CAST(revenue_eur AS DECIMAL(31, 2)) AS revenue_eur",
        "CAST(IF(is_promo, revenue_eur, NULL) AS DECIMAL(31, 2)) AS promo_revenue_eur",
    )
    run_foreach_batch(increments, folder, process_batch)
    return totals_table


def write_deduplicated_sales(sales: DataFrame, folder: str) -> VersionedTable:
    """Deduplicate a sales stream against `folder/sales` and append the new rows.

    Each batch is compared only with the month partitions that its rows belong to.
    """
    table = VersionedTable(
        sales.sparkSession, f"{folder}/sales", month_start("sale_date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df) as cached_df:
            tagged_dfs = [cached_df.withColumn("is_old", F.lit(False))]
            if table.exists():
                existing_df = table.read(table.partitions_of(cached_df))
                tagged_dfs.append(existing_df.withColumn("is_old", F.lit(True)))
            deduped_df = (
                union_all(tagged_dfs)
                .groupBy(*_SALE_COLUMNS)
                .agg(F.max("is_old").alias("is_old"))
            )
            table.append(
                models.POS_SALES.derive(
                    deduped_df.filter("NOT is_old").select(*_SALE_COLUMNS)
                ),
                batch_id,
            )

    run_foreach_batch(
        not_null(sales, "sale_date", "store_id", "product_id"), folder, process_batch
    )
    return table


def detect_price_alerts(
    sales: DataFrame, calendar: DataFrame, bins: DateBins
) -> DataFrame:
    """Return the batch or streaming sales whose price or promotion flag differs from the calendar."""
    price_mismatch = F.col("unit_price_eur") != F.col("shelf_price_eur")
    flag_mismatch = F.col("is_promo") != F.col("on_promo")
    mismatch_type = (
        F.when(price_mismatch & flag_mismatch, "both")
        .when(price_mismatch, "price")
        .when(flag_mismatch, "flag")
    )
    audited_df = with_prices(sales, calendar, bins).select(
        "sale_date",
        "store_id",
        "product_id",
        "unit_price_eur",
        "shelf_price_eur",
        F.expr("unit_price_eur - shelf_price_eur").alias("difference_eur"),
        "is_promo",
        "on_promo",
        mismatch_type.alias("problem"),
        "source_file",
    )
    return not_null(audited_df, "shelf_price_eur", "problem")


def write_price_alerts(
    sales: DataFrame, calendar: DataFrame, bins: DateBins, folder: str
) -> VersionedTable:
    """Append the price alerts from a sales stream to `folder/alerts`."""
    alerts_table = VersionedTable(sales.sparkSession, f"{folder}/alerts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.append(detect_price_alerts(batch_df, calendar, bins), batch_id)

    run_foreach_batch(sales, folder, process_batch)
    return alerts_table


def add_validation_status(
    sales: DataFrame, store_ids: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Add a `verdict` column: the first failed data test, or `accepted`. The IDs must be distinct."""
    required_columns = get_required_columns()[models.POS_SALES]
    status = (
        F.when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in required_columns)),
            "incomplete",
        )
        .when(F.isnull("known_store"), "unknown_store")
        .when(F.isnull("known_product"), "unknown_product")
        .otherwise("accepted")
    )
    return (
        sales.join(store_ids.withColumn("known_store", F.lit(True)), "store_id", "left")
        .join(
            product_ids.withColumn("known_product", F.lit(True)), "product_id", "left"
        )
        .select(*sales.columns, status.alias("verdict"))
    )


class SalesLoadValidator:
    """Writes accepted sales, quarantined sales with their status, and per-load counts to `folder`.

    Accepted and quarantined sales are partitions of one table, so each batch is written in a single
    pass and commit.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        partition = F.when(F.col("verdict") == "accepted", "accepted").otherwise(
            "quarantine"
        )
        self._sales = VersionedTable(spark, f"{folder}/sales", partition, gather=False)
        self.counts = VersionedTable(spark, f"{folder}/counts")

    def accepted(self) -> DataFrame:
        return self._sales.read(["accepted"]).drop("verdict")

    def quarantined(self) -> DataFrame:
        return self._sales.read(["quarantine"])

    def run(self, sales: DataFrame, stores: DataFrame, products: DataFrame) -> None:
        """Validate a stream of staged sales against the store and product master data."""
        store_ids = stash(stores.select("store_id").distinct())
        product_ids = stash(products.select("product_id").distinct())
        status_counts = [
            F.count_if(F.col("verdict") == s).alias(f"{s}_rows")
            for s in _VALIDATION_STATUSES
        ]
        keys = models.LINEAGE

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._sales.append(
                add_validation_status(batch_df, store_ids, product_ids), batch_id
            )
            grouped_by_load = self._sales.read_last_batch().groupBy(*keys)
            with computed_once(
                grouped_by_load.agg(row_count(), *status_counts)
            ) as counts_df:
                self.counts.merge(
                    counts_df, keys, lambda df: _sum_by(df, keys), batch_id
                )

        run_foreach_batch(sales, self.folder, process_batch)


def _sum_by(subtotals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    measures = (name for name in subtotals.columns if name not in keys)
    return subtotals.groupBy(*keys).agg(*sum_subtotals(subtotals, *measures))


@job
def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain daily units and revenue per store, including late-arriving sales."""
    folder = resolve_job_folder(spark, output, "daily_revenue")
    sales = build_streaming_staging(spark, data_dir, folder, batches).sales(
        "sale_date", "store_id", "units_sold", "is_promo", "revenue_eur"
    )
    return write_daily_totals(sales, folder).read()


@job
def stream_distinct_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Drop duplicate and reloaded sales from the stream while keeping corrections."""
    folder = resolve_job_folder(spark, output, "distinct_sales")
    sales = build_streaming_staging(spark, data_dir, folder, batches).sales(
        *_SALE_COLUMNS
    )
    return write_deduplicated_sales(sales, folder).read()


@job
def stream_price_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Emit an alert for each streamed sale with an incorrect price or promotion flag."""
    folder = resolve_job_folder(spark, output, "price_audit")
    static_staging = Staging.of_folder(spark, data_dir)
    bins = build_pricing_bins(static_staging)
    calendar = build_price_calendar(
        static_staging.price_history(), static_staging.promotions(), bins
    )
    sales = build_streaming_staging(spark, data_dir, folder, batches).sales(
        "sale_date",
        "store_id",
        "product_id",
        "unit_price_eur",
        "is_promo",
        "source_file",
    )
    return write_price_alerts(sales, calendar, bins, folder).read()


@job
def stream_load_checks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Validate streamed sales, quarantine invalid rows, and count rows by status for each load."""
    validator = SalesLoadValidator(
        spark, resolve_job_folder(spark, output, "load_checks")
    )
    static_staging = Staging.of_folder(spark, data_dir)
    sales = build_streaming_staging(spark, data_dir, validator.folder, batches).read(
        models.POS_SALES
    )
    validator.run(sales, static_staging.stores(), static_staging.products())
    return validator.counts.read()
