"""Incrementally refresh the monthly store sales mart with late-arriving rows and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import sum_subtotals, row_count, total, total_units
from tillhouse.operators.batches import DEFAULT_BATCHES
from tillhouse.operators.frames import not_null
from tillhouse.plans.merges.upserts import load_batches
from tillhouse.plans.staging import current, models
from tillhouse.registry import job
from tillhouse.sources.versioned import VersionedTable
from tillhouse.workspace import resolve_job_folder, stash

_LOAD_KEY = list(models.LINEAGE)


def monthly_store_sales(sales: DataFrame) -> DataFrame:
    """Aggregate current sales into row and product counts, units and revenue per store-month."""
    per_product = sales.groupBy(
        "store_id", month_start("sale_date").alias("sale_month"), "product_id"
    ).agg(
        row_count(),
        total_units().alias("units"),
        total("revenue_eur").alias("revenue_eur"),
        total("revenue_eur", F.col("is_promo")).alias("promo_revenue_eur"),
    )
    total_rows, *measures = sum_subtotals(
        per_product, "row_count", "units", "revenue_eur", "promo_revenue_eur"
    )
    return per_product.groupBy("store_id", "sale_month").agg(
        total_rows, F.count("*").alias("product_count"), *measures
    )


class MonthlyMart:
    """Monthly totals, the current sales they aggregate, and a ledger of applied loads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.sales = VersionedTable(spark, f"{folder}/sales", month_start("sale_date"))
        self.totals = VersionedTable(spark, f"{folder}/totals", F.col("sale_month"))
        self.ledger = VersionedTable(spark, f"{folder}/applied_loads")

    def refresh(self, sales: DataFrame) -> None:
        """Merge a batch of sales and recompute only the affected store-months.

        A load may span several batches, so its rows in a batch are skipped only if the ledger has
        an entry with the same row count and checksum. The ledger is written last, so a batch is
        reprocessed after a failure. This is safe because the preceding steps are idempotent.
        """
        row_hash = F.xxhash64(*sales.columns, *map(F.isnull, sales.columns))
        checksum = F.sum(row_hash.cast("decimal(20,0)"))
        loads = sales.groupBy(*_LOAD_KEY).agg(row_count(), checksum.alias("checksum"))
        if self.ledger.exists():
            loads = stash(loads.join(self.ledger.read(), loads.columns, "left_anti"))
            sales = sales.join(loads, _LOAD_KEY, "left_semi")
        dedup_rule = current.POS_SALES
        self.sales.merge(sales.drop("source_file"), dedup_rule.keys, dedup_rule.apply)

        month = month_start("sale_date").alias("sale_month")
        affected_keys = stash(
            not_null(sales, *dedup_rule.keys).select("store_id", month).distinct()
        )
        stored_sales = self.sales.read(self.totals.partitions_of(affected_keys)).select(
            "*", month
        )
        affected_sales = stored_sales.join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        self.totals.merge(
            stash(monthly_store_sales(affected_sales)), affected_keys.columns
        )
        self.ledger.append(loads)


@job
def refresh_monthly_mart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Apply unprocessed loads to the monthly store sales mart."""
    mart = MonthlyMart(spark, resolve_job_folder(spark, output, "monthly_store_sales"))
    for batch in load_batches(spark, data_dir, models.POS_SALES, batches):
        mart.refresh(batch)
    return mart.totals.read()
