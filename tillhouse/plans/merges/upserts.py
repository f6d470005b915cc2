"""Upsert incremental loads into tables with one current row per key.

The row kept for a key depends only on the data, so loads can be reordered, rebatched or replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import month_start
from tillhouse.operators.batches import DEFAULT_BATCHES, split_by_time
from tillhouse.plans.staging import current, models
from tillhouse.plans.staging.current import DeduplicationRule
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.sources.versioned import VersionedTable
from tillhouse.workspace import resolve_job_folder, run_concurrently


class SalesTable:
    """Current sales, partitioned by month in `folder/current`.

    Rows with a null key column are quarantined in `folder/set_aside`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.current = VersionedTable(
            spark, f"{folder}/current", month_start("sale_date")
        )
        self.set_aside = VersionedTable(spark, f"{folder}/set_aside")

    def upsert(self, sales: DataFrame) -> None:
        """Upsert a batch of staged sales and quarantine rows with a null key column."""
        dedup_rule = current.POS_SALES
        run_concurrently(
            self.current.spark,
            [
                lambda: self.current.merge(sales, dedup_rule.keys, dedup_rule.apply),
                lambda: self._keep_keyless(sales),
            ],
        )

    def _keep_keyless(self, sales: DataFrame) -> None:
        null_key_rows = sales.filter(
            " OR ".join(f"{key} IS NULL" for key in current.POS_SALES.keys)
        )
        if self.set_aside.exists():
            null_key_rows = null_key_rows.exceptAll(self.set_aside.read())
        self.set_aside.append(null_key_rows)


def load_batches(
    spark: SparkSession, data_dir: str, model: models.Model, batches: int
) -> list[DataFrame]:
    """Split a staging model's rows into `batches` groups of complete loads, oldest first."""
    return split_by_time(
        Staging.of_folder(spark, data_dir).read(model), "loaded_at", batches
    )


def _upsert_master(
    spark: SparkSession,
    data_dir: str,
    dedup_rule: DeduplicationRule,
    output: str | None,
    batches: int,
) -> DataFrame:
    table = VersionedTable(
        spark, resolve_job_folder(spark, output, dedup_rule.model.feed.name)
    )
    for batch in load_batches(spark, data_dir, dedup_rule.model, batches):
        table.merge(batch, dedup_rule.keys, dedup_rule.apply)
    return table.read()


@job
def upsert_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert product master loads into a table with one current row per product."""
    return _upsert_master(spark, data_dir, current.PRODUCTS, output, batches)


@job
def upsert_stores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert store master loads into a table with one current row per store."""
    return _upsert_master(spark, data_dir, current.STORES, output, batches)


@job
def upsert_pos_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert sales loads, late rows and corrections into one row per day, store and product."""
    table = SalesTable(spark, resolve_job_folder(spark, output, "pos_sales"))
    for batch in load_batches(spark, data_dir, models.POS_SALES, batches):
        table.upsert(batch)
    return table.current.read()
