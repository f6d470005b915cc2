"""Read access to the staging layer for downstream jobs, plus one job per staging model."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import (
    prevent_filter_pushdown,
    get_partition_count_for_rows,
)
from tillhouse.plans.staging import current, models
from tillhouse.plans.staging.current import DeduplicationRule
from tillhouse.plans.staging.models import Model
from tillhouse.registry import job
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.tables import PICKUP_SALES, read_table


class Staging:
    """Provides lazy DataFrames for the staging models and their deduplicated current rows."""

    def __init__(self, read: Callable[[Model], DataFrame]) -> None:
        self.read = cache(read)

    @classmethod
    def of_folder(
        cls, spark: SparkSession, data_dir: str, strict: bool = False
    ) -> Staging:
        """Create a staging layer over the raw tables in `data_dir`."""
        return cls(
            lambda model: model.apply(
                read_table(spark, data_dir, model.feed.table), strict
            )
        )

    @classmethod
    def of_pickup_orders(cls, spark: SparkSession, data_dir: str) -> Staging:
        """Create a staging layer over `data_dir`, reading pickup orders instead of POS sales."""

        def read(model: Model) -> DataFrame:
            table = PICKUP_SALES if model is models.POS_SALES else model.feed.table
            return model.apply(read_table(spark, data_dir, table))

        return cls(read)

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse) -> Staging:
        """Create a staging layer over the warehouse's published staging views."""
        return cls(lambda model: warehouse.staging.read(model.name))

    def products(self) -> DataFrame:
        return self.read(models.PRODUCTS)

    def stores(self) -> DataFrame:
        return self.read(models.STORES)

    def price_history(self) -> DataFrame:
        return self._typed_once(models.PRICE_HISTORY)

    def promotions(self) -> DataFrame:
        return self._typed_once(models.PROMOTIONS)

    def weather(self) -> DataFrame:
        return self.read(models.WEATHER)

    def sales(self, *columns: str) -> DataFrame:
        """Read only the given sales columns, parsing each value once."""
        return prevent_filter_pushdown(self.read(models.POS_SALES).select(*columns))

    def quotes(self, *columns: str) -> DataFrame:
        """Read the given competitor quote columns, parsing each value once."""
        return prevent_filter_pushdown(
            self.read(models.COMPETITOR_PRICES).select(*columns)
        )

    def current_products(self) -> DataFrame:
        return self._current(current.PRODUCTS)

    def current_stores(self) -> DataFrame:
        return self._current(current.STORES)

    def current_sales(self) -> DataFrame:
        """Return deduplicated sales, partitioned by product and store and sorted within partitions.

        Nearly every sale has one version, so map-side deduplication would sort whole input splits
        for no benefit. The rows are therefore counted and repartitioned first.
        """
        rule = current.POS_SALES
        staged_df = self.read(rule.model)
        num_partitions = get_partition_count_for_rows(
            staged_df.sparkSession, staged_df.count()
        )
        partitioned_df = self._typed_once(rule.model).repartition(
            num_partitions, "product_id", "store_id"
        )
        return rule.model.derive(rule.apply(partitioned_df))

    def current_weather(self) -> DataFrame:
        return self._current(current.WEATHER)

    def usable_quotes(self) -> DataFrame:
        return current.usable_quotes(self._typed_once(models.COMPETITOR_PRICES))

    def _current(self, rule: DeduplicationRule) -> DataFrame:
        return rule.model.derive(rule.apply(self._typed_once(rule.model)))

    def _typed_once(self, model: Model) -> DataFrame:
        """Read a model's non-derived business columns and `loaded_at`, parsing each value once."""
        derived_names = (column.name for column in model.derived)
        return prevent_filter_pushdown(
            self.read(model).drop("source_file", *derived_names)
        )


@job
def stg_products(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage the product master, with unit cost and initial list price in euros."""
    return Staging.of_folder(spark, data_dir, strict).read(models.PRODUCTS)


@job
def stg_stores(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage the store master, with opening dates parsed."""
    return Staging.of_folder(spark, data_dir, strict).read(models.STORES)


@job
def stg_price_history(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage list price periods, flagging open-ended ones as current."""
    return Staging.of_folder(spark, data_dir, strict).read(models.PRICE_HISTORY)


@job
def stg_promotions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage promotions, with the discount in percent and the duration in days."""
    return Staging.of_folder(spark, data_dir, strict).read(models.PROMOTIONS)


@job
def stg_pos_sales(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage POS sales, with a promotion flag and revenue. Prices are already net of discount."""
    return Staging.of_folder(spark, data_dir, strict).read(models.POS_SALES)


@job
def stg_competitor_prices(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flatten the competitor feed's documents to one row per quote."""
    return Staging.of_folder(spark, data_dir, strict).read(models.COMPETITOR_PRICES)


@job
def stg_weather(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Flatten the weather documents' parallel arrays to one row per day."""
    return Staging.of_folder(spark, data_dir, strict).read(models.WEATHER)
