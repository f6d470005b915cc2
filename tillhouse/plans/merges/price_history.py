"""Maintain a gapless list price history as new and backdated changes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.batches import DEFAULT_BATCHES, split_by_time
from tillhouse.operators.frames import not_null
from tillhouse.operators.intervals import build_periods
from tillhouse.operators.ranking import deduplicate_by_key
from tillhouse.plans.pricing.periods import PERIOD_COLUMNS, get_requested_prices
from tillhouse.plans.staging.layer import Staging
from tillhouse.registry import job
from tillhouse.sources.tables import read_table
from tillhouse.sources.versioned import VersionedTable, hash_bucket
from tillhouse.workspace import resolve_job_folder


class PriceHistory:
    """A persisted table with one deduplicated price per product and effective date.

    A row that repeats the previous price does not start a period and has a null `valid_to`. It is
    retained because a backdated change may later fall between the two rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, hash_bucket("product_id"))

    def merge_history(self, history: DataFrame) -> None:
        """Merge the start dates and prices of staged periods, ignoring their end dates."""
        self.table.merge(
            _history_to_price_points(history), ["product_id"], _rebuild_periods
        )

    def merge_changes(self, changes: DataFrame) -> None:
        """Merge a batch of change requests, closing or splitting only their products' periods."""
        self.table.merge(
            get_requested_prices(changes), ["product_id"], _rebuild_periods
        )

    def periods(self) -> DataFrame:
        """Return the price periods, each with its `origin`: `history` or `change`."""
        return _points_to_periods(self.table.read())


def merge_price_periods(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute `PriceHistory.periods` after all changes, without persisting a table."""
    points = _history_to_price_points(history).unionByName(
        get_requested_prices(changes)
    )
    return _points_to_periods(_rebuild_periods(points))


def _history_to_price_points(history: DataFrame) -> DataFrame:
    return not_null(history, "list_price_eur").selectExpr(
        "product_id",
        "valid_from",
        "loaded_at AS received_at",
        "bigint(NULL) AS change_id",
        "list_price_eur",
    )


def _points_to_periods(points: DataFrame) -> DataFrame:
    return not_null(points, "valid_to").selectExpr(
        *PERIOD_COLUMNS, "IF(change_id IS NULL, 'history', 'change') AS origin"
    )


def _rebuild_periods(points: DataFrame) -> DataFrame:
    """Deduplicate price points per product and effective date, then rebuild the periods.

    Change requests take precedence over history rows; otherwise the latest received row is kept.
    """
    deduplicated = deduplicate_by_key(
        points,
        ["product_id", "valid_from"],
        [
            F.isnotnull("change_id").alias("is_change"),
            "received_at",
            "change_id",
            "list_price_eur",
        ],
    )
    prev_price = F.lag("list_price_eur").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    flagged = deduplicated.withColumn(
        "differs", ~F.col("list_price_eur").eqNullSafe(prev_price)
    )
    return build_periods(flagged, "product_id", F.col("differs")).drop(
        "is_change", "differs"
    )


@job
def merge_price_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge price change requests, in order of arrival, into the list price history."""
    history = PriceHistory(spark, resolve_job_folder(spark, output, "price_history"))
    history.merge_history(Staging.of_folder(spark, data_dir).price_history())
    changes = read_table(spark, data_dir, "price_changes")
    for batch in split_by_time(changes, "received_at", batches):
        history.merge_changes(batch)
    return history.periods()
