"""Streaming job that tracks the latest price and price change from competitor feed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.batches import DEFAULT_BATCHES
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.plans.staging.current import usable_quotes
from tillhouse.registry import job
from tillhouse.sources.versioned import VersionedTable, hash_bucket
from tillhouse.streaming.running import (
    computed_once,
    run_foreach_batch,
    build_streaming_staging,
)
from tillhouse.workspace import resolve_job_folder

_OFFER_KEY_COLUMNS = ("competitor_name", "ean")


def write_recent_quotes(quotes: DataFrame, folder: str) -> VersionedTable:
    """Upsert the latest two days of quotes per competitor and barcode into `folder/recent`.

    An older day can never re-enter the latest two, so no other state is needed.
    """
    table = VersionedTable(quotes.sparkSession, f"{folder}/recent", hash_bucket("ean"))

    def get_latest_two_quotes(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            usable_quotes(df), _OFFER_KEY_COLUMNS, [F.desc("observed_at")], 2, "recency"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(get_latest_two_quotes(batch_df)) as updates_df:
            table.merge(updates_df, _OFFER_KEY_COLUMNS, get_latest_two_quotes, batch_id)

    run_foreach_batch(quotes, folder, process_batch)
    return table


def compute_price_changes(recent_quotes: DataFrame) -> DataFrame:
    """Return the latest price, previous price and price change per competitor and barcode."""
    recency_window = Window.partitionBy(*_OFFER_KEY_COLUMNS).orderBy("recency")
    return (
        recent_quotes.select(
            *_OFFER_KEY_COLUMNS,
            "recency",
            "observed_at",
            F.col("competitor_price_eur").alias("price_eur"),
            F.lead("observed_at").over(recency_window).alias("previous_observed_at"),
            F.lead("competitor_price_eur")
            .over(recency_window)
            .alias("previous_price_eur"),
        )
        .filter("recency = 1")
        .drop("recency")
        .withColumn("change_eur", F.expr("price_eur - previous_price_eur"))
    )


@job
def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track the latest price and price change per competitor and barcode as documents arrive."""
    folder = resolve_job_folder(spark, output, "latest_quotes")
    quotes = build_streaming_staging(spark, data_dir, folder, batches).quotes(
        *_OFFER_KEY_COLUMNS, "observed_at", "competitor_price_eur", "loaded_at"
    )
    return compute_price_changes(write_recent_quotes(quotes, folder).read())
