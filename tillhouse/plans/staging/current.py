"""Intermediate models that deduplicate staged rows to the current record for each key.

Loads are append-only, so a key may have several staged rows. The row from the latest load is kept.
Ties are broken by column values, which makes the result independent of arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import (
    Bucketing,
    deduplicate_by_key,
    deduplicate_by_key_sql,
)
from tillhouse.plans.staging import models
from tillhouse.plans.staging.models import Model


@dataclass(frozen=True)
class DeduplicationRule:
    """Keeps one row per `keys`: the greatest by load time, then `tie_break`, then source file."""

    model: Model
    keys: tuple[str, ...]
    tie_break: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"int_current_{self.model.feed.name}"

    def apply(self, staged_df: DataFrame) -> DataFrame:
        """Deduplicate `staged_df` and preserve its columns, which need not include `source_file`."""
        order_by = [name for name in self._precedence() if name in staged_df.columns]
        deduplicated_df = deduplicate_by_key(staged_df, self.keys, order_by)
        return self.model.derive(deduplicated_df).select(*staged_df.columns)

    def sql(self, staging_view: str, bucketing: Bucketing | None = None) -> str:
        """Return the SQL for a view of the deduplicated rows, without `source_file`."""
        dedup_sql = deduplicate_by_key_sql(
            staging_view, self.keys, self._precedence()[:-1], bucketing
        )
        derived_exprs = (
            f"{column.expression} AS {column.name}" for column in self.model.derived
        )
        return f"SELECT {', '.join(['*', *derived_exprs])} FROM ({dedup_sql})"

    def _precedence(self) -> tuple[str, ...]:
        return ("loaded_at", *self.tie_break, "source_file")


PRODUCTS = DeduplicationRule(
    models.PRODUCTS,
    ("product_id",),
    (
        "ean",
        "product_name",
        "category",
        "brand",
        "unit_size",
        "unit_cost_eur",
        "initial_list_price_eur",
    ),
)
STORES = DeduplicationRule(
    models.STORES,
    ("store_id",),
    ("store_name", "city", "region", "store_format", "opened_date"),
)
POS_SALES = DeduplicationRule(
    models.POS_SALES,
    ("product_id", "store_id", "sale_date"),
    ("units_sold", "unit_price_eur", "is_promo"),
)
WEATHER = DeduplicationRule(
    models.WEATHER, ("weather_date",), ("temp_max_c", "temp_min_c", "precipitation_mm")
)


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Keep one positive price per competitor, barcode and day: latest load first, then lowest."""
    price = F.col("competitor_price_eur")
    deduplicated_df = deduplicate_by_key(
        quotes.filter(price > 0),
        ("ean", "competitor_name", "observed_at"),
        ["loaded_at", (-price).alias("cheapness"), "competitor_price_eur"],
    )
    return deduplicated_df.drop("cheapness")
