"""Definitions of the seven source feeds: landing folders, file name patterns and columns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

SOURCE_FILE = "_source_file"
LOADED_AT = "_loaded_at"
DOCUMENT = "raw_json"

# File names may end in a numeric sender ID, as in products_017.csv.
_SENDER_SUFFIX_PATTERN = "(?:_[0-9]+)?"


@dataclass(frozen=True)
class Feed:
    """A source feed. `stem` is a regex for its file names without the extension."""

    name: str
    folder: str
    stem: str
    columns: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def holds_documents(self) -> bool:
        return self.columns == (DOCUMENT,)

    @property
    def landed_name(self) -> str:
        """A regex matching the feed's file names in the landing zone."""
        return f"{self.stem}[.]{'json' if self.holds_documents else 'csv'}"

    @property
    def raw_schema(self) -> StructType:
        """The raw table schema: business columns as strings, followed by the lineage columns."""
        schema = build_string_schema(*self.columns, SOURCE_FILE)
        return schema.add(StructField(LOADED_AT, TimestampType()))


def build_string_schema(*columns: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def make_master_feed(name: str, *columns: str) -> Feed:
    return Feed(name, "master", re.escape(name) + _SENDER_SUFFIX_PATTERN, columns)


def get_distinct_columns(feeds: tuple[Feed, ...]) -> tuple[str, ...]:
    """Return the distinct columns of `feeds` in order of first appearance."""
    return tuple(dict.fromkeys(column for feed in feeds for column in feed.columns))


PRODUCTS = make_master_feed(
    "products",
    "product_id",
    "ean",
    "product_name",
    "category",
    "brand",
    "unit_size",
    "unit_cost",
    "initial_list_price",
)
STORES = make_master_feed(
    "stores", "store_id", "store_name", "city", "region", "store_format", "opened_date"
)
PRICE_HISTORY = make_master_feed(
    "price_history", "product_id", "list_price", "valid_from", "valid_to"
)
PROMOTIONS = make_master_feed(
    "promotions", "promo_id", "product_id", "start_date", "end_date", "discount_pct"
)
POS_SALES = Feed(
    "pos_sales",
    "sales",
    "pos_sales_[0-9]{4}_(?:0[1-9]|1[0-2])" + _SENDER_SUFFIX_PATTERN,
    ("sale_date", "store_id", "product_id", "units_sold", "unit_price", "promo_flag"),
)
COMPETITOR_PRICES = Feed("competitor_prices", "competitor", ".*", (DOCUMENT,))
WEATHER = Feed("weather", "weather", "weather_berlin", (DOCUMENT,))

MASTER_FEEDS = (PRODUCTS, STORES, PRICE_HISTORY, PROMOTIONS)
CSV_FEEDS = (*MASTER_FEEDS, POS_SALES)
FEEDS = (*CSV_FEEDS, COMPETITOR_PRICES, WEATHER)


def get_feeds_with_masters(master_feeds: Sequence[Feed]) -> tuple[Feed, ...]:
    """Return all feeds, with `master_feeds` replacing the default master feeds."""
    return (*master_feeds, *(feed for feed in FEEDS if feed not in MASTER_FEEDS))
