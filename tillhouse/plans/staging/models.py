"""The seven staging models. They cast and rename, but never filter, deduplicate or fill nulls."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import OPEN_END_DATE
from tillhouse.functions import documents
from tillhouse.functions.casts import (
    DATE,
    EUROS,
    FLAG,
    PERCENT,
    MEASUREMENT,
    UNITS,
    TextCast,
)
from tillhouse.operators.frames import (
    Projections,
    apply_projections,
    apply_projections_sql,
)
from tillhouse.sources import feeds
from tillhouse.sources.feeds import DOCUMENT, LOADED_AT, SOURCE_FILE, Feed

_RAW_LINEAGE = [SOURCE_FILE, LOADED_AT]
LINEAGE = ("source_file", "loaded_at")


@dataclass(frozen=True)
class TypedColumn:
    """A staged column `name`, cast to `type` from the raw string column `raw`."""

    name: str
    type: TextCast
    raw: str


@dataclass(frozen=True)
class DerivedColumn:
    """A staged column computed from typed columns by a SQL expression."""

    name: str
    expression: str


@dataclass(frozen=True)
class Model:
    """A staging model. Plain names in `columns` are string columns passed through unchanged.

    For a JSON feed, `flatten` returns the projections that turn a raw document into rows of strings.
    """

    feed: Feed
    columns: tuple[str | TypedColumn, ...]
    derived: tuple[DerivedColumn, ...] = ()
    flatten: Callable[[bool], Projections] | None = None

    @property
    def name(self) -> str:
        return f"stg_{self.feed.name}"

    @property
    def column_names(self) -> list[str]:
        base_names = [
            column if isinstance(column, str) else column.name
            for column in self.columns
        ]
        return [*base_names, *(column.name for column in self.derived), *LINEAGE]

    @property
    def typed_columns(self) -> list[TypedColumn]:
        return [column for column in self.columns if isinstance(column, TypedColumn)]

    def apply(self, raw_df: DataFrame, strict: bool = False) -> DataFrame:
        """Stage a raw batch or stream. Unparseable values become null, or raise if `strict`."""
        return apply_projections(raw_df, self._projections(strict))

    def sql(self, raw_table: str, strict: bool = False) -> str:
        """Return the SQL equivalent of `apply`, for use in a view definition."""
        return apply_projections_sql(raw_table, self._projections(strict))

    def derive(self, typed_df: DataFrame) -> DataFrame:
        """Add the derived columns to typed rows that were shuffled or stored without them."""
        derived_columns = {
            column.name: F.expr(column.expression) for column in self.derived
        }
        return typed_df.withColumns(derived_columns)

    def _projections(self, strict: bool) -> Projections:
        projections = [] if self.flatten is None else list(self.flatten(strict))
        base_exprs = dict(
            (
                (column.name, column.type.read(column.raw, strict))
                if isinstance(column, TypedColumn)
                else (column, column)
            )
            for column in self.columns
        )
        select_exprs = base_exprs | dict(zip(LINEAGE, _RAW_LINEAGE))
        projections.append([f"{expr} AS {name}" for name, expr in select_exprs.items()])
        if self.derived:
            derived_exprs = [
                f"{column.expression} AS {column.name}" for column in self.derived
            ]
            projections.append([*base_exprs, *derived_exprs, *LINEAGE])
        return projections


def _flatten_quotes(strict: bool) -> Projections:
    fields = ["competitor", "ean", "price", "observed_at"]
    schema = {
        "source": documents.RAW_VALUE,
        "records": [dict.fromkeys(fields, documents.RAW_VALUE)],
    }
    passthrough_columns = ["feed_source", *_RAW_LINEAGE]
    source_expr = f"{documents.as_text('document.source')} AS feed_source"
    return [
        *documents.build_parse_projections(DOCUMENT, schema, _RAW_LINEAGE, strict),
        ["document.records", source_expr, *_RAW_LINEAGE],
        [documents.flatten_records("records"), *passthrough_columns],
        [
            *(f"{documents.as_text(name)} AS {name}" for name in fields),
            *passthrough_columns,
        ],
        ["competitor AS competitor_name", "*"],
    ]


def _flatten_weather_days(strict: bool) -> Projections:
    fields = ["time", "temperature_2m_max", "temperature_2m_min", "precipitation_sum"]
    schema = {"daily": dict.fromkeys(fields, [documents.RAW_VALUE])}
    return [
        *documents.build_parse_projections(DOCUMENT, schema, _RAW_LINEAGE, strict),
        [
            documents.flatten_parallel_arrays("document.daily", fields[0], fields[1:]),
            *_RAW_LINEAGE,
        ],
        [*(f"{documents.as_text(name)} AS {name}" for name in fields), *_RAW_LINEAGE],
    ]


PRODUCTS = Model(
    feeds.PRODUCTS,
    (
        "product_id",
        "ean",
        "product_name",
        "category",
        "brand",
        "unit_size",
        TypedColumn("unit_cost_eur", EUROS, "unit_cost"),
        TypedColumn("initial_list_price_eur", EUROS, "initial_list_price"),
    ),
)
STORES = Model(
    feeds.STORES,
    (
        "store_id",
        "store_name",
        "city",
        "region",
        "store_format",
        TypedColumn("opened_date", DATE, "opened_date"),
    ),
)
PRICE_HISTORY = Model(
    feeds.PRICE_HISTORY,
    (
        "product_id",
        TypedColumn("list_price_eur", EUROS, "list_price"),
        TypedColumn("valid_from", DATE, "valid_from"),
        TypedColumn("valid_to", DATE, "valid_to"),
    ),
    (DerivedColumn("is_current", f"valid_to = DATE '{OPEN_END_DATE}'"),),
)
PROMOTIONS = Model(
    feeds.PROMOTIONS,
    (
        "promo_id",
        "product_id",
        TypedColumn("promo_start_date", DATE, "start_date"),
        TypedColumn("promo_end_date", DATE, "end_date"),
        TypedColumn("discount_pct", PERCENT, "discount_pct"),
    ),
    (
        DerivedColumn(
            "promo_duration_days", "datediff(promo_end_date, promo_start_date) + 1"
        ),
    ),
)
POS_SALES = Model(
    feeds.POS_SALES,
    (
        TypedColumn("sale_date", DATE, "sale_date"),
        "store_id",
        "product_id",
        TypedColumn("units_sold", UNITS, "units_sold"),
        TypedColumn("unit_price_eur", EUROS, "unit_price"),
        TypedColumn("is_promo", FLAG, "promo_flag"),
    ),
    (DerivedColumn("revenue_eur", "units_sold * unit_price_eur"),),
)
COMPETITOR_PRICES = Model(
    feeds.COMPETITOR_PRICES,
    (
        "competitor_name",
        "ean",
        TypedColumn("competitor_price_eur", EUROS, "price"),
        TypedColumn("observed_at", DATE, "observed_at"),
        "feed_source",
    ),
    flatten=_flatten_quotes,
)
WEATHER = Model(
    feeds.WEATHER,
    (
        TypedColumn("weather_date", DATE, "time"),
        TypedColumn("temp_max_c", MEASUREMENT, "temperature_2m_max"),
        TypedColumn("temp_min_c", MEASUREMENT, "temperature_2m_min"),
        TypedColumn("precipitation_mm", MEASUREMENT, "precipitation_sum"),
    ),
    flatten=_flatten_weather_days,
)

MODELS = (
    PRODUCTS,
    STORES,
    PRICE_HISTORY,
    PROMOTIONS,
    POS_SALES,
    COMPETITOR_PRICES,
    WEATHER,
)
