"""Catalog descriptions of the staging models and their columns."""

from __future__ import annotations

from tillhouse.plans.staging.models import Model
from tillhouse.sources.catalog import Description

_MODEL_DESCRIPTIONS = {
    "stg_products": "The product master, with a row for each time a product was sent.",
    "stg_stores": "The store master, with a row for each time a store was sent.",
    "stg_price_history": "The periods in which a list price applied to a product.",
    "stg_promotions": "Discounts on a product for a run of days, valid in all stores.",
    "stg_pos_sales": "What a store's tills sold of a product on a day. No row means no sale.",
    "stg_competitor_prices": "One row per price that a competitor was seen to ask for a barcode.",
    "stg_weather": "Temperature and precipitation in the trading area, by day.",
}
_COLUMN_DESCRIPTIONS = {
    "product_id": "Our own id of the product. Case and spaces matter.",
    "ean": "The barcode, as text. It links competitor quotes to products.",
    "product_name": "The name on the shelf label.",
    "category": "The group of drinks that the product belongs to.",
    "brand": "The brand that the product is sold under.",
    "unit_size": "The content of one sales unit, as the supplier writes it.",
    "unit_cost_eur": "What one unit costs us, in euros.",
    "initial_list_price_eur": "The list price at launch, in euros.",
    "store_id": "Our own id of the store. Case and spaces matter.",
    "store_name": "The name that the store trades under.",
    "city": "The town where the store is.",
    "region": "The state where the store is.",
    "store_format": "The size class of the store.",
    "opened_date": "The store's first day of trade.",
    "list_price_eur": "The price before any discount, in euros.",
    "valid_from": "The first day of the period.",
    "valid_to": "The last day of the period; 9999-12-31 while it is open.",
    "is_current": "Whether the period is still open.",
    "promo_id": "The id of the promotion. Of overlapping ones, the highest applies.",
    "promo_start_date": "The first day of the discount.",
    "promo_end_date": "The last day of the discount.",
    "discount_pct": "The discount in percent, such as 15.",
    "promo_duration_days": "The number of days, counting both ends.",
    "sale_date": "The day of the sale.",
    "units_sold": "The number of units sold.",
    "unit_price_eur": "The price paid per unit, after any discount, in euros.",
    "is_promo": "Whether the till marked the sale as promoted.",
    "revenue_eur": "Units times unit price, in euros.",
    "competitor_name": "The competitor, as the feed spells it.",
    "competitor_price_eur": "The price that the competitor asked, in euros.",
    "observed_at": "The day on which the price was seen.",
    "feed_source": "The provider that the feed document names.",
    "weather_date": "The day of the readings.",
    "temp_max_c": "The day's highest temperature, in degrees Celsius.",
    "temp_min_c": "The day's lowest temperature, in degrees Celsius.",
    "precipitation_mm": "The day's rain and snow, in millimetres.",
    "source_file": "The file that the row was loaded from.",
    "loaded_at": "When the row was loaded.",
}


def describe_model(model: Model) -> Description:
    return Description(
        _MODEL_DESCRIPTIONS[model.name],
        {name: _COLUMN_DESCRIPTIONS[name] for name in model.column_names},
    )
