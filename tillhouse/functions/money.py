"""Price arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"


def round_cents(euros: Column) -> Column:
    """Convert a float to a price by scaling to cents and rounding half to even. Null on overflow.

    This matches the rounding in the POS system. `round` and `bround` use the float's decimal
    representation instead and differ by one cent for some prices.
    """
    return (F.rint(euros * 100) / 100).try_cast(PRICE_TYPE)


def shelf_price(list_price: Column, discount_pct: Column) -> Column:
    """Apply a percentage discount to the list price."""
    return round_cents(
        list_price.cast("double") * (1 - discount_pct.cast("double") / 100)
    )


def clip_lower(value: Column, lower_bound: Column) -> Column:
    """Clip `value` to at least `lower_bound`. Unlike `greatest`, a null `value` stays null."""
    return F.when(value < lower_bound, lower_bound).otherwise(value)
