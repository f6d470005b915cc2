"""Domain types and business constants shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"A span cannot end ({self.end}) before it starts ({self.start})"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


class DemandProfile(NamedTuple):
    """Baseline demand, price elasticity and seasonality of a product category."""

    base_units: float
    elasticity: float
    summer_amp: float
    winter_amp: float


TRADING_DATE_RANGE = DateRange(date(2024, 7, 1), date(2026, 6, 30))

# Sentinel end date for open-ended validity periods.
OPEN_END_DATE = date(9999, 12, 31)

# Planning assumptions per category: daily units in a standard store, price elasticity, and the
# amplitudes of the summer and winter peaks.
DEMAND_PROFILES = {
    "Bier": DemandProfile(6.0, -1.3, 0.45, 0.0),
    "Wasser": DemandProfile(8.0, -0.6, 0.55, 0.0),
    "Softdrinks": DemandProfile(5.0, -1.0, 0.35, 0.0),
    "Saft": DemandProfile(3.0, -0.9, 0.10, 0.05),
    "Wein": DemandProfile(2.0, -0.8, 0.0, 0.30),
    "Spirituosen": DemandProfile(1.2, -0.7, 0.0, 0.50),
}
CATEGORIES = tuple(DEMAND_PROFILES)

# Relative demand from Monday to Sunday. Stores are closed on Sundays.
WEEKDAY_FACTORS = (0.85, 0.85, 0.9, 1.0, 1.35, 1.45, 0.0)

# Demand in each store format, relative to a standard store.
STORE_SIZE_FACTORS = {"Kompakt": 0.6, "Standard": 1.0, "XL": 1.7}

REGIONS = ("Berlin", "Brandenburg")

# Allowed promotion discounts, in percent.
DISCOUNT_STEPS = (10, 15, 20, 25)

# Demand multiplier for a promotional display, applied on top of the price effect.
PROMOTION_BOOST = 1.25

# Minimum list price and minimum competitor price, in euros.
LIST_PRICE_FLOOR = 0.39
COMPETITOR_PRICE_FLOOR = 0.29

# Typical price level per competitor type, relative to our list price.
COMPETITOR_BIASES = {"discounter": 0.97, "premium": 1.02}
