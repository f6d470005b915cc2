"""Date arithmetic, and weekday and seasonal demand factors."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.domain import WEEKDAY_FACTORS, DateRange

_SUNDAY = 6
_FIRST_MONDAY = date(1, 1, 1)

# Gaussian seasonality parameters, in days. Summer peaks in mid-July and winter at New Year.
_SUMMER_PEAK, _SUMMER_WIDTH = 200, 45
_WINTER_PEAK, _WINTER_WIDTH = 366, 25


def in_date_range(date_col: str, date_range: DateRange) -> Column:
    return F.col(date_col).between(date_range.start, date_range.end)


def month_start(date_col: str) -> Column:
    return F.trunc(date_col, "month")


def week_start(date_col: str) -> Column:
    """Return the Monday on or before `date_col`."""
    return F.trunc(date_col, "week")


def month_label(date_col: Column | str) -> Column:
    """Format the month as it appears in file names, such as 2024_07."""
    return F.date_format(date_col, "yyyy_MM")


def is_trading_day(date_col: str) -> Column:
    return F.weekday(date_col) != _SUNDAY


def count_trading_days(start: Column, stop: Column) -> Column:
    """Count the days from `start` (inclusive) to `stop` (exclusive), excluding Sundays."""

    def trading_days_before(date_col: Column) -> Column:
        elapsed_days = F.unix_date(date_col) + (date(1970, 1, 1) - _FIRST_MONDAY).days
        return elapsed_days - F.floor(elapsed_days / 7)

    return (trading_days_before(stop) - trading_days_before(start)).cast("int")


def weekday_factor(date_col: str) -> Column:
    """Return the weekday's demand relative to Thursday, or 0 on Sundays."""
    return F.get(F.lit(list(WEEKDAY_FACTORS)), F.weekday(date_col))


def weekday_weight(start: Column, end: Column) -> Column:
    """Sum the weekday factors from `start` to `end` inclusive. Both must be in the same week."""
    prefix_sums = F.lit(list(accumulate(WEEKDAY_FACTORS, initial=0.0)))
    return F.get(prefix_sums, F.weekday(end) + 1) - F.get(prefix_sums, F.weekday(start))


def summer_curve(date_col: str) -> Column:
    """Return a seasonal weight that peaks at 1 in mid-July and decays towards 0."""
    return _gaussian((F.dayofyear(date_col) - _SUMMER_PEAK) / _SUMMER_WIDTH)


def winter_curve(date_col: str) -> Column:
    """Return a seasonal weight that peaks at 1 at New Year and decays towards 0."""
    day_of_year = F.dayofyear(date_col)
    return _gaussian(F.least(day_of_year, _WINTER_PEAK - day_of_year) / _WINTER_WIDTH)


def _gaussian(distance: Column) -> Column:
    return F.exp(-0.5 * (distance * distance))
