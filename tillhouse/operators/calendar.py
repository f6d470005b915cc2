"""Date spines and gapless calendar tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import DateRange

GRAINS = ("day", "week", "month")


def build_date_spine(
    spark: SparkSession, date_range: DateRange, column: str
) -> DataFrame:
    """Return one row per day in `date_range`, with the date in `column`."""
    day = F.date_add(F.lit(date_range.start), F.col("id").cast("int"))
    return spark.range(date_range.days, numPartitions=1).select(day.alias(column))


def calendar(spark: SparkSession, date_range: DateRange, grain: str) -> DataFrame:
    """Return one row per period with `grain`, `period_start` and `period_end` (both inclusive).

    Weeks run from Monday to Sunday, starting with the first Monday in `date_range`. Every month
    that overlaps the range is included. The last week or month may extend past the range.
    """
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    if grain == "month":
        date_range = DateRange(
            date_range.start - timedelta(days=date_range.start.day - 1), date_range.end
        )
    start = F.col("period_start")
    is_period_start, end = {
        "day": (F.lit(True), start),
        "week": (F.weekday(start) == 0, F.date_add(start, 6)),
        "month": (F.dayofmonth(start) == 1, F.last_day(start)),
    }[grain]
    spine_df = build_date_spine(spark, date_range, "period_start")
    return spine_df.filter(is_period_start).select(
        F.lit(grain).alias("grain"), start, end.alias("period_end")
    )
