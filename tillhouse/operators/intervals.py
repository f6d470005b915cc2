"""Operators on inclusive date ranges, stored in the columns `first_day` and `last_day`.

Spark has no interval join, and joining on the key alone compares every row of a key with every
range of that key. These operators split time into bins and add the bin to the join key instead.
That spreads a hot key over its bins and bounds the number of comparisons per row.

Bins are narrow where the data is dense. Each gap before, between or after them is a single bin, so
results are exact for any date, and a range that ends in the year 9999 costs just one extra bin.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.domain import OPEN_END_DATE, DateRange
from tillhouse.operators.frames import repartition_for_explode, union_all
from tillhouse.operators.joins import join_dimension

BLOCK_DAYS = 64

_RANGE_COLUMNS = ("first_day", "last_day")
# Outlier dates get no bins of their own: each would add a segment to every open-ended range.
_MIN_SHARE = 0.001


class DateBins:
    """Bins covering all dates, with one bin per given cell and one per gap around them.

    A cell is a period of `BLOCK_DAYS` days, indexed from the Unix epoch.
    """

    def __init__(self, cells: Iterable[int]) -> None:
        self._starts = sorted({start for cell in cells for start in (cell, cell + 1)})

    @classmethod
    def of_span(cls, span: DateRange) -> DateBins:
        return cls(_cells_in_span(span))

    @classmethod
    def of_days(cls, *dfs: DataFrame) -> DateBins:
        """Build bins from the dates in single-column DataFrames.

        A cell gets its own bin only if it holds at least `_MIN_SHARE` of some DataFrame's dates.
        """
        cells_df = union_all(
            df.select(F.lit(df_index).alias("frame"), _cell_index(df[0]).alias("cell"))
            for df_index, df in enumerate(dfs)
        )
        # Safe to collect: four-digit years span fewer than 60,000 cells.
        cell_counts = cells_df.groupBy("frame", "cell").count().collect()
        totals = Counter()
        for df_index, _, count in cell_counts:
            totals[df_index] += count
        dense_cells = {
            cell
            for df_index, cell, count in cell_counts
            if count >= _MIN_SHARE * totals[df_index]
        }
        return cls(dense_cells - {None})

    def number_of(self, day: Column) -> Column:
        """Return the zero-based bin index of `day`: the number of boundaries on or before it."""
        bin_index = F.lit(0)
        for _, run in groupby(enumerate(self._starts), lambda pair: pair[1] - pair[0]):
            (_, first_cell), *rest = run
            boundary_count = F.least(
                F.greatest(_cell_index(day) - first_cell + 1, F.lit(0)),
                F.lit(1 + len(rest)),
            )
            bin_index += boundary_count
        return bin_index.cast("int")

    def cut(self, ranges_df: DataFrame) -> DataFrame:
        """Split each range into one segment per bin it overlaps, with the bin index in `_block`."""
        first_day = F.col("first_day")
        last_day = F.col("last_day")
        bin_index = F.col("_block")
        boundaries = F.expr(
            f"CAST(array({', '.join(map(str, self._starts))}) AS ARRAY<INT>)"
        )
        bin_start, next_bin_start = (
            F.date_from_unix_date(F.get(boundaries, index) * BLOCK_DAYS)
            for index in (bin_index - 1, bin_index)
        )
        bounds = {
            "first_day": F.greatest(first_day, bin_start),
            "last_day": F.least(last_day, next_bin_start - 1),
        }
        bin_indices = F.sequence(self.number_of(first_day), self.number_of(last_day))
        segments_df = ranges_df.filter(first_day <= last_day).withColumn(
            "_block", F.explode(bin_indices)
        )
        return segments_df.withColumns(bounds)


def clip_intervals(ranges_df: DataFrame, span: DateRange) -> DataFrame:
    """Clip ranges to `span`, dropping those that have a null bound, are inverted or lie outside it."""
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    return ranges_df.filter(
        (first_day <= last_day) & (first_day <= span.end) & (last_day >= span.start)
    ).withColumns(
        {
            "first_day": F.greatest(first_day, F.lit(span.start)),
            "last_day": F.least(last_day, F.lit(span.end)),
        }
    )


def explode_days(ranges_df: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Explode ranges to one row per day, repartitioning first to avoid shuffling exploded rows."""
    epoch_days = F.sequence(F.unix_date("first_day"), F.unix_date("last_day"), F.lit(1))
    days_df = repartition_for_explode(ranges_df, *keys, "first_day").withColumn(
        day_col, F.explode(epoch_days)
    )
    value_cols = (
        name for name in ranges_df.columns if name not in (*keys, *_RANGE_COLUMNS)
    )
    return days_df.select(
        *keys, F.date_from_unix_date(day_col).alias(day_col), *value_cols
    )


def resolve_overlaps(ranges_df: DataFrame, key: str, bins: DateBins) -> DataFrame:
    """Split overlapping ranges into disjoint ranges that never cross a bin boundary.

    Every column other than the key and the bounds is a value column. Each output range takes the
    maximum non-null value per column among the input ranges that cover it. Ranges with identical
    bounds are merged before the shuffle, so however many ranges a key has, a narrow bin collects at
    most one per pair of its days.
    """
    value_cols = [
        name for name in ranges_df.columns if name not in (key, *_RANGE_COLUMNS)
    ]
    binned_df = (
        bins.cut(ranges_df)
        .groupBy(key, "_block", *_RANGE_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in value_cols))
        .groupBy(key, "_block")
        .agg(F.collect_list(F.struct(*_RANGE_COLUMNS, *value_cols)).alias("pieces"))
    )
    exclusive_ends = F.transform("pieces.last_day", lambda day: F.date_add(day, 1))
    boundaries = F.sort_array(F.array_union("pieces.first_day", exclusive_ends))

    def build_disjoint_range(first_day: Column, index: Column) -> Column:
        return F.struct(
            first_day.alias("first_day"),
            F.date_sub(F.get("edges", index + 1), 1).alias("last_day"),
            F.filter(
                "pieces",
                lambda segment: first_day.between(
                    segment["first_day"], segment["last_day"]
                ),
            ).alias("covering"),
        )

    return (
        binned_df.withColumn("edges", boundaries)
        .select(key, F.inline(F.transform("edges", build_disjoint_range)))
        .filter(F.size("covering") > 0)
        .select(
            key,
            *_RANGE_COLUMNS,
            *(F.array_max(f"covering.{name}").alias(name) for name in value_cols),
        )
    )


def range_join_on_day(
    df: DataFrame,
    ranges_df: DataFrame,
    key: str,
    day_col: str,
    bins: DateBins,
    how: str = "left",
) -> DataFrame:
    """Join each row to the ranges of its key that contain `day_col`, dropping the range bounds."""
    segments_df = bins.cut(ranges_df).withColumnRenamed(key, "_key")
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (bins.number_of(F.col(day_col)) == F.col("_block"))
        & F.col(day_col).between(F.col("first_day"), F.col("last_day"))
    )
    return df.join(segments_df, join_condition, how).drop(
        "_key", "_block", *_RANGE_COLUMNS
    )


def find_overlapping_pairs(ranges_df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return each pair of overlapping ranges within a key once, as structs `earlier` and `later`.

    Two ranges overlap if one contains the other's start date. Each range is therefore exploded to
    the start dates it contains (a key has at most one per calendar day) and joined to the ranges
    starting on those dates. Non-overlapping ranges are never paired, so the join cost scales with
    the output size. `id_col` must uniquely identify a range within its key.
    """
    range_struct = F.struct(*(name for name in ranges_df.columns if name != key))
    valid_df = ranges_df.filter("first_day <= last_day")
    first_days_df = valid_df.groupBy(key).agg(
        F.collect_set("first_day").alias("first_days")
    )
    covered_days = F.filter(
        "first_days", lambda day: day.between(F.col("first_day"), F.col("last_day"))
    )
    earlier_df = join_dimension(
        repartition_for_explode(valid_df, key, id_col), first_days_df, key
    ).select(key, range_struct.alias("earlier"), F.explode(covered_days).alias("day"))
    later_df = valid_df.select(
        key, range_struct.alias("later"), F.col("first_day").alias("day")
    )
    return (
        earlier_df.join(later_df, [key, "day"])
        .filter(f"earlier.first_day < day OR earlier.{id_col} < later.{id_col}")
        .drop("day")
    )


def build_periods(
    changes_df: DataFrame, key: str, starts_period: Column | None = None
) -> DataFrame:
    """Add SCD Type 2 columns `valid_to` and `is_current` to changes unique by key and `valid_from`.

    A period ends the day before the key's next one starts, and the last is open-ended. Rows that do
    not satisfy `starts_period` start no period and get nulls. A key has at most one row per
    calendar day, which bounds the window size.
    """
    starts_period = F.lit(True) if starts_period is None else starts_period
    latest_first_window = Window.partitionBy(key).orderBy(F.desc("valid_from"))
    next_start = F.min(F.when(starts_period, F.col("valid_from"))).over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return changes_df.withColumns(
        {
            "valid_to": F.when(
                starts_period,
                F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END_DATE)),
            ),
            "is_current": F.when(starts_period, next_start.isNull()),
        }
    )


def _cell_index(day: Column) -> Column:
    return F.floor(F.unix_date(day) / BLOCK_DAYS)


def _cells_in_span(span: DateRange) -> range:
    first_cell, last_cell = (
        (day - date(1970, 1, 1)).days // BLOCK_DAYS for day in (span.start, span.end)
    )
    return range(first_cell, last_cell + 1)
