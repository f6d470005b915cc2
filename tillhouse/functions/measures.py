"""Aggregate and ratio expressions shared by the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def row_count() -> Column:
    return F.count("*").alias("row_count")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values in rows matching `where`, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def total_units(where: Column | None = None) -> Column:
    """Sum `units_sold` as a long."""
    return total(F.col("units_sold").cast("long"), where)


def sum_subtotals(subtotals_df: DataFrame, *columns: str) -> list[Column]:
    """Sum subtotal columns, preserving names and types. A plain sum would widen decimals."""
    return [
        total(name).cast(subtotals_df.schema[name].dataType).alias(name)
        for name in columns
    ]


def distinct_sketch(*columns: str) -> Column:
    """Build a mergeable HyperLogLog sketch over `columns`, skipping rows where any is null."""
    all_not_null = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
    return F.hll_sketch_agg(
        F.when(all_not_null, F.xxhash64(*columns)), _HLL_LG_CONFIG_K
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Replace magnitudes below `tolerance` with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def map_lookup(key_col: str, mapping: Mapping[str, object]) -> Column:
    """Look up `key_col` in a literal `mapping`, returning null for missing keys."""
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), F.col(key_col))
