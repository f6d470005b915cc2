"""Data quality checks for uniqueness, nulls, accepted values and referential integrity.

Each check returns its failures, so an empty result is a pass. Nulls fail only the not-null check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import row_count
from tillhouse.operators.frames import not_null


def count_values(df: DataFrame, column: str) -> DataFrame:
    """Return the column's distinct non-null values, each with its `row_count`."""
    return not_null(df, column).groupBy(column).agg(row_count())


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values that occur in more than one row, each with its `row_count`."""
    return count_values(df, column).filter("row_count > 1")


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def find_unaccepted_rows(
    df: DataFrame, column: str, accepted_values: Sequence[object]
) -> DataFrame:
    return df.filter(~F.col(column).isin(*accepted_values))


def find_orphan_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in `parent_df`."""
    parent_keys_df = parent_df.select(F.col(parent_column).alias(column))
    return (
        not_null(df, column)
        .join(parent_keys_df, column, "left_anti")
        .select(*df.columns)
    )
