"""Fact-to-dimension joins that handle large tables and skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import prevent_filter_pushdown
from tillhouse.workspace import materialize_with_size

BROADCAST_ROWS = 1_500_000
BROADCAST_BYTES = 16 << 20


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize `df` and hint a broadcast join if it is small enough, else a sort-merge join.

    Spark's size estimates ignore the rows added by a generator, so without a hint it would
    broadcast exploded DataFrames that are far too large.
    """
    materialized_df, size_bytes = materialize_with_size(df)
    can_broadcast = (
        size_bytes <= BROADCAST_BYTES and materialized_df.count() <= BROADCAST_ROWS
    )
    return materialized_df.hint("broadcast" if can_broadcast else "merge")


def is_broadcastable(dimension_rows: int | None) -> bool:
    """Return whether `join_dimension` is guaranteed to broadcast, leaving the facts unshuffled."""
    return dimension_rows is not None and dimension_rows <= BROADCAST_ROWS


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
    dimension_rows: int | None = None,
) -> DataFrame:
    """Join `fact_df` to `dimension_df`, which should contain only the required columns.

    The dimension is broadcast if `dimension_rows` is given and at most `BROADCAST_ROWS`. Otherwise
    Spark picks the strategy from its size. In a shuffle join the dimension gets its own shuffle,
    even if it was just grouped by the join key: AQE only splits a skewed key over several tasks
    when both sides come directly from a shuffle.
    """
    if is_broadcastable(dimension_rows):
        return fact_df.join(F.broadcast(dimension_df), on, how)
    return fact_df.join(prevent_filter_pushdown(dimension_df), on, how)
