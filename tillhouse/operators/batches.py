"""Split a backlog into batches by arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 2


def split_by_time(
    df: DataFrame, timestamp_column: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` equal time intervals of `timestamp_column`, oldest first.

    Rows with the same timestamp stay in the same batch, so a batch may be empty.
    """
    if num_batches < 1:
        raise ValueError("At least one batch is needed")
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(timestamp_column)), F.unix_micros(F.max(timestamp_column))
    ).first()
    if min_micros is None:
        return [df] * num_batches
    bounds = [
        F.timestamp_micros(
            F.lit(min_micros + (max_micros + 1 - min_micros) * i // num_batches)
        )
        for i in range(num_batches + 1)
    ]
    timestamp = F.col(timestamp_column)
    return [
        df.filter((timestamp >= start) & (timestamp < stop))
        for start, stop in zip(bounds, bounds[1:])
    ]
