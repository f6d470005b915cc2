"""Deduplication, top-N selection and row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import prevent_filter_pushdown_sql, not_null
from tillhouse.workspace import checkpoint_df, stash

WINDOW_ROWS = 50_000


class Bucketing(NamedTuple):
    """Settings to hash-partition rows into `tasks` partitions by the SQL expression `label`."""

    tasks: int
    label: str


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[Column | str]
) -> DataFrame:
    """Keep the greatest row per key by `precedence`, compared column by column with nulls lowest.

    Rows with a null in any key column are dropped. The result has the `keys` and `precedence`
    columns. Partial aggregation runs before the shuffle, so a key with many versions shuffles only
    one row per input partition.
    """
    deduplicated_df = (
        not_null(df, *keys)
        .groupBy(*keys)
        .agg(F.max(F.struct(*precedence)).alias("winner"))
    )
    return deduplicated_df.select(*keys, "winner.*")


def deduplicate_by_key_sql(
    relation: str,
    keys: Sequence[str],
    precedence: Sequence[str],
    bucketing: Bucketing | None = None,
) -> str:
    """Build the SQL equivalent of `deduplicate_by_key` for a table or view.

    With `bucketing`, rows are repartitioned before aggregation. Its label must depend only on the keys.
    """
    group_by = key_list = ", ".join(keys)
    if bucketing is not None:
        hint = f"/*+ REPARTITION({bucketing.tasks}, _lot) */"
        source_query = prevent_filter_pushdown_sql(relation, [*keys, *precedence])
        relation = f"(SELECT {hint} *, {bucketing.label} AS _lot FROM ({source_query}))"
        group_by += ", _lot"
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return (
        f"SELECT {key_list}, winner.* FROM ("
        f"SELECT {key_list}, max(struct({', '.join(precedence)})) AS winner "
        f"FROM {relation} WHERE {keys_not_null} GROUP BY {group_by})"
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their row number in `rank_col`.

    Spark applies the limit within each input partition before the shuffle (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by `order_by` into evenly sized partitions.

    The input partition ID is appended to the range keys, so heavily skewed values are split too.
    """
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.repartitionByRange(*order_by, "_origin").drop("_origin")


def get_max_group_size(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if `df` is empty."""
    (max_size,) = df.groupBy(*group_cols).count().agg(F.max("count")).first()
    return max_size or 0


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group (`row_no`) and the group size (`group_rows`).

    A window sorts a whole group in one task, so it is used only if `max_group_size` is known and at
    most `WINDOW_ROWS`. Otherwise the rows are range-partitioned and sorted within partitions.
    `group_cols` must not contain nulls; if none are given, the whole table is numbered.
    """
    if max_group_size is not None and max_group_size <= WINDOW_ROWS:
        window = Window.partitionBy(*group_cols)
        row_number = F.row_number().over(window.orderBy(*order_by)).cast("long")
        return df.withColumns(
            {"row_no": row_number, "group_rows": F.count("*").over(window)}
        )
    sorted_df = range_partition(df, [*group_cols, *order_by]).sortWithinPartitions(
        *group_cols, *order_by
    )
    return add_row_numbers_presorted(sorted_df, group_cols, F.spark_partition_id())


def add_row_numbers_presorted(
    df: DataFrame, group_cols: Sequence[str], slice_rank: Column
) -> DataFrame:
    """Like `add_row_numbers`, for input already in sorted slices that are each read by one task.

    The row number is the row's position in its slice plus the group's row count in slices with a
    lower `slice_rank`. Only the per-slice counts go through a window.
    """
    sliced_df = checkpoint_df(
        df.withColumns(
            {"_slice": slice_rank, "_position": F.monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*group_cols)
    offsets_df = stash(
        sliced_df.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("rows"), F.max("_position").alias("last_position"))
        .select(
            *group_cols,
            "_slice",
            (
                F.sum("rows").over(window.orderBy("_slice")) - F.col("last_position")
            ).alias("_offset"),
            F.sum("rows").over(window).alias("group_rows"),
        )
    )
    return sliced_df.join(offsets_df, [*group_cols, "_slice"]).select(
        *df.columns,
        (F.col("_position") + F.col("_offset")).alias("row_no"),
        "group_rows",
    )
