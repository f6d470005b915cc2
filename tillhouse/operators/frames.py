"""General-purpose DataFrame transformation and partitioning helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Lists of SQL expressions, each applied to the result of the previous list.
Projections = Sequence[Sequence[str]]

# A task can sort or group this many rows in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

_FILES_PER_PARTITION = 16
_MAX_REPEAT_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in `columns`. Unlike `dropna`, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def drop_private_columns(df: DataFrame, prefix: str = "_") -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith(prefix)))


def apply_projections(df: DataFrame, projections: Projections) -> DataFrame:
    return reduce(
        lambda rows, expressions: rows.selectExpr(*expressions), projections, df
    )


def apply_projections_sql(relation: str, projections: Projections) -> str:
    """Build the SQL equivalent of `apply_projections` for a table or view."""
    query = f"SELECT * FROM {relation}"
    for expressions in projections:
        query = f"SELECT {', '.join(expressions)} FROM ({query})"
    return query


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from recomputing the columns of `df`.

    Catalyst pushes a filter below a projection by inlining the projected expression. For a column
    parsed from text this gains nothing, as the filter cannot reach the file scan, and every value
    is parsed two or three times. A single-row generator blocks the pushdown without a shuffle. It
    also hides the output partitioning, so the next join or aggregation redistributes the rows.
    """
    return df.selectExpr("inline(array(struct(*)))")


def prevent_filter_pushdown_sql(relation: str, columns: Sequence[str]) -> str:
    """Build the SQL equivalent of `prevent_filter_pushdown` for `columns` of a table or view."""
    return f"SELECT inline(array(struct({', '.join(columns)}))) FROM {relation}"


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, exploding in chunks to limit the array size."""
    chunks_expr = f"explode(sequence({count_col}, 1, -{_MAX_REPEAT_CHUNK})) AS _left"
    copies_expr = (
        f"explode(array_repeat(true, int(least(_left, {_MAX_REPEAT_CHUNK})))) AS _copy"
    )
    repeated_df = (
        df.filter(f"{count_col} > 0")
        .selectExpr("*", chunks_expr)
        .selectExpr("*", copies_expr)
    )
    return repeated_df.drop(count_col, "_left", "_copy")


def repartition_for_explode(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across the whole cluster before a step that multiplies the row count.

    Adaptive query execution (AQE) sizes partitions by input bytes, so it would assign only a few
    tasks to a small table that is about to grow several hundredfold.
    """
    return df.repartition(get_default_partition_count(df.sparkSession), *columns)


def repartition_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance by `partition_columns` if the write would otherwise produce many small files.

    Every task writes one file to each output partition that it has rows for. With few tasks that
    is harmless, so the shuffle is skipped. AQE splits any oversized partition after the rebalance.
    """
    if get_default_partition_count(df.sparkSession) <= _FILES_PER_PARTITION:
        return df
    return df.hint("rebalance", *partition_columns)


def get_default_partition_count(spark: SparkSession) -> int:
    """Return a partition count large enough to use the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_partition_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a multiple of the core count that averages at most `ROWS_PER_TASK` rows per task."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(ceil(rows / ROWS_PER_TASK / num_cores), 1)
