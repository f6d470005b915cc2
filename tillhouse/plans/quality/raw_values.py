"""Validation and profiling of raw string values, upstream of the staging views."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import distinct_sketch, row_count
from tillhouse.operators.frames import union_all
from tillhouse.plans.staging.models import MODELS, Model
from tillhouse.registry import job
from tillhouse.sources.feeds import CSV_FEEDS
from tillhouse.sources.tables import read_table
from tillhouse.workspace import run_concurrently, overwrite_table, create_temp_folder


def find_unparseable_rows(raw_df: DataFrame, model: Model) -> DataFrame:
    """Return the raw rows that would fail strict staging, each with an array of its `failures`."""
    columns = model.typed_columns
    failures_sql = ", ".join(
        f"IF({column.type.is_unreadable(column.raw)}, named_struct("
        f"'column_name', '{column.raw}', 'bad_value', {column.raw}, "
        f"'reason', {column.type.failure_reason(column.raw)}), NULL)"
        for column in columns
    )
    invalid_df = raw_df.filter(
        " OR ".join(column.type.is_unreadable(column.raw) for column in columns)
    )
    return invalid_df.selectExpr(
        "*", f"array_compact(array({failures_sql})) AS failures"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns in one scan: null count, max length and approximate distinct count."""

    def build_profile(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            row_count(),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.max(F.length(column)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        )

    return df.agg(F.array(*map(build_profile, columns)).alias("columns")).select(
        F.inline("columns")
    )


@job
def cast_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report every raw CSV value that cannot be cast, with the reason and its row count.

    The affected rows are written with their lineage to `output/quarantine/<table>`.
    """
    output = output or create_temp_folder(spark, "casts")

    def quarantine_invalid_rows(model: Model) -> DataFrame:
        table = model.feed.table
        invalid_df = find_unparseable_rows(read_table(spark, data_dir, table), model)
        quarantined_df = overwrite_table(invalid_df, f"{output}/quarantine/{table}")
        return quarantined_df.select(
            F.lit(table).alias("table_name"), F.inline("failures")
        )

    tasks = [
        partial(quarantine_invalid_rows, model)
        for model in MODELS
        if model.feed in CSV_FEEDS
    ]
    failures = union_all(run_concurrently(spark, tasks))
    return failures.groupBy(*failures.columns).agg(row_count())


@job
def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw CSV column: null count, max length and approximate distinct count."""
    return union_all(
        profile_columns(read_table(spark, data_dir, feed.table), feed.columns).select(
            F.lit(feed.table).alias("table_name"), "*"
        )
        for feed in CSV_FEEDS
    )
