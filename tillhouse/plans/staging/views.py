"""Publish the staging models as catalog views, which always reflect the latest raw data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import row_count
from tillhouse.operators.frames import union_all
from tillhouse.plans.staging.descriptions import describe_model
from tillhouse.plans.staging.models import MODELS, Model
from tillhouse.registry import job
from tillhouse.sources.catalog import Namespace, Warehouse, resolve_warehouse_root
from tillhouse.sources.tables import table_path


def publish_views(
    warehouse: Warehouse, models: Sequence[Model] = MODELS, strict: bool = False
) -> None:
    """Create or replace one view per model over the warehouse's raw tables."""
    for model in models:
        view_sql = model.sql(warehouse.raw.qualify(model.feed.table), strict)
        warehouse.publish_model(model.name, view_sql, describe_model(model))


def stage_folder(
    warehouse: Warehouse, data_dir: str, models: Sequence[Model] = MODELS
) -> None:
    """Register the raw tables in `data_dir` as external tables and publish the staging views."""
    warehouse.raw.create()
    for feed in (model.feed for model in models):
        warehouse.raw.attach_table(
            feed.table, table_path(data_dir, feed.table), feed.raw_schema
        )
    publish_views(warehouse, models)


def describe_relation(namespace: Namespace, name: str) -> DataFrame:
    """Return one row per column of a published table or view, with its non-null count."""
    table = namespace.spark.catalog.getTable(namespace.qualify(name))
    df = namespace.read(name)
    column_stats_sql = ", ".join(
        f"named_struct('column_name', '{column}', 'column_no', {position}, "
        f"'filled_count', count(`{column}`))"
        for position, column in enumerate(df.columns, start=1)
    )
    counts = df.agg(row_count(), F.expr(f"array({column_stats_sql})").alias("columns"))
    return counts.select("row_count", F.inline("columns")).select(
        F.lit(table.namespace[-1]).alias("schema_name"),
        F.lit(table.name).alias("model"),
        F.lit("view" if table.tableType == "VIEW" else "table").alias("kind"),
        "column_name",
        "column_no",
        "row_count",
        "filled_count",
    )


@job
def publish_staging_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schema: str | None = "staging",
) -> DataFrame:
    """Publish the seven staging views and report each view's columns and non-null counts."""
    warehouse = Warehouse(spark, resolve_warehouse_root(spark, output), staging=schema)
    stage_folder(warehouse, data_dir)
    return union_all(
        describe_relation(warehouse.staging, model.name) for model in MODELS
    )
