"""Input table schemas and readers. Each table is a file or folder named `<name>.parquet`."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.sources.feeds import FEEDS, POS_SALES

# Orders placed in advance for in-store pickup. Same schema as POS sales, but stored separately.
PICKUP_SALES = "raw_pickup_sales"

SCHEMAS: dict[str, StructType | str] = {
    **{feed.table: feed.raw_schema for feed in FEEDS},
    PICKUP_SALES: POS_SALES.raw_schema,
    "store_assortment": "store_id string, product_id string",
    "price_changes": (
        "change_id bigint, product_id string, effective_date date, new_list_price decimal(10,2), "
        "change_pct decimal(5,2), received_at timestamp"
    ),
    "landing_lines": (
        "folder string, file_name string, arrived_at timestamp, line_no bigint, line_text string"
    ),
    "file_listings": (
        "storage_area string, folder string, file_name string, size_bytes bigint, "
        "modified_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so that no file is opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows embedded in the query plan.

    This avoids `createDataFrame`, which would launch Python tasks.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.tvf.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns)
