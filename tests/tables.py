"""Helpers for building small input tables and DataFrames and collecting results as tuples."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.feeds import FEEDS, POS_SALES

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_SCHEMAS = {
    **{feed.table: to_arrow_schema(feed.raw_schema) for feed in FEEDS},
    "raw_pickup_sales": to_arrow_schema(POS_SALES.raw_schema),
    "store_assortment": pa.schema({"store_id": _TEXT, "product_id": _TEXT}),
    "price_changes": pa.schema(
        {
            "change_id": pa.int64(),
            "product_id": _TEXT,
            "effective_date": pa.date32(),
            "new_list_price": pa.decimal128(10, 2),
            "change_pct": pa.decimal128(5, 2),
            "received_at": _INSTANT,
        }
    ),
    "landing_lines": pa.schema(
        {
            "folder": _TEXT,
            "file_name": _TEXT,
            "arrived_at": _INSTANT,
            "line_no": pa.int64(),
            "line_text": _TEXT,
        }
    ),
    "file_listings": pa.schema(
        {
            "storage_area": _TEXT,
            "folder": _TEXT,
            "file_name": _TEXT,
            "size_bytes": pa.int64(),
            "modified_at": _INSTANT,
        }
    ),
}

SALES_HEADER = "sale_date,store_id,product_id,units_sold,unit_price,promo_flag"


def get_sample_folder(scale: str = "sf0.01") -> str:
    """Return the sample data folder for `scale`, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(days: float) -> datetime:
    """Return the UTC timestamp `days` days after 2026-07-01."""
    return datetime(2026, 7, 1, tzinfo=timezone.utc) + timedelta(days=days)


def loaded(
    days: float, *rows: Sequence[object], file: str = "feed.parquet"
) -> list[tuple]:
    """Append lineage columns (source file and load timestamp) to raw rows."""
    return [(*row, file, at(days)) for row in rows]


def make_delivery_rows(path: str, days: float, *lines: str) -> list[tuple]:
    """Build the `landing_lines` rows for a single file delivery."""
    folder, _, file_name = path.rpartition("/")
    return [
        (folder, file_name, at(days), line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def write_table(path: Path, name: str, rows: Iterable[Sequence[object]]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, _SCHEMAS[name]), path)


def write_tables(folder: Path, **tables: Iterable[Sequence[object]]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name in _SCHEMAS.keys() | tables.keys():
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect `df` as a multiset of tuples, selecting only `columns` if given."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def to_multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def _to_arrow_table(rows: Iterable[Sequence[object]], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
