"""Schemas, readers and row key helpers for text corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import materialize_with_join_hint
from tillhouse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder of {file_name}, or set {TOKENIZER_FOLDER_VARIABLE}"
        )
    return os.path.join(tokenizer_dir, file_name)


def row_key_expr(*extra_cols: str) -> Column:
    """Build a composite key from `doc_id` and a hash of `text` and any `extra_cols`.

    The key is never null, so joins also match rows with a null ID. Rows that share an ID get
    distinct keys if their text differs. Keys sort by ID, nulls last.
    """
    hash_inputs = [
        expr for name in ("text", *extra_cols) for expr in (F.isnull(name), F.col(name))
    ]
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(*hash_inputs).alias("hash"),
    )


def drop_rows_by_key(
    docs_df: DataFrame, keys_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Anti-join `docs_df` against the single-column `keys_df` on `row_key_expr(*extra_cols)`."""
    key_col = get_unique_column_name(docs_df, "key")
    drop_keys_df = materialize_with_join_hint(keys_df.toDF(key_col))
    return docs_df.join(
        drop_keys_df, row_key_expr(*extra_cols) == drop_keys_df[key_col], "left_anti"
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
