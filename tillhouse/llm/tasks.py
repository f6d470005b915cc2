"""Helpers for running this package's Python code in Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.words import iter_text_chunks
from tillhouse.sources.filesystem import Location
from tillhouse.workspace import create_temp_folder

ColumnFunction = Callable[..., Column]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_PACKAGE_DIR = Path(__file__).parent.parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and set a small Arrow batch size if none is configured.

    Spark's default 64 MB batches are held off-heap in several copies and give no speedup.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_library(spark)


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, so it need not be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(path.relative_to(_PACKAGE_DIR.parent)), path.read_bytes()
                )
        target = Location(
            spark, f"{create_temp_folder(spark, 'code')}/library-{uuid.uuid4().hex}.zip"
        )
        target.publish(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
        _shipped_contexts.add(spark.sparkContext)


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> ColumnFunction:
    """Wrap a function over Arrow arrays as an Arrow UDF."""
    prepare_workers(spark)
    return F.arrow_udf(lambda *columns: func(*columns), return_type)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> ColumnFunction:
    """Like `make_batch_udf`, but the first column is text and `func` is called on small chunks."""

    def apply_in_chunks(texts: pa.Array, *other_arrays: pa.Array) -> pa.Array:
        results, start = [], 0
        for chunk in iter_text_chunks(texts):
            results.append(
                func(chunk, *(array.slice(start, len(chunk)) for array in other_arrays))
            )
            start += len(chunk)
        return pa.concat_arrays(results)

    chunked_udf = make_batch_udf(spark, apply_in_chunks, return_type)
    return lambda text, *other_cols: chunked_udf(readable(text), *other_cols)


def readable(text: Column | str) -> Column:
    """Sanitize text for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))
