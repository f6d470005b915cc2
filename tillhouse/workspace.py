"""Shared working storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import Location

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    folder = Location(
        spark, f"{get_shared_folder(spark)}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return folder.path


def resolve_job_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path for `name` under `output`, or under a new temporary folder if it is unset."""
    return f"{output or create_temp_folder(spark, name)}/{name}"


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a Parquet table, overwriting any previous run's output, and read it back."""
    return _write_and_read_back(
        df, Location(df.sparkSession, path).claim(), "overwrite"
    )


def stash(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and read it back.

    This truncates lineage and lets Spark choose between a broadcast and a shuffle join based on
    the result's actual size instead of an estimate.
    """
    return _write_and_read_back(df, _create_materialization_path(df), "error")


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` like `stash` and also return its size in storage, in bytes."""
    path = _create_materialization_path(df)
    return (
        _write_and_read_back(df, path, "error"),
        Location(df.sparkSession, path).size_bytes(),
    )


def _create_materialization_path(df: DataFrame) -> str:
    return f"{create_temp_folder(df.sparkSession, 'stash')}/rows"


def _write_and_read_back(df: DataFrame, path: str, mode: str) -> DataFrame:
    df.write.parquet(path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that a non-deterministic result is not recomputed.

    This is cheaper than `stash` for large DataFrames that are read only once or twice.
    """
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small feeds do not wait for large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
