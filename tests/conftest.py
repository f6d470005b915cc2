from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.tables import get_sample_folder, write_tables
from tillhouse.session import build_session

pytest.register_assert_rewrite("tests.brute_force", "tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataFolders(dict):
    """Resolves sample data paths lazily, so tests on synthetic rows can run without sample data."""

    def __missing__(self, name: str) -> str:
        return get_sample_folder({"small": "sf0.001", "sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> DataFolders:
    """Return data directories by name: `small`, `sample`, `awkward` (edge cases) and `empty`."""
    return DataFolders(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def make_data(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that creates a data directory from rows keyed by table name."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    """An output folder whose name needs escaping in a URI."""
    return str(tmp_path / "out put+1")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
