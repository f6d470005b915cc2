"""Registry of jobs: functions that take a SparkSession and a data folder and return a DataFrame."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
JobT = TypeVar("JobT", bound=Job)

_JOB_PACKAGES = ("tillhouse.plans", "tillhouse.streaming")
_jobs: dict[str, Job] = {}


def job(function: JobT) -> JobT:
    """Register `function(spark, data_dir)` as a command-line job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the jobs by name, sorted by defining module."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda item: item[1].__module__))
