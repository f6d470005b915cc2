"""Data tests declared on the staging models, and the jobs that report their failures."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import CATEGORIES, DISCOUNT_STEPS, REGIONS, STORE_SIZE_FACTORS
from tillhouse.operators import checks
from tillhouse.operators.frames import not_null, union_all
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.staging import models
from tillhouse.plans.staging.layer import Staging
from tillhouse.plans.staging.models import Model
from tillhouse.registry import job
from tillhouse.sources.tables import create_literal_df
from tillhouse.workspace import stash

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DataTest(ABC):
    """Base class for a test on one column of a staging model.

    So that all tests can share one scan, each test is also defined in terms of value counts: rows
    matching the `suspect` predicate are counted by value, and the SQL expression `failures` turns
    each value's `row_count` into a failure count.
    """

    name: ClassVar[str]
    failures: ClassVar[str]
    model: Model
    column: str

    @abstractmethod
    def failing_rows(self, staging: Staging) -> DataFrame:
        """Return the rows that fail the test, with all columns including lineage."""

    def suspect(self) -> Column:
        return F.isnotnull(self.column)

    def flag(self, df: DataFrame, staging: Staging, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` that is true for the rows that fail the test."""
        return df.withColumn(flag_column, self.suspect())

    def label(self) -> list[Column]:
        return [
            F.lit(self.model.name).alias("model"),
            F.lit(self.column).alias("column_name"),
        ]


@dataclass(frozen=True)
class NotNull(DataTest):
    name = "not_null"
    failures = "row_count"

    def failing_rows(self, staging: Staging) -> DataFrame:
        return checks.null_rows(staging.read(self.model), self.column)

    def suspect(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class ValueTest(DataTest):
    """Base class for tests whose failures can be reported per column value."""

    @abstractmethod
    def failing_values(self, staging: Staging) -> DataFrame:
        """Return the column values that fail the test, each with its `row_count`."""


@dataclass(frozen=True)
class Unique(ValueTest):
    name = "unique"
    failures = "IF(row_count > 1, 1, 0)"

    def failing_values(self, staging: Staging) -> DataFrame:
        return checks.find_duplicate_values(staging.read(self.model), self.column)

    def failing_rows(self, staging: Staging) -> DataFrame:
        df = staging.read(self.model)
        duplicates = self.failing_values(staging)
        return df.join(duplicates, self.column, "left_semi").select(*df.columns)

    def flag(self, df: DataFrame, staging: Staging, flag_column: str) -> DataFrame:
        duplicates = self.failing_values(staging).select(
            self.column, F.lit(True).alias(flag_column)
        )
        return join_dimension(df, duplicates, self.column, "left")


@dataclass(frozen=True)
class AcceptedValues(ValueTest):
    name = "accepted_values"
    failures = "1"
    values: tuple[object, ...]

    def failing_values(self, staging: Staging) -> DataFrame:
        return checks.count_values(self.failing_rows(staging), self.column)

    def failing_rows(self, staging: Staging) -> DataFrame:
        return checks.find_unaccepted_rows(
            staging.read(self.model), self.column, self.values
        )

    def suspect(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(ValueTest):
    """Referential integrity test: every key must exist in the same column of `parent`, in any load."""

    name = "relationships"
    failures = "IF(in_parent, 0, row_count)"
    parent: Model

    def failing_values(self, staging: Staging) -> DataFrame:
        # Aggregate first so that the join sees one row per key, however many sales the key has.
        return self._orphans(
            checks.count_values(staging.read(self.model), self.column), staging
        )

    def failing_rows(self, staging: Staging) -> DataFrame:
        return self._orphans(staging.read(self.model), staging)

    def flag(self, df: DataFrame, staging: Staging, flag_column: str) -> DataFrame:
        parent_keys = (
            staging.read(self.parent)
            .select(self.column, F.lit(False).alias(flag_column))
            .distinct()
        )
        joined_df = join_dimension(df, parent_keys, self.column, "left")
        return joined_df.withColumn(
            flag_column, F.coalesce(flag_column, self.suspect())
        )

    def _orphans(self, df: DataFrame, staging: Staging) -> DataFrame:
        return checks.find_orphan_rows(
            df, self.column, staging.read(self.parent), self.column
        )


SUITE: tuple[DataTest, ...] = (
    Unique(models.PRODUCTS, "product_id"),
    NotNull(models.PRODUCTS, "product_id"),
    Unique(models.PRODUCTS, "ean"),
    NotNull(models.PRODUCTS, "ean"),
    NotNull(models.PRODUCTS, "category"),
    AcceptedValues(models.PRODUCTS, "category", CATEGORIES),
    NotNull(models.PRODUCTS, "unit_cost_eur"),
    Unique(models.STORES, "store_id"),
    NotNull(models.STORES, "store_id"),
    AcceptedValues(models.STORES, "region", REGIONS),
    AcceptedValues(models.STORES, "store_format", tuple(STORE_SIZE_FACTORS)),
    NotNull(models.PRICE_HISTORY, "product_id"),
    Relationship(models.PRICE_HISTORY, "product_id", models.PRODUCTS),
    NotNull(models.PRICE_HISTORY, "list_price_eur"),
    NotNull(models.PRICE_HISTORY, "valid_from"),
    Unique(models.PROMOTIONS, "promo_id"),
    NotNull(models.PROMOTIONS, "promo_id"),
    NotNull(models.PROMOTIONS, "product_id"),
    Relationship(models.PROMOTIONS, "product_id", models.PRODUCTS),
    NotNull(models.PROMOTIONS, "discount_pct"),
    AcceptedValues(models.PROMOTIONS, "discount_pct", DISCOUNT_STEPS),
    NotNull(models.POS_SALES, "sale_date"),
    NotNull(models.POS_SALES, "store_id"),
    Relationship(models.POS_SALES, "store_id", models.STORES),
    NotNull(models.POS_SALES, "product_id"),
    Relationship(models.POS_SALES, "product_id", models.PRODUCTS),
    NotNull(models.POS_SALES, "units_sold"),
    NotNull(models.POS_SALES, "revenue_eur"),
    NotNull(models.COMPETITOR_PRICES, "ean"),
    NotNull(models.COMPETITOR_PRICES, "competitor_price_eur"),
    NotNull(models.COMPETITOR_PRICES, "observed_at"),
    Unique(models.WEATHER, "weather_date"),
    NotNull(models.WEATHER, "weather_date"),
    NotNull(models.WEATHER, "temp_max_c"),
)


class DataTestsFailed(Exception):
    """Raised when at least one data test fails."""


def get_required_columns(suite: Sequence[DataTest] = SUITE) -> dict[Model, list[str]]:
    """Return the columns that have a not-null test, grouped by model."""
    required: dict[Model, list[str]] = {}
    for test in suite:
        if isinstance(test, NotNull):
            required.setdefault(test.model, []).append(test.column)
    return required


def count_nulls(
    staging: Staging, suite: Sequence[DataTest], *group_columns: str
) -> list[DataFrame]:
    """Compute `null_rows` and `all_rows` for each required column, with one scan per model."""
    return [
        staging.read(model)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("all_rows"),
            *((F.count("*") - F.count(column)).alias(column) for column in columns),
        )
        .unpivot([*group_columns, "all_rows"], columns, "column_name", "null_rows")
        .withColumn("model", F.lit(model.name))
        for model, columns in get_required_columns(suite).items()
    ]


def find_failing_values(
    staging: Staging, suite: Sequence[DataTest], test_type: type[ValueTest]
) -> DataFrame:
    """Return the values, cast to string, that fail the suite's tests of type `test_type`."""
    return union_all(
        test.failing_values(staging).select(
            *test.label(),
            F.col(test.column).cast("string").alias("bad_value"),
            "row_count",
        )
        for test in suite
        if isinstance(test, test_type)
    )


def run_suite(staging: Staging, suite: Sequence[DataTest] = SUITE) -> DataFrame:
    """Return one row per test with its `failures`, using a single query and one scan per model."""
    stack_args_by_model: dict[Model, list[Column]] = defaultdict(list)
    for test_id, test in enumerate(suite):
        value = F.col(test.column) if isinstance(test, ValueTest) else F.lit(None)
        group_keys = [F.lit(test_id), value.cast("string")]
        stack_args_by_model[test.model] += [*group_keys, test.suspect(), F.lit(False)]
        if isinstance(test, Relationship):
            stack_args_by_model[test.parent] += [*group_keys, F.lit(False), F.lit(True)]

    aliases = ("test", "value", "is_suspect", "in_parent")
    stacked_dfs = (
        staging.read(model).select(
            F.stack(F.lit(len(args) // len(aliases)), *args).alias(*aliases)
        )
        for model, args in stack_args_by_model.items()
    )
    cases = " ".join(
        f"WHEN {test_id} THEN {test.failures}" for test_id, test in enumerate(suite)
    )
    failure_counts = (
        union_all(stacked_dfs)
        .filter("is_suspect OR in_parent")
        .groupBy("test", "value")
        .agg(
            F.count_if("is_suspect").alias("row_count"),
            F.max("in_parent").alias("in_parent"),
        )
        .groupBy("test")
        .agg(F.expr(f"sum(CASE test {cases} END) AS failures"))
    )
    tests_df = create_literal_df(
        failure_counts.sparkSession,
        [
            (test_id, test.model.name, test.column, test.name)
            for test_id, test in enumerate(suite)
        ],
        "test int, model string, column_name string, test_name string",
    )
    report = (
        join_dimension(tests_df, failure_counts, "test", "left", len(suite))
        .drop("test")
        .fillna(0)
    )
    return report.withColumn("passed", F.col("failures") == 0)


def find_failing_records(
    staging: Staging, suite: Sequence[DataTest] = SUITE
) -> DataFrame:
    """Return each failing row once per failed test, with its lineage and its other columns as JSON.

    All tests on a model are evaluated in a single pass over its rows.
    """

    def find_model_failures(model: Model) -> DataFrame:
        df = staging.read(model)
        record = F.struct(*df.drop(*models.LINEAGE).columns)
        failure_labels = []
        for index, test in enumerate(test for test in suite if test.model == model):
            df = test.flag(df, staging, f"breaks_{index}")
            label = F.struct(*test.label(), F.lit(test.name).alias("test_name"))
            failure_labels.append(F.when(F.col(f"breaks_{index}"), label))
        return not_null(
            df.withColumn("broken", F.explode(F.array(*failure_labels))), "broken"
        ).select(
            "broken.*",
            *models.LINEAGE,
            F.to_json(record, {"ignoreNullFields": "false"}).alias("record"),
        )

    return union_all(
        map(find_model_failures, dict.fromkeys(test.model for test in suite))
    )


def all_passed(report: DataFrame) -> bool:
    """Return whether every test in a `run_suite` report passed."""
    return report.filter("NOT passed").isEmpty()


@job
def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    suite: Sequence[DataTest] = SUITE,
    strict: bool = False,
) -> DataFrame:
    """Run the data tests and return a single report.

    The overall result is logged. With `strict`, a failing suite raises after all tests have run.
    """
    report = stash(run_suite(Staging.of_folder(spark, data_dir), suite))
    if all_passed(report):
        log.info("All %d data tests passed", len(suite))
    elif strict:
        raise DataTestsFailed(f"Data tests failed on {data_dir}")
    else:
        log.warning("Data tests failed on %s", data_dir)
    return report


@job
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate values that fail the uniqueness tests."""
    return find_failing_values(Staging.of_folder(spark, data_dir), SUITE, Unique)


@job
def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the categories, regions, store formats and discounts that are not accepted values."""
    return find_failing_values(
        Staging.of_folder(spark, data_dir), SUITE, AcceptedValues
    )


@job
def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the foreign keys in prices, promotions and sales that have no matching master row.

    Use `Relationship.failing_rows` or the `failing_test_rows` job to get the affected rows.
    """
    return find_failing_values(Staging.of_folder(spark, data_dir), SUITE, Relationship)


@job
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source files containing rows that fail the not-null tests.

    Use `NotNull.failing_rows` or the `failing_test_rows` job to get the affected rows.
    """
    null_counts = union_all(
        count_nulls(Staging.of_folder(spark, data_dir), SUITE, "source_file")
    )
    return null_counts.filter("null_rows > 0").selectExpr(
        "model", "column_name", "source_file", "null_rows", "all_rows AS file_rows"
    )


@job
def failing_test_rows(
    spark: SparkSession, data_dir: str, suite: Sequence[DataTest] = SUITE
) -> DataFrame:
    """Return the full staged rows that fail any data test, so that they can be corrected."""
    return find_failing_records(Staging.of_folder(spark, data_dir), suite)
