"""Tests that the query plans jobs use above their size thresholds produce the same results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.brute_force import assert_matches_reference
from tests.tables import loaded
from tests.test_models import generate_synthetic_market
from tillhouse.operators import frames, joins, ranking
from tillhouse.plans.models import cannibalization, weekly
from tillhouse.registry import get_all_jobs
from tillhouse.sources.versioned import VersionedTable
from tillhouse.workspace import stash


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20",
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        "compound_price_changes",
        "export_competitor_feed",
        "fit_store_factors",
        "ingest_sales_files",
        "price_sales",
        "sales_margin_mart",
        "store_demand_grid",
        "stream_price_audit",
        "undercut_revenue",
        "upsert_pos_sales",
    ],
)
def test_matches_reference_without_broadcasts_or_whole_group_windows(
    spark, data_dirs, name
):
    result = get_all_jobs()[name](spark, data_dirs["awkward"])
    assert_matches_reference(name, result.toArrow(), data_dirs["awkward"])
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_append_from_many_tasks_writes_one_file_per_partition(spark, output):
    table = VersionedTable(spark, output, F.col("id") % 3)
    table.append(spark.range(600, numPartitions=20))
    assert len(table.read().inputFiles()) == 3


@pytest.fixture
def fitted_weeks(monkeypatch):
    """Capture the materialized weekly DataFrames passed to `fit_effects`, adding a `file` column."""
    captured_dfs = []

    def spy_fit_effects(weeks, features):
        captured_dfs.append(weeks.withColumn("file", F.input_file_name()))
        return weekly.fit_effects(weeks, features)

    monkeypatch.setattr(cannibalization, "fit_effects", spy_fit_effects)
    return captured_dfs


def test_family_totals_preserve_partitioning_by_product(
    spark, make_data, configure, fitted_weeks
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tables, ground_truth = generate_synthetic_market(0.7, 0.85)
    result = cannibalization.promotion_cannibalization(spark, make_data(**tables))
    actual = (
        result.agg(*(F.sum(name).alias(name) for name in ground_truth)).first().asDict()
    )
    assert actual == pytest.approx(
        ground_truth, abs=0.015 * ground_truth["extra_units"]
    )
    product_files_df = fitted_weeks[0].select("product_id", "file").distinct()
    assert product_files_df.count() == len(tables["raw_products"])


def test_partition_size_stays_bounded_as_product_count_grows(
    spark, make_data, monkeypatch, fitted_weeks
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 1000, raising=False)
    # The effects table has one row per category, so it is broadcast regardless of input size.
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    tables, _ = generate_synthetic_market()
    tables["raw_pickup_sales"] = tables.pop("raw_pos_sales")
    extra_product_ids = [f"Q{i}" for i in range(400)]
    tables["raw_products"] += loaded(
        0, *((x, x, "", "Bier", x, "", "1", "2") for x in extra_product_ids)
    )
    tables["raw_price_history"] += loaded(
        0, *((x, "2", "2024-07-01", "9999-12-31") for x in extra_product_ids)
    )
    max_rows_per_file = []

    def spy_stash(df):
        materialized_df = stash(df)
        max_rows_per_file.append(
            ranking.get_max_group_size(
                materialized_df.select(F.input_file_name().alias("f")), ["f"]
            )
        )
        return materialized_df

    monkeypatch.setattr(cannibalization, "stash", spy_stash)
    cannibalization.pickup_cannibalization(spark, make_data(**tables))
    max_weighted_rows, *_, max_scored_rows = max_rows_per_file
    assert fitted_weeks[0].count() > 40_000
    assert max(max_weighted_rows, max_scored_rows) < 3000


@pytest.fixture
def many_sales(spark, make_data, monkeypatch):
    """Write synthetic sales sized for three tasks per core, with one corrected day per product."""
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100, raising=False)
    products = [f"P{i}" for i in range(12 * spark.sparkContext.defaultParallelism)]
    days = [f"2025-{month:02}-{day}" for month in range(1, 13) for day in (10, 20)]
    baseline_rows = [
        (day, "S1", product, "2", "1", "0") for product in products for day in days
    ]
    spike_rows = [(days[0], "S1", product, "50", "1", "0") for product in products]
    return make_data(raw_pos_sales=loaded(0, *baseline_rows) + loaded(1, *spike_rows))


def assert_repartitioned_before_aggregation(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchange_node, _, scan_stage = plan.rpartition("Exchange ")[2].partition("\n")
    assert not re.search("Sort|Aggregate", scan_stage)
    assert f", {3 * df.sparkSession.sparkContext.defaultParallelism})" in exchange_node
    assert plan.count("FileScan") == plan.count("Sort [") == 1


def test_anomaly_detection_sorts_sales_once_with_bounded_partition_size(
    spark, many_sales
):
    result = get_all_jobs()["sales_anomalies"](spark, many_sales)
    assert_repartitioned_before_aggregation(result)
    assert_matches_reference("sales_anomalies", result.toArrow(), many_sales)


def test_margin_mart_shuffles_sales_once(spark, many_sales, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1000)
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def spy_save_as_table(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save_as_table)
    result = get_all_jobs()["sales_margin_mart"](spark, many_sales)
    assert_matches_reference("sales_margin_mart", result.toArrow(), many_sales)
    plan_above_sales_scan = plans[0].partition("FileScan")[0]
    assert plan_above_sales_scan.count("Exchange") == 1


def test_grain_check_counts_keys_with_bounded_partition_size(spark, many_sales):
    result = get_all_jobs()["check_sales_grain"](spark, many_sales)
    assert_repartitioned_before_aggregation(result)
    assert_matches_reference("check_sales_grain", result.toArrow(), many_sales)
