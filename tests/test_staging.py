"""Tests for the staging layer: strict mode, query plans, views and data tests."""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.tables import to_multiset, frame, loaded, collect_row_counts
from tillhouse.functions import documents
from tillhouse.operators.frames import apply_projections
from tillhouse.plans.ingest.loading import create_raw_table
from tillhouse.plans.marts.facts import sales_margin_mart, weather_sales_mart
from tillhouse.plans.quality import data_tests
from tillhouse.plans.quality.raw_values import cast_failures
from tillhouse.plans.staging import models
from tillhouse.plans.staging.layer import Staging, stg_competitor_prices
from tillhouse.plans.staging.views import (
    publish_staging_views,
    publish_views,
    stage_folder,
)
from tillhouse.registry import get_all_jobs
from tillhouse.sources.catalog import Warehouse, resolve_warehouse_root
from tillhouse.sources.feeds import POS_SALES

SALE = ("2024-07-01", "S1", "P1", "2.5", "1.50", "1")
QUOTE = {
    "competitor": "Rival",
    "ean": "401",
    "price": 4.75,
    "observed_at": "2024-07-01",
}
CLEAN_ROWS = {
    "raw_products": ("P1", "401", "Pils", "Bier", "Acme", "1 l", "1.10", "4.75"),
    "raw_stores": ("S1", "Markt", "Potsdam", "Brandenburg", "XL", "2024-07-01"),
    "raw_price_history": ("P1", "4.75", "2024-07-01", "9999-12-31"),
    "raw_promotions": ("PR1", "P1", "2024-07-01", "2024-07-07", "10.0"),
    "raw_pos_sales": SALE,
    "raw_competitor_prices": (json.dumps({"source": "feed", "records": [QUOTE]}),),
    "raw_weather": (
        '{"daily": {"time": ["2024-07-01"], "temperature_2m_max": [21.4]}}',
    ),
}
CLEAN_TABLES = {table: loaded(0, row) for table, row in CLEAN_ROWS.items()}
PARAMETRIZE_MODELS = pytest.mark.parametrize(
    "model", models.MODELS, ids=lambda model: model.name
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@PARAMETRIZE_MODELS
def test_strict_mode_rejects_invalid_values_but_allows_nulls(spark, make_data, model):
    table = model.feed.table
    job = get_all_jobs()[model.name]
    row = CLEAN_ROWS[table]
    valid_dir = make_data(**{table: loaded(0, row, [None] * len(row))})
    assert collect_row_counts(job(spark, valid_dir, strict=True)) == collect_row_counts(
        job(spark, valid_dir)
    )

    invalid_row = [re.sub(r"2024-07-01|1\.10", "2024-07", text) for text in row]
    invalid_dir = make_data(**{table: loaded(0, invalid_row)})
    assert job(spark, invalid_dir).count() == 1
    with pytest.raises(PySparkException, match=r"Unreadable \w+: 2024-07"):
        job(spark, invalid_dir, strict=True).collect()


@pytest.mark.parametrize("table", ["raw_competitor_prices", "raw_weather"])
def test_strict_mode_rejects_truncated_json(spark, make_data, table):
    data_dir = make_data(**{table: loaded(0, [CLEAN_ROWS[table][0][:-1]])})
    with pytest.raises(PySparkException, match="Unreadable JSON"):
        get_all_jobs()[table.replace("raw", "stg")](
            spark, data_dir, strict=True
        ).collect()


def test_json_parsing_preserves_price_precision_and_allows_duplicate_keys(
    spark, make_data
):
    records = '[{"price": 2.67499999999999999999}, {"price": 2675e-3}]'
    document = f'{{"x": 1, "x": 2, "records": {records}}}'
    quotes_df = stg_competitor_prices(
        spark, make_data(raw_competitor_prices=loaded(0, [document]))
    )
    assert collect_row_counts(quotes_df, "competitor_price_eur") == to_multiset(
        (Decimal("2.67"),), (Decimal("2.68"),)
    )


def test_schema_mismatch_does_not_affect_valid_records(spark, make_data):
    record = '{"ean": 1, "ean": 4000000000001.0, "competitor": [1.50, ":a", "7", "7:", {"B": -0}]}'
    non_objects = [
        "7",
        "null",
        "[]",
        json.dumps(record),
        json.dumps(record).replace("{", r"\u007b"),
    ]
    texts = [
        f'{{"source": "a", "source": 1E3, "records": [{", ".join([record, *extra_records])}]}}'
        for extra_records in ([], non_objects)
    ]
    data_dir = make_data(raw_competitor_prices=loaded(0, *zip(texts)))
    quotes_df = stg_competitor_prices(spark, data_dir)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert collect_row_counts(
        quotes_df, "competitor_name", "ean", "feed_source"
    ) == to_multiset(
        *[('[1.50,":a","7","7:",{"B":-0}]', "4000000000001.0", "1E3")] * 2,
        *[(None, None, "1E3")] * 5,
    )


def test_json_validation_matches_python_json_parser(spark):
    def is_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    # Generated JSON fragments, plus attempts to inject the sentinels that wrap a document.
    fragments = [*'{}[],:"1 ', '"a"', "-0.5", "01", "null", '{"a":1}', "\\"]
    texts = [
        "".join(parts) for size in range(4) for parts in product(fragments, repeat=size)
    ]
    texts += ["{1:2}", "1.", "'a'", '"\t"', '{},{"mark":"end"}', '{},{"mark":"end"}]}']
    texts += ['0],"values":[{"mark":"start"},{}', '{},{"x":01,"mark":"end"}']
    projections = documents.build_parse_projections(
        "text", {"a": [{"b": documents.RAW_VALUE}]}, ["text"]
    )
    parsed_df = apply_projections(frame(spark, "text string", zip(texts)), projections)
    assert dict(parsed_df.select("text", "is_valid").collect()) == {
        t: is_json(t) for t in texts
    }


def test_data_tests_scan_each_model_once(spark, data_dirs):
    staging = Staging.of_folder(spark, data_dirs["small"])
    assert get_executed_plan(data_tests.run_suite(staging)).count("FileScan") == len(
        models.MODELS
    )
    scans = re.findall(
        "FileScan.*", get_executed_plan(data_tests.find_failing_records(staging))
    )
    assert sum("units_sold" in scan for scan in scans) == 1


def test_views_and_columns_have_descriptions(spark, make_data, output):
    publish_staging_views(spark, make_data(), output, schema="described")
    for view in (f"described.{model.name}" for model in models.MODELS):
        assert spark.catalog.getTable(view).description
        assert all(column.description for column in spark.catalog.listColumns(view))


def test_persistent_catalog_requires_output_dir():
    hive_session = Mock(conf={"spark.sql.catalogImplementation": "hive"})
    assert resolve_warehouse_root(hive_session, "/lake") == "/lake"
    with pytest.raises(ValueError, match="output folder"):
        resolve_warehouse_root(hive_session, None)


@PARAMETRIZE_MODELS
def test_staging_plan_has_no_shuffle_and_parses_json_once(spark, data_dirs, model):
    plan = get_executed_plan(Staging.of_folder(spark, data_dirs["small"]).read(model))
    assert "Exchange" not in plan
    assert plan.count("regexp_replace(raw_json") == model.feed.holds_documents


def test_sales_filter_prunes_columns_and_casts_once(spark, data_dirs):
    sales_df = Staging.of_folder(spark, data_dirs["small"]).sales(
        "store_id", "sale_date"
    )
    plan = get_executed_plan(sales_df.filter("sale_date > DATE '2025-01-01'"))
    assert re.search(r"ReadSchema: struct<sale_date:string,store_id:string>", plan)
    assert plan.count("try_cast(") == 1


def test_views_show_rows_added_after_publishing(spark, output):
    warehouse = Warehouse(spark, output, raw="live_raw", staging="live_staging")
    create_raw_table(warehouse, POS_SALES)
    publish_views(warehouse, [models.POS_SALES])
    assert spark.table("live_staging.stg_pos_sales").count() == 0

    new_rows_df = frame(spark, POS_SALES.raw_schema.toDDL(), loaded(0, SALE))
    new_rows_df.write.insertInto("live_raw.raw_pos_sales")
    view_df = spark.table("live_staging.stg_pos_sales")
    assert collect_row_counts(view_df, "units_sold", "revenue_eur") == to_multiset(
        (3, Decimal("4.50"))
    )


@pytest.mark.parametrize(
    ("given", "used"), [(" finance ", "finance"), (None, "default")]
)
def test_schema_name_is_trimmed_or_falls_back_to_default(
    spark, make_data, output, given, used
):
    report_df = publish_staging_views(
        spark, make_data(**CLEAN_TABLES), output, schema=given
    )
    assert set(collect_row_counts(report_df, "schema_name", "kind", "row_count")) == {
        (used, "view", 1)
    }


def test_replacing_external_table_preserves_data_files(spark, make_data, output):
    data_dir = make_data(**CLEAN_TABLES)
    warehouse = Warehouse(spark, output, raw="attached_raw", staging="attached_staging")
    stage_folder(warehouse, data_dir, [models.POS_SALES])
    create_raw_table(warehouse, POS_SALES)
    assert warehouse.source_table(POS_SALES).count() == 0
    assert spark.read.parquet(f"{data_dir}/raw_pos_sales.parquet").count() == 1


def test_catalog_resolves_relative_paths_against_working_dir(spark, make_data, output):
    data_dir = os.path.relpath(make_data(**CLEAN_TABLES))
    root = os.path.relpath(output)
    warehouse = Warehouse(
        spark, root, "relative_raw", "relative_staging", "relative_marts"
    )
    stage_folder(warehouse, data_dir, [models.STORES])
    warehouse.publish_mart("stores", warehouse.staging.read("stg_stores"))
    assert spark.read.parquet(f"{output}/relative_marts/stores").count() == 1


def test_managed_table_is_never_replaced(spark, make_data, output):
    warehouse = Warehouse(spark, output, raw="managed_raw")
    spark.range(3).write.saveAsTable(warehouse.raw.create().qualify(POS_SALES.table))
    with pytest.raises(ValueError, match="holds data of its own"):
        stage_folder(warehouse, make_data(), [models.POS_SALES])
    with pytest.raises(ValueError, match="holds data of its own"):
        create_raw_table(warehouse, POS_SALES)
    assert warehouse.source_table(POS_SALES).count() == 3


def test_margin_mart_is_external_table_over_views_and_rerun_overwrites_it(
    spark, make_data, output
):
    sales_margin_mart(
        spark, make_data(raw_pos_sales=loaded(0, ("2025-01-01", *SALE[1:]))), output
    )
    mart_df = sales_margin_mart(spark, make_data(**CLEAN_TABLES), output)
    assert collect_row_counts(mart_df, "region", "margin_eur") == to_multiset(
        ("Brandenburg", Decimal("1.20"))
    )
    assert spark.catalog.getTable("marts.sales_margin").tableType == "EXTERNAL"
    assert spark.catalog.getTable("staging.int_current_pos_sales").tableType == "VIEW"


def test_rerun_overwrites_weather_mart(spark, make_data, output):
    first_run_tables = CLEAN_TABLES | {
        "raw_pos_sales": loaded(0, ("2025-01-01", *SALE[1:]))
    }
    weather_sales_mart(spark, make_data(**first_run_tables), output)
    mart_df = weather_sales_mart(spark, make_data(**CLEAN_TABLES), output)
    assert mart_df.count() == 730 * 6
    assert collect_row_counts(
        mart_df.filter("units > 0"), "units", "temp_max_c"
    ) == to_multiset((3, Decimal("21.4")))


def test_clean_data_passes_all_34_tests(spark, make_data):
    report_df = data_tests.run_data_tests(spark, make_data(**CLEAN_TABLES), strict=True)
    assert report_df.count() == 34
    assert data_tests.all_passed(report_df)


def test_failing_custom_suite_raises_in_strict_mode(spark, make_data):
    suite = [data_tests.AcceptedValues(models.STORES, "city", ("Berlin",))]
    with pytest.raises(data_tests.DataTestsFailed):
        data_tests.run_data_tests(spark, make_data(**CLEAN_TABLES), suite, strict=True)


def test_each_data_test_type_returns_failing_rows_with_all_columns(spark, make_data):
    store_ids = ["S1", "S1", "S9", None, None]
    sales = loaded(0, *((SALE[0], store_id, *SALE[2:]) for store_id in store_ids))
    staging = Staging.of_folder(
        spark, make_data(**CLEAN_TABLES | {"raw_pos_sales": sales})
    )
    expected = {
        data_tests.NotNull(models.POS_SALES, "store_id"): [None, None],
        data_tests.Unique(models.POS_SALES, "store_id"): ["S1", "S1"],
        data_tests.AcceptedValues(models.POS_SALES, "store_id", ("S9",)): ["S1", "S1"],
        data_tests.Relationship(models.POS_SALES, "store_id", models.STORES): ["S9"],
    }
    for test, expected_ids in expected.items():
        failing_df = test.failing_rows(staging)
        assert failing_df.columns == staging.read(models.POS_SALES).columns
        assert [row.store_id for row in failing_df.collect()] == expected_ids


def test_rows_with_cast_failures_are_quarantined_once_with_lineage(
    spark, make_data, output
):
    invalid_row = ("2024-07", "S2", "P1", "1e20", "1.50", "1")
    cast_failures(
        spark,
        make_data(raw_pos_sales=loaded(0, SALE, invalid_row, file="july")),
        output,
    )
    quarantine_df = spark.read.parquet(str(Path(output, "quarantine/raw_pos_sales")))
    (row,) = quarantine_df.collect()
    assert row[:7] == (*invalid_row, "july")
    assert [failure.reason for failure in row.failures] == ["not_a_date", "overflow"]
