"""Test persisted tables and streams under replays, out-of-order loads and crashes."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, run_sql
from tests.tables import (
    SALES_HEADER,
    at,
    to_multiset,
    make_delivery_rows,
    frame,
    loaded,
    collect_row_counts,
    write_table,
)
from tillhouse.domain import OPEN_END_DATE
from tillhouse.plans.ingest.appending import append_landed_files
from tillhouse.plans.ingest.loading import landing_to_tested_staging
from tillhouse.plans.merges.monthly_mart import MonthlyMart
from tillhouse.plans.merges.price_history import PriceHistory
from tillhouse.plans.merges.upserts import SalesTable, load_batches
from tillhouse.plans.staging import models
from tillhouse.plans.staging.layer import stg_pos_sales
from tillhouse.registry import get_all_jobs
from tillhouse.sources import versioned
from tillhouse.sources.filesystem import Location
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import SCHEMAS
from tillhouse.sources.versioned import VersionedTable
from tillhouse.specs import render_spec_sql
from tillhouse.streaming import running
from tillhouse.streaming.landed_files import SalesLoader, incremental_sales_ingest
from tillhouse.streaming.sales import (
    SalesLoadValidator,
    stream_daily_revenue,
    stream_load_checks,
)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def expect_crash_at(table: str, version: int, published: bool):
    """Inject and expect a crash just before a table commits `version`, or just after if `published`."""
    return stopped_at_file(f"{table}/manifests/{version:010d}.json", published)


@contextmanager
def stopped_at_file(path_end: str, published: bool):
    original_publish = Location.publish_text

    def publish_with_crash(location, text):
        should_crash = location.path.endswith(path_end)
        if published or not should_crash:
            original_publish(location, text)
        if should_crash:
            raise SimulatedCrash("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_text", publish_with_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped for the test"
        ):
            yield


def sale(sale_date, units, store_id="S1"):
    return (sale_date, store_id, "P1", str(units), "1.00", "0")


@pytest.mark.parametrize(
    ("name", "table", "published"),
    [
        ("upsert_products", "products", False),
        ("merge_price_history", "price_history", True),
        ("refresh_monthly_mart", "totals", False),
        ("stream_daily_revenue", "totals", True),
        ("stream_distinct_sales", "sales", False),
        ("stream_price_audit", "alerts", True),
        ("stream_latest_quotes", "recent", True),
        ("incremental_sales_ingest", "rows", False),
    ],
)
def test_job_resumes_after_crash(spark, data_dirs, output, name, table, published):
    job = get_all_jobs()[name]
    data_dir = data_dirs["small"]
    with expect_crash_at(table, 2, published):
        job(spark, data_dir, output)
    assert_same_table(
        job(spark, data_dir, output).toArrow(), run_sql(data_dir, render_spec_sql(name))
    )


def test_files_redelivered_after_crash_are_loaded_once(spark, data_dirs, output):
    data_dir = data_dirs["small"]
    with expect_crash_at("rows", 1, published=True):
        incremental_sales_ingest(spark, data_dir, output)
    actual = incremental_sales_ingest(spark, data_dir, output).toArrow()
    assert_same_table(
        actual, run_sql(data_dir, render_spec_sql("incremental_sales_ingest"))
    )


def test_load_checks_write_rows_exactly_once_after_crash(spark, data_dirs, output):
    data_dir = data_dirs["small"]
    with expect_crash_at("sales", 2, published=True):
        stream_load_checks(spark, data_dir, output, batches=3)
    counts_df = stream_load_checks(spark, data_dir, output, batches=3)
    assert_same_table(
        counts_df.toArrow(), run_sql(data_dir, render_spec_sql("stream_load_checks"))
    )

    validator = SalesLoadValidator(spark, f"{output}/load_checks")
    assert validator.quarantined().filter("verdict = 'accepted'").isEmpty()
    stored_df = validator.accepted().unionByName(
        validator.quarantined().drop("verdict")
    )
    assert_same_table(
        stored_df.toArrow(), run_sql(data_dir, render_spec_sql("stg_pos_sales"))
    )


def test_batch_commits_are_atomic(spark, output):
    table = VersionedTable(spark, f"{output}/numbers", F.col("id") % 2)
    table.append(spark.range(4))
    with expect_crash_at("numbers", 2, published=False):
        table.replace_partitions(spark.range(10, 14))
    assert collect_row_counts(table.read()) == to_multiset((0,), (1,), (2,), (3,))
    assert table.replace_partitions(spark.range(11, 12)) == {"1"}
    assert collect_row_counts(table.read()) == to_multiset((0,), (2,), (11,))


def test_sales_upsert_handles_out_of_order_and_duplicate_batches(
    spark, data_dirs, output
):
    data_dir = data_dirs["awkward"]
    older_df, newer_df = load_batches(spark, data_dir, models.POS_SALES, 2)
    table = SalesTable(spark, output)
    for batch_df in (newer_df, older_df, newer_df):
        table.upsert(batch_df)
    assert_same_table(
        table.current.read().toArrow(),
        run_sql(data_dir, render_spec_sql("upsert_pos_sales")),
    )
    staging_sql = render_spec_sql("stg_pos_sales")
    null_key_sql = (
        f"FROM ({staging_sql}) WHERE sale_date || store_id || product_id IS NULL"
    )
    assert_same_table(table.set_aside.read().toArrow(), run_sql(data_dir, null_key_sql))


def test_mart_refresh_rewrites_only_affected_month_partitions(spark, make_data, output):
    initial_load = loaded(0, sale("2024-07-01", 5), sale("2024-08-01", 7))
    mart = MonthlyMart(spark, output)
    mart.refresh(stg_pos_sales(spark, make_data(raw_pos_sales=initial_load)))
    before = mart.totals.folders()

    correction = loaded(1, sale("2024-07-01", 2))
    mart.refresh(
        stg_pos_sales(spark, make_data(raw_pos_sales=initial_load + correction))
    )
    after = mart.totals.folders()
    assert [month for month in after if after[month] != before[month]] == ["2024-07-01"]
    assert collect_row_counts(mart.totals.read(), "units") == to_multiset((2,), (7,))
    assert collect_row_counts(mart.ledger.read(), "row_count") == to_multiset(
        (2,), (1,)
    )


def test_backdated_change_restores_previously_redundant_price(spark, output):
    def make_price_change(change_id, month, price):
        row = (
            change_id,
            "P1",
            date(2025, month, 1),
            Decimal(price),
            None,
            at(change_id),
        )
        return frame(spark, SCHEMAS["price_changes"], [row])

    history = PriceHistory(spark, output)
    history.merge_changes(make_price_change(1, 1, 2).union(make_price_change(2, 3, 2)))
    assert collect_row_counts(
        history.periods(), "valid_to", "list_price_eur"
    ) == to_multiset((OPEN_END_DATE, 2))
    history.merge_changes(make_price_change(3, 2, 5))
    assert collect_row_counts(
        history.periods(), "valid_to", "list_price_eur"
    ) == to_multiset((date(2025, 1, 31), 2), (date(2025, 2, 28), 5), (OPEN_END_DATE, 2))


def test_folder_stream_picks_up_new_files(spark, tmp_path, output):
    folder = tmp_path / "raw_pos_sales.parquet"
    totals = []
    for file_index, units in enumerate([5, 2]):
        late_rows = loaded(0, sale("2000-01-01", units))
        write_table(folder / f"{file_index}.parquet", "raw_pos_sales", late_rows)
        totals.append(stream_daily_revenue(spark, str(tmp_path), output).first().units)
    assert totals == [5, 7]


def test_each_file_name_is_loaded_once_unless_overwrite_is_set(spark, output):
    landing = LandingZone(spark, f"{output}/landing")
    Path(landing.root, "sales").mkdir(parents=True)

    def write_sales_file(month, store_id):
        content = f"{SALES_HEADER}\n{','.join(sale('2024-07-01', 1, store_id))}\n"
        Path(landing.root, f"sales/pos_sales_2024_{month}.csv").write_text(content)

    def run_loader(overwrite=False):
        loader = SalesLoader(spark, f"{output}/load", overwrite)
        loader.load_new_files(landing)
        assert (
            loader.rows().filter("_loaded_at IS NULL OR _source_file IS NULL").isEmpty()
        )
        return sorted(row.store_id for row in loader.rows().collect())

    write_sales_file("07", "first")
    assert run_loader() == run_loader() == ["first"]
    write_sales_file("07", "changed")
    write_sales_file("01", "late")
    assert run_loader() == ["first", "late"]
    assert run_loader(overwrite=True) == run_loader() == ["changed", "late"]


def test_end_to_end_pipeline_resumes_after_crash(spark, data_dirs, output):
    data_dir = data_dirs["small"]
    with stopped_at_file("_raw_stores.job_output", published=True):
        landing_to_tested_staging(spark, data_dir, output)
    report = landing_to_tested_staging(spark, data_dir, output).toArrow()
    assert_same_table(
        report, run_sql(data_dir, render_spec_sql("landing_to_tested_staging"))
    )


def test_append_is_idempotent_across_crashes_reruns_and_overwrite(
    spark, make_data, output
):
    def make_store_rows(day_offset, *ids, name="stores"):
        return make_delivery_rows(f"master/{name}.csv", day_offset, "store_id", *ids)

    def list_raw_files():
        return set(Path(output, "tables").glob("**/raw_*/**/part-*"))

    lines = (
        make_store_rows(0, *"ABBA")
        + make_store_rows(1, *"ABBA")
        + make_store_rows(2, *"ABBA", name="stores_2")
    )
    lines += (
        make_store_rows(7, *"BAAB") + make_store_rows(8, *"ABBA") + make_store_rows(9)
    )
    for day_offset, text in [
        (3, '{"records":[1,2]}'),
        (5, "{"),
        (6, '{"records":[1,2]}'),
    ]:
        lines += make_delivery_rows("competitor/a.json", day_offset, text)
    data_dir = make_data(landing_lines=lines)

    def run_append(**options):
        report_df = append_landed_files(spark, data_dir, output, **options).orderBy(
            "arrived_at"
        )
        return [
            (row.outcome, row.raw_rows, row.staged_rows) for row in report_df.collect()
        ]

    full_load = ("loaded", 4, 4)
    unchanged = ("unchanged", 0, 0)
    expected = [
        full_load,
        unchanged,
        full_load,
        ("loaded", 1, 2),
        ("rejected", 0, 0),
        unchanged,
        full_load,
        full_load,
    ]
    expected.append(("loaded", 0, 0))
    with stopped_at_file("done/1", published=False):
        run_append()
    assert run_append() == expected
    files_before = list_raw_files()
    assert run_append(batches=1) == expected
    assert list_raw_files() == files_before
    assert run_append(batches=1, overwrite=True) == expected


def test_single_row_merge_rewrites_one_file(spark, output):
    df = spark.range(100, numPartitions=1).selectExpr("id", "1L AS n")
    table = VersionedTable(spark, output, rows_per_file=10)
    table.append(df)
    sum_expr = F.sum("n").alias("n")
    table.merge(
        df.filter("id = 42"),
        ["id"],
        lambda combined_df: combined_df.groupBy("id").agg(sum_expr),
    )

    expected = to_multiset(*((key, 2 if key == 42 else 1) for key in range(100)))
    assert collect_row_counts(table.read()) == expected
    assert table.read_last_batch().count() == 10
    (superseded_path,) = table.superseded()
    assert VersionedTable(spark, output).expire() == [superseded_path]
    assert Path(output, superseded_path).exists()
    assert table.expire() == []
    assert not Path(output, superseded_path).exists()
    assert collect_row_counts(table.read()) == expected


def test_compaction_caps_folder_count_and_skips_large_folders(
    spark, output, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_PARTITION", 4)
    table = VersionedTable(spark, output, F.col("id") % 2)
    table.append(spark.range(-2000, 0, numPartitions=2))
    large_folder = table.folders()["0"][0]
    table.merge(spark.range(-2, 0), ["id"])
    for batch_id in range(6):
        batch_df = spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=1)
        for _ in ("delivered", "delivered again"):
            table.append(batch_df, batch_id)
        assert collect_row_counts(table.read_last_batch()) == collect_row_counts(
            batch_df
        )
        assert max(map(len, table.folders().values())) <= 4
    assert table.expire() == []
    assert large_folder in table.folders()["0"]
    assert collect_row_counts(table.read()) == to_multiset(*zip(range(-2000, 12)))


def test_load_split_across_batches_loses_no_rows(spark, make_data, output):
    batches = [loaded(0, sale("2024-07-01", 5)), loaded(0, sale("2024-07-02", 7))]
    mart = MonthlyMart(spark, output)
    for batch in (*batches, batches[0]):
        mart.refresh(stg_pos_sales(spark, make_data(raw_pos_sales=batch)))
    assert collect_row_counts(mart.totals.read(), "units") == to_multiset((12,))


def test_single_file_stream_reads_appended_rows_and_rejects_rewrites(
    spark, tmp_path, output
):
    def write_and_stream_total(*quantities):
        rows = loaded(0, *(sale("2024-07-01", units) for units in quantities))
        write_table(tmp_path / "raw_pos_sales.parquet", "raw_pos_sales", rows)
        return (
            stream_daily_revenue(spark, str(tmp_path), output, batches=1).first().units
        )

    assert [write_and_stream_total(5), write_and_stream_total(5, 5, 2)] == [5, 12]
    with pytest.raises(running.SourceRewrittenError):
        write_and_stream_total(5, 5, 3)


def test_micro_batch_size_does_not_grow_with_table_size(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(running, "BATCH_BYTES_PER_TASK", 1)
    for file_index in range(4):
        path = tmp_path / f"raw_pos_sales.parquet/{file_index}.parquet"
        write_table(path, "raw_pos_sales", loaded(0, sale("2024-07-01", 1)))
    stream = running.read_table_stream(
        spark, str(tmp_path), models.POS_SALES.feed, output, batches=1
    )
    batch_sizes = []
    running.run_foreach_batch(
        stream, output, lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    assert batch_sizes == [1] * 4
