"""Tests for the on-disk output and rerun behavior of landing, ingestion, loading and export."""

from __future__ import annotations

import csv
import json
import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.tables import (
    SALES_HEADER,
    at,
    to_multiset,
    make_delivery_rows,
    frame,
    loaded,
    collect_row_counts,
)
from tillhouse.plans.ingest import exports
from tillhouse.plans.ingest.deliveries import (
    read_archived_deliveries,
    read_csv_null_tokens,
)
from tillhouse.plans.ingest.files import (
    get_all_rejections,
    ingest_all,
    ingest_competitor_files,
    ingest_documents,
    ingest_master,
    ingest_sales,
)
from tillhouse.plans.ingest.loading import (
    create_raw_table,
    load_feed,
    stage_sales_files,
)
from tillhouse.plans.ingest.redelivery import replace_sales_files
from tillhouse.plans.ingest.transfer import find_files_to_copy, pending_files
from tillhouse.plans.quality.reconcile import CountMismatch, reconcile_counts
from tillhouse.sources import feeds
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw_zone import RawZone

JULY, JULY_2, AUGUST = (
    f"pos_sales_2024_{suffix}.csv" for suffix in ("07", "07_2", "08")
)


def sale(store):
    return f"2024-07-01,{store},P1,3,2.50,0"


@pytest.fixture
def landing(spark, output):
    return LandingZone(spark, f"{output}/landing")


@pytest.fixture
def raw_zone(spark, output):
    return RawZone(spark, f"{output}/raw")


def drop(landing, path, *lines):
    """Write a plain file to the landing zone to simulate an upstream delivery."""
    file_path = Path(landing.root, path)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes("".join(line + landing.line_end for line in lines).encode())


def read_part_files(folder):
    return "".join(
        part_file.read_text("utf-8")
        for part_file in sorted(Path(folder).glob("part-*"))
    )


def read_store_ids(raw_zone):
    return sorted(row.store_id for row in raw_zone.read(feeds.POS_SALES).collect())


def test_large_file_is_landed_as_part_files_and_read_as_one(
    spark, make_data, landing, raw_zone
):
    lines = [SALES_HEADER, *(sale(i) for i in range(9)), SALES_HEADER, sale(9)]
    archive_dir = make_data(
        landing_lines=make_delivery_rows(f"sales/{JULY}", 0, *lines)[::-1]
    )
    landing.land(read_archived_deliveries(spark, archive_dir), lines_per_part=5)

    folder = Path(landing.root, f"folder=sales/file={JULY}")
    assert len(list(folder.glob("part-*"))) == 3
    assert read_part_files(folder).splitlines() == lines
    assert collect_row_counts(landing.manifest(), "size_bytes") == to_multiset(
        (len(read_part_files(folder)),)
    )
    ingest_sales(landing, raw_zone)
    assert read_store_ids(raw_zone) == [*"0123456789", "store_id"]


def test_only_header_is_skipped_when_file_has_multiple_splits(
    configure, landing, raw_zone
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    store_ids = [f"S{i:04d}" for i in range(1000)]
    drop(landing, f"sales/{JULY}", "\ufeff" + SALES_HEADER, *map(sale, store_ids))
    ingest_sales(landing, raw_zone)
    assert read_store_ids(raw_zone) == store_ids


def test_crlf_line_endings_can_be_configured(spark, output, raw_zone):
    landing = LandingZone(spark, f"{output}/landing", line_end="\r\n")
    drop(landing, f"sales/{JULY}", SALES_HEADER, sale("S1"))
    ingest_sales(landing, raw_zone)
    assert collect_row_counts(
        raw_zone.read(feeds.POS_SALES), "promo_flag"
    ) == to_multiset(("0",))


def test_every_landed_file_is_loaded_or_rejected_with_correct_reason(landing, raw_zone):
    long_name = "я" * 125 + ".json"
    drop(landing, f"sales/{JULY}", SALES_HEADER + "\r", sale('"S1" ') + "\r", "\r")
    drop(landing, f"sales/{AUGUST}", SALES_HEADER, sale("withdrawn"))
    for path in (f"sales/old/{JULY}", "unknown/a.csv", "top.csv", f"sales/{long_name}"):
        drop(landing, path, SALES_HEADER, sale("stray"))
    for file_name in (long_name, "{a,b}[1]*%20+.json", "12:00.json"):
        drop(landing, f"competitor/{file_name}", "{}")
    ingest_all(landing, raw_zone)
    drop(landing, f"sales/{AUGUST}")
    ingest_sales(landing, raw_zone, overwrite=False)

    assert collect_row_counts(
        raw_zone.read(feeds.POS_SALES), "store_id", "promo_flag"
    ) == to_multiset(("S1 ", "0"))
    assert collect_row_counts(raw_zone.read(feeds.COMPETITOR_PRICES)) == to_multiset(
        ("{}", f"competitor/{long_name}"), ("{}", "competitor/{a,b}[1]*%20+.json")
    )
    assert collect_row_counts(
        get_all_rejections(landing, raw_zone), "folder", "file_name", "reason"
    ) == to_multiset(
        ("sales", AUGUST, "empty file"),
        ("competitor", "12:00.json", "colon in file name"),
        ("sales", long_name, "unexpected file name"),
        ("sales/old", JULY, "unexpected folder"),
        ("unknown", "a.csv", "unexpected folder"),
        ("", "top.csv", "unexpected folder"),
    )
    assert landing.manifest().count() == landing.parts().count() == 9


def test_competitor_ingest_summarizes_irregular_and_invalid_json(spark, make_data):
    irregular_rows = make_delivery_rows(
        "competitor/odd.json", 0, '{"source":1,"source":"S","records":[{},3,null]}'
    )
    multi_root_rows = make_delivery_rows(
        "competitor/two.json", 0, '{"source":"s","records":[]},{"mark":"end"}'
    )
    assert collect_row_counts(
        ingest_competitor_files(
            spark, make_data(landing_lines=irregular_rows + multi_root_rows)
        )
    ) == to_multiset(
        ("competitor/odd.json", True, "S", 3),
        ("competitor/two.json", False, None, None),
    )


def test_manifest_lists_files_recursively_and_supports_filters(landing):
    for path in (
        "sales/a b+%.csv",
        "sales/old/b.csv",
        "sales/c.txt",
        "master/d.csv",
        "top.csv",
    ):
        drop(landing, path, "äb")
    assert collect_row_counts(
        landing.manifest(pattern=r".*\.csv"), "folder", "path", "size_bytes"
    ) == to_multiset(
        ("sales", "sales/a b+%.csv", 4),
        ("sales/old", "sales/old/b.csv", 4),
        ("master", "master/d.csv", 4),
        ("", "top.csv", 4),
    )
    assert landing.manifest("sales").count() == 3
    assert landing.manifest("weather").count() == 0


def test_missing_landing_zone_raises(landing, raw_zone):
    with pytest.raises(FileNotFoundError, match="no landing zone"):
        ingest_sales(landing, raw_zone)


def test_sales_are_partitioned_by_file_name_and_rejections_are_recorded(
    landing, raw_zone
):
    drop(
        landing,
        f"sales/{AUGUST}",
        SALES_HEADER + ",till",
        sale("S1") + ",7",
        "short",
        '"open',
    )
    drop(landing, "sales/final.csv", SALES_HEADER, sale("S2"))
    ingest_sales(landing, raw_zone)

    (part_file,) = Path(raw_zone.root).glob("sales/year=2024/month=08/*/part-*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"
    (row,) = pq.ParquetFile(part_file).read().to_pylist()
    assert row["sale_date"] == "2024-07-01"
    assert row["_other_fields"] == [{"name": "till", "text": "7"}]
    assert collect_row_counts(raw_zone.rejections("sales")) == to_multiset(
        (AUGUST, "short", "wrong field count"),
        (AUGUST, '"open', "unclosed quote"),
        ("final.csv", None, "unexpected file name"),
    )


def test_reingestion_overwrites_only_redelivered_files(
    spark, output, landing, raw_zone
):
    for file_name, store in [(JULY, "replaced"), (JULY_2, "kept"), (AUGUST, "emptied")]:
        drop(
            landing,
            f"sales/{file_name}",
            SALES_HEADER,
            sale(store),
            sale("same"),
            f"bad {store}",
        )
    ingest_sales(landing, raw_zone)

    redelivery_zone = LandingZone(spark, f"{output}/again")
    drop(
        redelivery_zone,
        f"sales/{JULY}",
        SALES_HEADER,
        sale("new"),
        sale("same"),
        sale("same"),
    )
    drop(redelivery_zone, f"sales/{AUGUST}", SALES_HEADER)
    assert collect_row_counts(
        replace_sales_files(redelivery_zone, raw_zone)
    ) == to_multiset((JULY, 2, 3, 1, 2), (JULY_2, 2, 2, 0, 0), (AUGUST, 2, 0, 2, 0))
    assert read_store_ids(raw_zone) == ["kept", "new", "same", "same", "same"]
    assert collect_row_counts(raw_zone.rejections("sales"), "line_text") == to_multiset(
        ("bad kept",)
    )
    assert collect_row_counts(
        replace_sales_files(redelivery_zone, raw_zone)
    ) == to_multiset((JULY, 3, 3, 0, 0), (JULY_2, 2, 2, 0, 0))


def test_master_feeds_are_configurable(landing, raw_zone):
    crates_feed = feeds.make_master_feed("crates", "crate_id", "deposit")
    drop(landing, "master/crates_1.csv", "DEPOSIT,crate_id", "1.50,K1")
    drop(landing, "master/stores.csv", "store_id", "S1")
    ingest_master(landing, raw_zone, [crates_feed])
    assert collect_row_counts(raw_zone.read(crates_feed)) == to_multiset(
        ("K1", "1.50", "master/crates_1.parquet")
    )
    assert raw_zone.read(feeds.STORES).count() == 0


def test_documents_are_ingested_losslessly_and_overwritten_on_rerun(landing, raw_zone):
    feed = feeds.COMPETITOR_PRICES
    document = {"b": [3, None, {"deep": "line\nbreak  ä"}], "a": 1e-7, "big": 10**40}
    drop(landing, "competitor/one.json", "[]")
    drop(landing, "competitor/two.json", "[]")
    ingest_documents(landing, raw_zone, feed)
    drop(
        landing,
        "competitor/one.json",
        json.dumps(document, indent=2, ensure_ascii=False),
    )
    drop(landing, "competitor/two.json", "[")
    ingest_documents(landing, raw_zone, feed)

    ((json_text, source_file),) = raw_zone.read(feed).collect()
    assert (json.loads(json_text), source_file) == (document, "competitor/one.json")
    assert collect_row_counts(raw_zone.rejections(feed.folder)) == to_multiset(
        ("two.json", None, "invalid JSON")
    )


def test_external_parquet_is_appended_by_column_name_with_source_path(
    spark, output, raw_zone
):
    path = Path(raw_zone.root, "sales/store_id=X/deep/a b.parquet")
    path.parent.mkdir(parents=True)
    pq.write_table(
        pa.table({"extra": ["x"], "PRODUCT_ID": ["P1"], "Sale_Date": ["today"]}), path
    )
    path.with_suffix(".txt").write_text("not data")
    warehouse = Warehouse(spark, f"{output}/tables", raw="foreign_raw")
    create_raw_table(warehouse, feeds.POS_SALES)
    for _ in range(2):
        load_feed(raw_zone, warehouse, feeds.POS_SALES, loaded_at=at(1))

    expected_row = (
        "today",
        None,
        "P1",
        None,
        None,
        None,
        "sales/store_id=X/deep/a b.parquet",
        at(1),
    )
    table = warehouse.source_table(feeds.POS_SALES).toArrow()
    assert [tuple(row.values()) for row in table.to_pylist()] == [
        expected_row,
        expected_row,
    ]


def test_staging_sales_files_is_idempotent(spark, output, landing, raw_zone):
    drop(landing, f"sales/{JULY}", SALES_HEADER, sale("S1"))
    warehouse = Warehouse(
        spark, f"{output}/tables", raw="twice_raw", staging="twice_staging"
    )
    assert [
        stage_sales_files(landing, raw_zone, warehouse).count() for _ in range(2)
    ] == [1, 1]


def test_incremental_load_does_not_rewrite_unchanged_months(
    spark, output, landing, raw_zone
):
    warehouse = Warehouse(
        spark, f"{output}/tables", raw="monthly_raw", staging="monthly_staging"
    )

    def stage_and_read_store_ids():
        stage_sales_files(landing, raw_zone, warehouse)
        return sorted(
            row.store_id for row in warehouse.staging.read("stg_pos_sales").collect()
        )

    def list_july_files():
        partition_globs = ("raw/sales/*/month=07", "tables/*/*/filed=2024-07")
        return [
            file
            for pattern in partition_globs
            for file in Path(output).glob(f"{pattern}/**/part-*")
        ]

    drop(landing, f"sales/{JULY}", SALES_HEADER, sale("S1"))
    assert stage_and_read_store_ids() == ["S1"]
    initial_files = list_july_files()
    drop(landing, f"sales/{AUGUST}", SALES_HEADER, sale("S2"))
    assert stage_and_read_store_ids() == ["S1", "S2"]
    drop(landing, f"sales/{AUGUST}", SALES_HEADER)
    assert stage_and_read_store_ids() == ["S1"]
    assert len(initial_files) == 2 and list_july_files() == initial_files


def test_reconciliation_raises_on_missing_rows(spark):
    sources = {"whole": spark.range(2), "short": spark.range(3)}
    assert reconcile_counts(sources, sources) == {"whole": 2, "short": 3}
    with pytest.raises(CountMismatch, match="short: 0 of 3"):
        reconcile_counts(sources, sources | {"short": spark.range(0)})


def test_null_tokens_are_configurable_and_malformed_lines_are_quarantined(
    spark, make_data, output
):
    data_dir = make_data(
        landing_lines=make_delivery_rows(
            "sales/x.csv", 0, "any", '-,NULL,,"-",a,b', "a,b"
        )
    )
    parsed_df = read_csv_null_tokens(spark, data_dir, output, null_tokens=["-"])
    assert collect_row_counts(parsed_df) == to_multiset(
        ("x.csv", None, "NULL", "", None, "a", "b")
    )
    rejected_df = spark.read.parquet(f"{output}/rejected_lines")
    assert collect_row_counts(rejected_df) == to_multiset(
        ("x.csv", "a,b", "wrong field count")
    )


def test_manifest_diff_finds_files_to_copy(spark, output, landing):
    source_zone = LandingZone(spark, f"{output}/sender")
    for path in (
        "sales/landed.csv",
        "sales/new.csv",
        "sales/notes.txt",
        "sales/old/deep.csv",
    ):
        drop(source_zone, path, "abc")
    drop(landing, "sales/landed.csv", "another size")
    pending_df = find_files_to_copy(source_zone.manifest(), landing.manifest())
    assert collect_row_counts(pending_df) == to_multiset(("sales/new.csv", 4, "4.0 B"))


def test_overwrite_makes_landed_files_pending_and_empty_folders_warn(
    spark, make_data, caplog
):
    listings = [(area, "sales", "a.csv", 1280, at(0)) for area in ("source", "landing")]
    data_dir = make_data(file_listings=listings)
    with caplog.at_level(logging.WARNING):
        assert pending_files(spark, data_dir).count() == 0
    assert [record.args for record in caplog.records] == [("master",), ("competitor",)]
    pending_df = pending_files(spark, data_dir, overwrite=True)
    assert collect_row_counts(pending_df) == to_multiset(
        ("sales/a.csv", 1280, "1.2 KB")
    )


def test_master_export_writes_standard_csv_and_overwrites_on_rerun(
    spark, make_data, output
):
    store = ("007", ' "Alte Mühle", Nord\\', "two\nlines", "NULL", "XL ", "x")
    exports.export_master_csv(
        spark, make_data(raw_stores=loaded(0, ["old"] * 6)), output
    )
    exports.export_master_csv(spark, make_data(raw_stores=loaded(0, store)), output)
    exported_lines = read_part_files(f"{output}/master/stores.csv").splitlines(
        keepends=True
    )
    assert list(map(tuple, csv.reader(exported_lines))) == [feeds.STORES.columns, store]


def test_export_refuses_to_overwrite_folder_not_written_by_a_job(
    spark, make_data, landing
):
    drop(landing, f"sales/{JULY}", SALES_HEADER)
    with pytest.raises(FileExistsError, match="not written by a job"):
        exports.export_monthly_sales_csv(spark, make_data(), output=landing.root)
    assert Path(landing.root, "sales", JULY).exists()


def test_monthly_export_is_sorted_across_part_files(
    spark, configure, make_data, output
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    earlier_sales = loaded(0, ("2023-01-01", "S1", "P1", "1", "1", "0"))
    exports.export_monthly_sales_csv(
        spark, make_data(raw_pos_sales=earlier_sales), output
    )
    shuffled_units = (str(n * 37 % 200) for n in range(200))
    sales = loaded(
        0,
        *(
            ("2024-07-01", "S1", "P1", units_sold, "1", "0")
            for units_sold in shuffled_units
        ),
    )
    result = exports.export_monthly_sales_csv(
        spark, make_data(raw_pos_sales=sales), output
    )

    (folder,) = Path(output, "sales").glob("export_name=*")
    part_files = sorted(folder.glob("part-*"))
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert len(part_files) > 1
    assert [int(row["units_sold"]) for row in rows] == list(range(1, 200))
    assert result.filter("row_no = units_sold").count() == 199


def test_json_export_writes_one_valid_file_at_any_size_and_overwrites_on_rerun(
    spark, output
):
    def export_and_parse(df, export_name):
        export_df = df.withColumn("export_name", F.lit(export_name))
        exports.export_json_feed(export_df, ["n"], "us", output)
        (part_file,) = Path(output).glob("export_name=*/part-*")
        return json.loads(part_file.read_text())

    large_export = export_and_parse(spark.range(1_000_001).toDF("n"), "earlier")
    assert [record["n"] for record in large_export["records"]] == list(range(1_000_001))

    records_df = frame(
        spark, "n int, text string", [(n * 7 % 2500, '"]}[') for n in range(2500)]
    )
    expected = [{"n": n, "text": '"]}['} for n in range(2500)]
    assert export_and_parse(records_df, "month") == {
        "source": "us",
        "records": expected,
    }
    round_trip_df = exports.read_json_feed(spark, output, records_df.schema)
    assert collect_row_counts(round_trip_df) == to_multiset(
        *(("month", n + 1, "us", n, '"]}[') for n in range(2500))
    )
