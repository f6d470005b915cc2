"""Tests that shards are evenly sized, stratified by source, and deterministic."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.llm.texts import EDGE_CASE_TEXTS, write_data_folder, documents
from tests.tables import collect_row_counts
from tillhouse.llm.queries import shard_places
from tillhouse.llm.sharding import assign_shards, write_shards

SOURCE_ROW_COUNTS = {"web": 3001, "books": 1200, None: 500, "code": 299, "rare": 7}


def group_by_shard(rows):
    """Return each shard's rows in slot order, asserting that slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.fixture(scope="module")
def mixed(spark):
    sources = Counter(SOURCE_ROW_COUNTS).elements()
    return documents(
        spark, [(n, f"text {n}", None, source) for n, source in enumerate(sources)]
    )


def test_shards_and_slot_ranges_preserve_source_distribution(mixed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shards = group_by_shard(assign_shards(mixed, 7).collect())
    total = sum(SOURCE_ROW_COUNTS.values())
    assert sorted(row.doc_id for rows in shards.values() for row in rows) == list(
        range(total)
    )
    assert list(shards) == list(range(7))
    assert {len(rows) for rows in shards.values()} == {total // 7, total // 7 + 1}
    for rows in (*shards.values(), shards[3][100:164]):
        counts = Counter(row.source for row in rows)
        for source, size in SOURCE_ROW_COUNTS.items():
            assert counts[source] == approx(len(rows) * size / total, abs=2.5)


def test_assignment_depends_on_seed_but_not_partitioning(mixed):
    def collect_assignments(df, seed):
        return collect_row_counts(assign_shards(df, 4, seed), "doc_id", "shard", "slot")

    baseline = collect_assignments(mixed, 0)
    assert collect_assignments(mixed.repartition(5), 0) == baseline
    assert len(collect_assignments(mixed, 1) & baseline) < 20


def test_many_small_sources_are_distributed_across_all_shards(spark):
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "string(id % 2 * id) AS source"
    )
    large_source_counts = collect_row_counts(
        assign_shards(docs_df, 4).filter("source = '0'"), "shard"
    )
    assert list(large_source_counts.values()) == approx([500] * 4, abs=50)


def test_fewer_documents_than_shards(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, documents=documents(spark, EDGE_CASE_TEXTS))
    rows = sorted(shard_places(spark, data_dir).collect())
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert [row[1:4] for row in rows] == [
        (len(x) + 1, zlib.crc32(x), "rows") for x in encoded
    ]
    assert len(group_by_shard(rows)) == len(rows)
    assert all(0 <= row.shard < 16 and row.grown_shard is None for row in rows)


def test_written_shards_contain_all_rows_in_slot_order(spark, output):
    rows = [(n % 20 or None, f"text {n % 30}", None, "ab"[n % 2]) for n in range(90)]
    docs_df = documents(spark, rows)
    write_shards(docs_df, output, shards=5)
    write_shards(docs_df, output, shards=2, rows_per_part=20)
    assert collect_row_counts(
        spark.read.parquet(output), *docs_df.columns
    ) == collect_row_counts(docs_df)
    files = sorted(Path(output).glob("shard=1/part=*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(20)), list(range(20, 40)), list(range(40, 45))]
