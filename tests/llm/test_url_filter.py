"""Tests for the URL filter's range join against brute-force matching of every URL and rule."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from tests.llm.texts import run_reference_sql, write_data_folder
from tests.tables import frame, collect_row_counts, get_sample_folder
from tillhouse.llm.corpus import SCHEMAS
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.url_filter import RULE_SCHEMA, classify_urls

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "file:///en/",
    "http://example.com",
    "http://example.com/en",
    "HTTP://WWW.Example.COM/en/x?y=http://a.net/es/#z",
    "http://example.com/EN/",
    "http://badexample.com/en/",
    "http://a.www.example.com/en/\nmore",
    "http://example.com:80/en/",
    "http://example.com?/en/",
    "http://.example.com/en/",
    "http://example.com./en/",
    "http://ÄÖ.net/fr/",
    "http://net/es/" + "x" * 100_000,
]


@pytest.mark.parametrize("made_up", [False, True])
def test_verdicts_match_reference_sql(spark, tmp_path, made_up):
    pages_df = frame(
        spark, SCHEMAS["pages"], [(None, url, None) for url in EDGE_CASE_URLS * 2]
    )
    data_dir = (
        write_data_folder(tmp_path, pages=pages_df) if made_up else get_sample_folder()
    )
    assert_same_table(
        url_verdicts(spark, data_dir).toArrow(),
        run_reference_sql("url_verdicts", data_dir),
    )


def test_nested_rules_match_brute_force_across_ranges_and_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = Random(2)

    def generate_host_and_path(label_counts):
        host = ".".join(
            rng.choices(["a", "b", "a-b", "ab", "é", "𠀀"], k=rng.choice(label_counts))
        )
        return host, "".join(rng.choices(["/x", "/y", "/"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path([1, 2, 2, 3]))
        for _ in range(300)
    ]
    urls = [generate_host_and_path([1, 2, 3, 4]) for _ in range(3000)]

    def get_expected_row(host, path):
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("review", None))
        return host, path, rule, verdict

    pages_df = frame(
        spark, "n int, url string", [(0, f"x://{host}{path}") for host, path in urls]
    )
    invalid_rules = [(None, "a", ""), ("block", None, ""), ("block", "", "")]
    result = classify_urls(
        pages_df, frame(spark, RULE_SCHEMA, rules + invalid_rules), "review", "n"
    )
    assert collect_row_counts(result.drop("n")) == Counter(
        get_expected_row(*url) for url in urls
    )


def test_skewed_host_is_split_across_partitions(spark):
    pages_df = spark.range(8000).selectExpr(
        "id AS page_id", "'http://example.com/en/' AS url"
    )
    result = classify_urls(pages_df, frame(spark, RULE_SCHEMA, URL_RULES))
    partition_counts = collect_row_counts(
        result.select(F.spark_partition_id().alias("task"), "verdict")
    )
    assert {verdict for _, verdict in partition_counts} == {"block"}
    assert partition_counts.total() == 8000 and max(partition_counts.values()) < 2000
