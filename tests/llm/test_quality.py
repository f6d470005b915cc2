"""Tests for quality rules: exact counts, and thresholds fitted per language and source."""

from __future__ import annotations

from tests.comparison import assert_same_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    write_data_folder,
    documents,
    get_executed_plan,
    prose,
    read_sample_rows,
    words,
)
from tests.tables import to_multiset, collect_row_counts, get_sample_folder
from tillhouse.llm.quality import (
    QualityRules,
    QualitySignal,
    drop_low_quality,
    fit_thresholds,
    judge_quality,
    compute_text_stats,
)
from tillhouse.llm.queries import quality_verdicts


def generate_symbol_heavy_text(seed):
    return " ".join(f"#{word}" for word in words(seed, 100))


def test_counts_match_reference_sql_on_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d",
        "a a a a",
        "a b c A b c",
        "ab c d a bc d",
        prose(0, 50),
    ]
    texts += [prose(0, 49), f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"]
    data_dir = write_data_folder(tmp_path, documents=documents(spark, texts))
    expected = run_reference_sql("quality_base_counts", data_dir)
    result_df = quality_verdicts(spark, data_dir)
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)
    assert result_df.filter("kept = base_failed").isEmpty()


def test_keeps_only_high_quality_documents_in_sample_data(spark):
    result = quality_verdicts(spark, get_sample_folder()).toArrow()
    expected = run_reference_sql("quality_base_counts", get_sample_folder())
    assert_same_table(result.select(expected.column_names), expected)
    verdicts = {row["doc_id"]: row for row in result.to_pylist()}
    for label in read_sample_rows("labels"):
        verdict = verdicts[label["doc_id"]]
        assert verdict["kept"] == (label["quality"] == 1 and not verdict["base_failed"])


def test_thresholds_use_most_granular_group_with_enough_documents(spark):
    rows = [(None, prose(n), "aa", "news") for n in range(150)]
    rows += [(None, generate_symbol_heavy_text(n), "aa", "forum") for n in range(40)]
    rows += [(None, generate_symbol_heavy_text(n), None, f"tiny{n}") for n in range(40)]
    # Duplicates of one symbol-heavy text must not skew the thresholds for the news source.
    rows += [(1, generate_symbol_heavy_text("probe"), "aa", "news")] * 500
    groups = [("aa", "forum"), ("aa", None), (None, "other"), ("rare", "forum")]
    rows += [
        (n, generate_symbol_heavy_text("probe"), *group)
        for n, group in enumerate(groups, start=2)
    ]
    rows += [(6, prose("loud").upper(), "aa", "news")]
    docs_df = documents(spark, rows)

    dropped_df = judge_quality(docs_df).filter("NOT kept")
    assert collect_row_counts(dropped_df, "doc_id", "broken_rules") == to_multiset(
        *[(1, "symbol_share")] * 500,
        (3, "symbol_share"),
        (5, "symbol_share"),
        (6, "capital_share"),
    )
    assert collect_row_counts(drop_low_quality(docs_df), "doc_id") == to_multiset(
        *[(None,)] * 230, (2,), (4,)
    )


def test_sketches_merged_across_partitions_give_exact_median_per_level(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    signals_df = spark.range(0, 303, numPartitions=40).selectExpr(
        "IF(id < 101, NULL, string(id DIV 101)) AS lang",
        "string(id % 20) AS source",
        "double(id) AS size",
    )
    rules = QualityRules(
        signals=[QualitySignal("size", "n_words", tolerance=0)], spreads=0
    )
    thresholds_df = fit_thresholds(signals_df, rules).select(
        "level", "lang", "limits.size.ceiling"
    )
    assert collect_row_counts(thresholds_df, *thresholds_df.columns) == to_multiset(
        (1, None, 50.0), (1, "1", 151.0), (1, "2", 252.0), (3, None, 151.0)
    )


def test_counts_character_classes_across_unicode_scripts(spark):
    texts = ["plain words", "Ab Éé Жж", "a#b 12 €\t&\n", "e\u0301 漢字 😀 𝐀", "", None]
    stats_df = compute_text_stats(documents(spark, texts))
    assert collect_row_counts(
        stats_df, "n_symbols", "n_non_letters", "n_capitals"
    ) == to_multiset((0, 0, 0), (0, 0, 3), (2, 5, 0), (0, 1, 1), (0, 0, 0), (0, 0, 0))


def test_text_stats_plan_tokenizes_once_without_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        compute_text_stats(
            spark.read.parquet(f"{get_sample_folder()}/documents.parquet")
        )
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan and "Exchange" not in plan
