"""Tests for the end-to-end pipeline, and for each operator and stage on empty and edge-case tables."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    replace_random_words,
    prose,
    words,
)
from tests.tables import frame
from tillhouse.llm.corpus import SCHEMAS, read_corpus, tokenizer_path
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.queries import BYTE_VOCABULARY, PIECE_MODEL, URL_RULES
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.token_counts import ByteVocabulary, count_tokens, lines
from tillhouse.llm.url_filter import RULE_SCHEMA, classify_urls
from tillhouse.workspace import run_concurrently

# A synthetic benchmark item.
BENCHMARK_ITEM = prose("item", 30)
# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMNS = (
    "doc key KEY_ row words size count node component item seed found score kept label host path "
    "rule verdict range parts value ids n_tokens stratum row_no _slice limits a.b c`d"
).split()
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
OPERATOR_NAMES = (
    "quality language licenses urls tokens duplicates leaks main_text shards".split()
)


def write_tables_with_benchmark(spark, folder, **tables):
    return write_data_folder(
        folder,
        benchmark=frame(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]),
        **tables,
    )


def test_pipeline_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    languages = ["aa", "zz"] * 40
    clean_texts = {n: prose(n, 150, language) for n, language in enumerate(languages)}
    bad_texts = [
        None,
        "12345 " * 80,
        " ".join(f"{word}###" for word in words("junk", 100)),
        prose("short", 20),
        clean_texts[0],
        " ".join(replace_random_words(clean_texts[2].split(), 2, "copy")),
        f"{prose('leak')} {BENCHMARK_ITEM}",
    ]
    rows = [(n, text, languages[n], "web") for n, text in clean_texts.items()]
    rows += [(100 + n, text, "aa", "web") for n, text in enumerate(bad_texts)]
    data_dir = write_tables_with_benchmark(
        spark, tmp_path, documents=documents(spark, rows)
    )

    tokenizer = SentencePieceProcessor(tokenizer_path(PIECE_MODEL))
    result = corpus_pipeline.run(spark, data_dir).collect()
    encoded_docs = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result
    ]
    assert sorted(
        (doc_id, tokenizer.decode(token_ids)) for doc_id, token_ids in encoded_docs
    ) == list(clean_texts.items())


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return results keyed by (step, table). Steps run concurrently because they mostly wait."""
    data_dir = write_tables_with_benchmark(spark, tmp_path_factory.mktemp("corpus"))
    vocabulary = ByteVocabulary.read(tokenizer_path(BYTE_VOCABULARY))
    rules_df = frame(spark, RULE_SCHEMA, URL_RULES)
    page_column_mapping = {"doc_id": "page_id", "text": "url"}
    steps = {
        name: partial(stage, spark, sf_dir=data_dir)
        for name, stage in corpus_pipeline.STAGES
    } | {
        "quality": judge_quality,
        "language": lambda df: identify_languages(df, fit_language_model(df)),
        "licenses": scan_licenses,
        "urls": lambda df: classify_urls(
            df.withColumnsRenamed(page_column_mapping), rules_df
        ),
        "tokens": lambda df: count_tokens(df, lines("text"), vocabulary),
        "duplicates": group_near_duplicates,
        "leaks": lambda df: find_contamination(
            df, read_corpus(spark, data_dir, "benchmark")
        ),
        "main_text": lambda df: extract_main_text(df.withColumn("html", df.text)),
        "shards": lambda df: assign_shards(df, 1).drop("slot"),
    }
    rows = [
        *EDGE_CASE_TEXTS,
        *[(None, None, None, None), (50, f"{prose(1)} {BENCHMARK_ITEM}", None, None)]
        * 2,
    ]
    edge_case_df = documents(spark, rows)
    # Inject an invalid UTF-8 byte into one document.
    corrupted_text = F.expr("IF(doc_id = 3, CAST(X'61FF62' AS STRING), text)")
    edge_case_df = edge_case_df.withColumn("text", corrupted_text)
    tables = {
        "odd": edge_case_df,
        "clashing": edge_case_df.select(
            "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
        ),
        "empty": documents(spark, []),
    }

    def run_step(step, table):
        result_df = steps[step](tables[table])
        if "text" in result_df.columns:
            result_df = result_df.withColumn("text", F.col("text").cast("binary"))
        return result_df.toArrow()

    cases = [(step, table) for step in steps for table in tables]
    return dict(
        zip(
            cases, run_concurrently(spark, [partial(run_step, *case) for case in cases])
        )
    )


@pytest.mark.parametrize("step", STAGE_NAMES + OPERATOR_NAMES)
def test_empty_input_returns_no_rows_with_same_columns(results, step):
    assert results[step, "empty"].num_rows == 0
    assert results[step, "empty"].column_names == results[step, "odd"].column_names


@pytest.mark.parametrize("step", STAGE_NAMES + OPERATOR_NAMES)
def test_extra_columns_do_not_affect_results(results, step):
    expected = results[step, "odd"]
    actual = results[step, "clashing"].select(expected.column_names)
    assert expected.num_rows > 0
    assert sorted(map(repr, actual.to_pylist())) == sorted(
        map(repr, expected.to_pylist())
    )


@pytest.mark.parametrize("stage", STAGE_NAMES[:-1])
def test_filtering_stages_preserve_all_columns(results, stage):
    result = results[stage, "clashing"]
    assert result.column_names == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert {
        value for name in CONFLICTING_COLUMNS for value in result[name].to_pylist()
    } == {"mine"}
