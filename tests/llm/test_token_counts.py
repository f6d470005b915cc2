"""Tests for per-section token counts, using offsets from `tokenizers` as the reference."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.tables import to_multiset, frame, collect_row_counts, get_sample_folder
from tillhouse.llm.corpus import tokenizer_path
from tillhouse.llm.queries import BYTE_VOCABULARY, line_token_counts
from tillhouse.llm.token_counts import (
    ByteVocabulary,
    BoundaryPolicy,
    count_tokens,
    fields,
    lines,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.read(tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def offsets_of():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def brute_force(sections, offsets, policy):
    char_to_section = [
        section_no for section_no, section in enumerate(sections) for _ in section
    ]
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in offsets:
        char_sections = char_to_section[start:end]
        max_overlap_section = max(char_sections, key=char_sections.count)
        assigned_section = {
            BoundaryPolicy.FIRST: char_sections[0],
            BoundaryPolicy.LAST: char_sections[-1],
        }.get(policy, max_overlap_section)
        token_counts[assigned_section] += 1
        crossing_counts[assigned_section] += len(set(char_sections)) > 1
    for section_no, (section, end) in enumerate(
        zip(sections, accumulate(map(len, sections)))
    ):
        yield section_no, end - len(section), end, token_counts[
            section_no
        ], crossing_counts[section_no], len(offsets)


@pytest.mark.parametrize("crossing", BoundaryPolicy)
def test_tokens_spanning_sections_follow_boundary_policy(
    spark, vocabulary, offsets_of, crossing
):
    rng = Random(5)
    fragments = [
        "inter",
        "nation",
        "al",
        "",
        " ",
        "\n",
        "e",
        "é",
        "🍺",
        "日本",
        "<|endoftext|>",
        "'s",
    ]
    cases = [rng.choices(fragments, k=rng.randint(1, 12)) for _ in range(300)]
    docs_df = frame(spark, "doc_id int, parts array<string>", enumerate(cases))
    expected = Counter(
        (doc_id, *row)
        for doc_id, sections in enumerate(cases)
        for row in brute_force(sections, offsets_of("".join(sections)), crossing)
    )
    assert any(row[5] for row in expected)
    assert (
        collect_row_counts(count_tokens(docs_df, F.col("parts"), vocabulary, crossing))
        == expected
    )


def test_line_sections_fully_cover_edge_case_texts(spark, vocabulary, offsets_of):
    result = count_tokens(documents(spark, EDGE_CASE_TEXTS), lines("text"), vocabulary)
    totals_df = result.groupBy("doc_id").agg(F.sum("n_tokens"), F.max("end_char"))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(offsets_of(text)), len(text)) for doc_id, text in enumerate(texts)
    ]
    assert sorted(totals_df.collect()) == expected


def test_line_token_counts_sum_to_document_totals_on_sample_data(spark, offsets_of):
    result = line_token_counts(spark, get_sample_folder("sf0.001"))
    docs = read_sample_rows("documents", "sf0.001")
    expected = {row["doc_id"]: len(offsets_of(row["text"])) for row in docs}
    assert dict(result.groupBy("doc_id").sum("n_tokens").collect()) == expected


def test_fields_are_concatenated_before_tokenization(spark, vocabulary):
    row = (1, "inter", None, "national")
    docs_df = frame(spark, "doc_id int, a string, b string, c string", [row])
    result = count_tokens(docs_df, fields(["a", "b", "c"], separator=""), vocabulary)
    assert collect_row_counts(result, "section_no", "n_tokens") == to_multiset(
        (0, 0), (1, 0), (2, 1)
    )


def test_long_whitespace_runs_match_reference_tokenizer(vocabulary, offsets_of):
    for length in (999, 1000, 1001, 1002, 2000, 2001):
        for text in ("\n" * length + "x", "x" + "\n" * length, " " * length + "x"):
            assert list(zip(*vocabulary.spans(text))) == offsets_of(text)
    assert len(vocabulary.spans("\n" * 2_000_001 + "x")[0]) == 1_000_002
