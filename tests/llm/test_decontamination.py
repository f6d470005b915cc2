"""Tests that benchmark decontamination detects injected copies without false positives."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_sample_rows,
    words,
)
from tests.tables import to_multiset, frame, collect_row_counts, get_sample_folder
from tillhouse.llm import decontamination
from tillhouse.llm.alignment import GAP, MATCH, MISMATCH, align
from tillhouse.llm.corpus import SCHEMAS
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.queries import benchmark_leaks
from tillhouse.operators import joins

# All benchmark items in this module are synthetic.
BENCHMARK_ITEM = words("item", 40)
PREAMBLE = "which of the following is true"


def reference_alignment_score(item, passage):
    """Return the Smith-Waterman score by filling the full matrix one cell at a time."""
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_word in enumerate(item):
        for column, passage_word in enumerate(passage):
            diagonal = scores[row, column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            gap = max(scores[row + 1, column], scores[row, column + 1]) + GAP
            scores[row + 1, column + 1] = max(0, diagonal, gap)
    return scores.max()


def within_text(passage, before=30):
    return f"{prose('before', before)} {' '.join(passage)} {prose('after')}"


def test_alignment_matches_reference_implementation():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, passage = (
            rng.integers(5, size=rng.integers(size_limit)) for size_limit in (12, 30)
        )
        score, start, end = align(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )
        assert score == 0 or {passage[start], passage[end - 1]} <= set(item)


@pytest.mark.parametrize("is_huge", [False, True])
def test_detects_edited_and_partial_copies(spark, monkeypatch, is_huge):
    if is_huge:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BLOCKS", 1)
    contaminated_texts = [
        within_text(BENCHMARK_ITEM, before=50_000),
        ",\n".join(BENCHMARK_ITEM).upper(),
        within_text(
            "other" if i % 4 == 3 else word for i, word in enumerate(BENCHMARK_ITEM)
        ),
        within_text(
            f"{word} indeed" if i % 3 == 2 else word
            for i, word in enumerate(BENCHMARK_ITEM)
        ),
        within_text(word for i, word in enumerate(BENCHMARK_ITEM) if i % 5),
        within_text(BENCHMARK_ITEM[20:] + BENCHMARK_ITEM[:20]),
        within_text(BENCHMARK_ITEM[10:23]),
    ]
    clean_texts = [
        within_text(BENCHMARK_ITEM[10:20]),
        within_text(Random(0).sample(BENCHMARK_ITEM, 40)),
        within_text([PREAMBLE, "yes or no"]),
        *EDGE_CASE_TEXTS,
    ]
    items = [" ".join(BENCHMARK_ITEM), "yes or no", None, ""]
    items += [f"{PREAMBLE} {prose(n, 10)}" for n in range(20)]
    benchmark_df = frame(spark, SCHEMAS["benchmark"], enumerate(items))

    matches_df = find_contamination(
        documents(spark, contaminated_texts + clean_texts), benchmark_df
    )
    rows = sorted(matches_df.collect())
    assert [row[:2] for row in rows] == [
        (doc_id, 0) for doc_id in range(len(contaminated_texts))
    ]
    assert [row[2:] for row in rows[:3]] == [
        (1.0, 50_000, 40),
        (1.0, 0, 40),
        (25.5 / 40, 30, 39),
    ]


@pytest.mark.parametrize("holders", [9, 400])
def test_shared_passage_matches_every_item_containing_it(spark, holders):
    items = [BENCHMARK_ITEM + words(f"question {n}", 6, "zz") for n in range(holders)]
    benchmark_df = frame(spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items)))
    docs_df = documents(
        spark,
        map(
            within_text, [BENCHMARK_ITEM, BENCHMARK_ITEM[10:23], BENCHMARK_ITEM[10:22]]
        ),
    )
    assert sorted(map(tuple, find_contamination(docs_df, benchmark_df).collect())) == [
        (doc_id, n, size / 46, 30, size)
        for doc_id, size in enumerate([40, 13])
        for n in range(holders)
    ]
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df), "doc_id"
    ) == to_multiset((2,))


def test_unseen_problem_variant_matches_all_benchmark_variants(spark):
    def make_variant(number):
        return [
            str(number) if i % 5 == 2 else word for i, word in enumerate(BENCHMARK_ITEM)
        ]

    benchmark_df = frame(
        spark, SCHEMAS["benchmark"], [(n, " ".join(make_variant(n))) for n in range(12)]
    )
    matches_df = find_contamination(
        documents(spark, [within_text(make_variant(99))]), benchmark_df
    )
    assert collect_row_counts(matches_df, "item_id", "similarity") == to_multiset(
        *((n, 28 / 40) for n in range(12))
    )


def test_seeded_search_matches_brute_force_alignment(spark):
    rng = Random(0)
    items = [words(size, size) for size in (6, 15, 24, 33, 60)]
    items.append(rng.choices(words("few", 5), k=30))
    # Deliberately corrupted copies, many with no intact word trigram.
    copies = []
    for item in items:
        for step in (2, 3):
            chunks = [item[i : i + step] for i in range(0, len(item), step)]
            copies.append([word for chunk in chunks for word in ["other", *chunk[1:]]])
            copies.append([word for chunk in chunks for word in ["indeed", *chunk]])
            copies.append([word for chunk in chunks for word in chunk[1:]])
        copies.append([f"{word} indeed" for word in item])
        copies += [
            replace_random_words(item, len(item) * (n % 6) // 10, n) for n in range(30)
        ]
    texts = [within_text(copy, rng.randrange(200)) for copy in copies]

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            score_in_words = align(np.array(item), np.array(text.split())).score / MATCH
            if score_in_words >= min(max(0.4 * len(item), 8), len(item), 13):
                expected.append((doc_id, item_id, score_in_words / len(item)))
    assert len(texts) / 2 < len(expected) < len(texts)

    benchmark_df = frame(spark, SCHEMAS["benchmark"], enumerate(map(" ".join, items)))
    matches_df = find_contamination(documents(spark, texts), benchmark_df)
    assert collect_row_counts(
        matches_df, "doc_id", "item_id", "similarity"
    ) == to_multiset(*expected)


def test_matching_ignores_unicode_case_and_punctuation(spark):
    accented = [f"{word}ß" for word in words("accented", 20, "zz")]
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E20)))
    texts = [within_text(f"„{word}“".upper() for word in accented), f"前{cjk_text}。後"]
    benchmark_df = frame(
        spark, SCHEMAS["benchmark"], enumerate([" ".join(accented), cjk_text])
    )
    matches_df = find_contamination(documents(spark, texts), benchmark_df)
    assert collect_row_counts(
        matches_df, "doc_id", "item_id", "similarity"
    ) == to_multiset((0, 0, 1.0), (1, 1, 1.0))


def test_detects_item_leaked_into_many_documents(spark):
    leaked_rows = [
        (n % 50 or None, within_text(BENCHMARK_ITEM, n), None, None) for n in range(300)
    ]
    docs_df = documents(
        spark, [*leaked_rows, *leaked_rows, *[(1, prose("clean"), None, None)] * 2]
    )
    benchmark_df = frame(
        spark, SCHEMAS["benchmark"], [(None, " ".join(BENCHMARK_ITEM))] * 20
    )
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df), "text"
    ) == to_multiset(*[(prose("clean"),)] * 2)


def test_sample_data_leaks_match_substring_search(spark):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = {
        row["item_id"]: normalize(row["text"]) for row in read_sample_rows("benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_sample_rows("documents")
    }
    expected = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    assert expected
    assert collect_row_counts(
        benchmark_leaks(spark, get_sample_folder()), "doc_id", "item_id"
    ) == to_multiset(*expected)
