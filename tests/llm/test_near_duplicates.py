"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.comparison import assert_same_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    replace_random_words,
    get_executed_plan,
    prose,
    words,
)
from tests.tables import to_multiset, frame, collect_row_counts, get_sample_folder
from tillhouse.llm.minmax_hash import compute_signatures
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.set_links import verify_similar_pairs, find_cross_component_pairs
from tillhouse.operators import joins

SHINGLE_SET_SCHEMA = "node bigint, component bigint, shingles array<bigint>"


def are_near_duplicates(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def brute_force(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    groups = list(range(len(shingle_sets)))
    for i, j in combinations(range(len(shingle_sets)), 2):
        if groups[i] != groups[j] and are_near_duplicates(
            shingle_sets[i], shingle_sets[j]
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return Counter(
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    )


def generate_edge_case_corpus():
    """Return near-threshold copies (with and without originals), a long chain and templated texts."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\n WORDS",
        "two",
        "a b c d e",
        "a b c d e f",
    ]
    for cluster in range(3):
        original = words(cluster, 120)
        texts += [
            " ".join(replace_random_words(original, n % 9 + cluster, n))
            for n in range(60)
        ]
    chain = words("chain", 400)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{prose('template', 80)} {prose(n, n % 20 + 5)}" for n in range(100, 180)
    ]
    Random(0).shuffle(texts)
    return texts


def test_sample_data_matches_reference_sql(spark):
    result_df = near_duplicate_groups(spark, get_sample_folder())
    assert_same_table(
        result_df.toArrow(),
        run_reference_sql("near_duplicate_groups", get_sample_folder()),
    )


@pytest.mark.parametrize(
    ("width", "broadcast_rows"), [(2, joins.BROADCAST_ROWS), (5, -1)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    texts = generate_edge_case_corpus()
    result_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=width)
    )
    assert collect_row_counts(result_df) == brute_force(texts, width)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (7, prose(1)),
        (7, prose(1)),
        (None, prose(1)),
        (9, prose(1) + " more"),
        (7, prose(2)),
    ]
    rows += [
        (None, prose(3)),
        (None, prose(3).upper()),
        (3, None),
        (4, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(*row, None, None) for row in rows])
    )
    assert collect_row_counts(
        deduplicated_df.selectExpr("doc_id", "lower(text) AS text")
    ) == to_multiset(
        (7, prose(1)), (7, prose(2)), (None, prose(3)), (3, None), (4, None)
    )
    unique_rows_plan = get_executed_plan(deduplicated_df).partition("LeftAnti")[0]
    assert "Exchange" not in unique_rows_plan


def test_exact_search_finds_all_cross_component_edges(spark):
    rng = Random(6)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(250)]
    nodes_df = frame(
        spark,
        SHINGLE_SET_SCHEMA,
        [(n, n % 7 % 4, list(shingles)) for n, shingles in enumerate(shingle_sets)],
    )
    edges_df = verify_similar_pairs(
        find_cross_component_pairs(nodes_df, 80), nodes_df, 80
    )
    assert {
        frozenset(pair) for pair in collect_row_counts(edges_df, "node", "other")
    } == {
        frozenset((a, b))
        for a, b in combinations(range(250), 2)
        if a % 7 % 4 != b % 7 % 4
        and are_near_duplicates(shingle_sets[a], shingle_sets[b])
    }


def test_no_candidate_pairs_for_same_component_or_shared_template(spark):
    same_component_rows = [(n, 0, [*range(100), 1000 + n]) for n in range(1000)]
    templated_rows = [
        (n, n, [*range(100), *range(20 * n, 20 * n + 15)]) for n in range(1000, 2000)
    ]
    for rows in (same_component_rows, templated_rows):
        assert find_cross_component_pairs(
            frame(spark, SHINGLE_SET_SCHEMA, rows), 80
        ).isEmpty()


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    # Each pair shares two of its four distinct words, so the Jaccard similarity is 0.5.
    texts = [f"a{n} b{n} {prefix}{n}" for n in range(4000) for prefix in "xy"]
    signatures = compute_signatures(
        SimilarityConfig(shingle_words=1).shingle_sets(pa.array(texts)), 32, seed=0
    )
    hash_matches = signatures[:, 0::2] == signatures[:, 1::2]
    minhash_estimates = hash_matches[:32].mean(axis=0)
    min_max_estimates = np.vstack([hash_matches[:16], hash_matches[32:48]]).mean(axis=0)
    assert min_max_estimates.mean() == approx(0.5, abs=0.01)
    assert min_max_estimates.var() < 0.8 * minhash_estimates.var()
