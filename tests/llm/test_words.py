"""Tests that word and n-gram hashes are equal if and only if the underlying words are equal."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    NON_WHITESPACE_WORD_PATTERN,
    sort_and_deduplicate,
    hash_ngrams,
    hash_words,
    iter_text_chunks,
)

TEXTS = st.lists(st.none() | st.text("aAbÄä \n.\x00🍺", max_size=40), max_size=8)


def to_python_lists(ragged_array):
    return [
        ragged_array.values[start:end].tolist()
        for start, end in pairwise(ragged_array.offsets)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=TEXTS,
    word=st.sampled_from([NON_WHITESPACE_WORD_PATTERN, ALPHANUMERIC_WORD_PATTERN]),
    width=st.integers(1, 5),
)
def test_hashes_correspond_one_to_one_to_ngrams(texts, word, width):
    ngram_hashes = hash_ngrams(
        hash_words(pa.array(["skipped", *texts], pa.string())[1:], word), width
    )
    ngram_hash_pairs = set()
    for text, hashes in zip(texts, to_python_lists(ngram_hashes), strict=True):
        words = re.findall(word, (text or "").replace("A", "a"))
        starts = range(max(len(words) - width + 1, bool(words)))
        ngram_hash_pairs.update(
            zip(
                (tuple(words[start : start + width]) for start in starts),
                hashes,
                strict=True,
            )
        )
    assert (
        len(ngram_hash_pairs)
        == len(dict(ngram_hash_pairs))
        == len({hash_value for _, hash_value in ngram_hash_pairs})
    )
    assert to_python_lists(sort_and_deduplicate(ngram_hashes)) == [
        sorted(set(hashes)) for hashes in to_python_lists(ngram_hashes)
    ]


def test_long_words_differing_by_one_character_have_distinct_hashes():
    variants = ["a" * index + "b" + "a" * (99 - index) for index in range(100)] + [
        "a" * 99,
        "a" * 100,
    ]
    assert len(
        np.unique(hash_words(pa.array(variants), NON_WHITESPACE_WORD_PATTERN).values)
    ) == len(variants)


def test_chunking_preserves_whole_texts_and_order():
    texts = ["a" * size for size in (3, 0, 50, 4, 4, 4, 0)]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), size=10)]
    assert sum(chunks, []) == texts
    assert len(chunks) == 3
