"""Tests for SentencePiece encoding and decoding, checked against the sentencepiece library."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    read_sample_rows,
)
from tests.tables import collect_row_counts
from tillhouse.llm import piece_model
from tillhouse.llm.corpus import tokenizer_path
from tillhouse.llm.piece_model import SPACE, PieceModel
from tillhouse.llm.pieces import decode_documents, encode_documents
from tillhouse.llm.queries import PIECE_MODEL, piece_round_trips


@pytest.fixture(scope="module")
def content():
    return Path(tokenizer_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content, add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def model(content):
    return PieceModel(content)


def assert_same_encoding(model, reference_tokenizer, text):
    ids = model.encode(text)
    assert ids.tolist() == reference_tokenizer.encode(text), text
    assert model.decode(ids) == reference_tokenizer.decode(ids.tolist())


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(text=st.text() | st.text(f" {SPACE}ab.\r\n─"))
def test_encoding_matches_reference_for_arbitrary_text(model, library, text):
    assert_same_encoding(model, library, text)


def test_encoding_matches_reference_for_single_repeated_and_paired_pieces(
    model, library
):
    pieces = [
        library.id_to_piece(piece_id).replace(SPACE, " ")
        for piece_id in range(library.vocab_size())
    ]
    for piece, next_piece in zip(pieces, Random(7).sample(pieces, len(pieces))):
        assert_same_encoding(
            model, library, f"{piece}\n{piece * 3}\n{piece}{next_piece}"
        )


def test_merge_tie_breaking_matches_reference(model, library):
    for length in range(70):
        for pattern in (" ", "-", "=", "a", "ha"):
            assert_same_encoding(
                model, library, f"{pattern * length}x{pattern * length}"
            )


def test_decoding_matches_reference_for_random_ids(model, library):
    rng = Random(1)
    for _ in range(3000):
        ids = [rng.choice([0, rng.randrange(3, 300), rng.randrange(3, 32000)])]
        ids += [rng.randrange(3, rng.choice([259, 32000])) for _ in range(5)]
        assert model.decode(np.array(ids)) == library.decode(ids)


def test_segment_cache_eviction_does_not_affect_encoding(content, library, monkeypatch):
    monkeypatch.setattr(piece_model, "_REMEMBERED", 3)
    assert_same_encoding(
        PieceModel(content), library, "the cat and the other cat and the hat"
    )


def test_rejects_model_with_normalizer(content):
    # Append a protobuf field that makes the model collapse whitespace.
    with pytest.raises(ValueError, match="no normalizer"):
        PieceModel(content + bytes([0x1A, 0x02, 0x20, 0x01]))


def test_digests_match_reference_for_sample_and_edge_case_texts(
    spark, library, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(row["text"] for row in read_sample_rows("documents"))]
    expected = Counter(
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in enumerate(library.encode([text or "" for text in texts]))
    )
    data_dir = write_data_folder(tmp_path, documents=documents(spark, texts))
    assert collect_row_counts(piece_round_trips(spark, data_dir)) == expected


def test_encoded_documents_decode_to_original_text(spark):
    path = tokenizer_path(PIECE_MODEL)
    encoded_df = encode_documents(documents(spark, EDGE_CASE_TEXTS), path)
    with_null_ids_df = encoded_df.withColumn("ids", F.expr("IF(doc_id > 0, ids, NULL)"))
    decoded = dict(decode_documents(with_null_ids_df, path).collect())
    assert decoded == {
        doc_id: text or "" for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
