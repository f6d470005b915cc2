"""Token counts per document section, attributed by character offset.

Tokens can merge across section boundaries, so encoding sections separately gives counts that do not
sum to what a model sees. Instead, each document is encoded once in full, and the tokens' character
spans are joined to the sections' spans. The join runs in the task that holds the document, so
tokens are never shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import readable, make_text_udf
from tillhouse.llm.words import places

# The standard byte-level BPE pre-tokenization pattern. Its `\s+(?!\S)` is written in blocks of
# 1,000, which matches the same text but avoids a regex stack overflow on very long whitespace runs.
SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?:\s{1000})*\s{1,1000}(?!\S)|\s+"
)

_COUNT_COLUMNS = ("start_char", "end_char", "n_tokens", "n_crossing", "doc_tokens")


class BoundaryPolicy(Enum):
    """How to assign a token that spans multiple sections."""

    FIRST = "first"
    LAST = "last"
    # The section with the largest character overlap; ties go to the first.
    LARGEST = "largest"


@dataclass
class ByteVocabulary:
    """A byte-level BPE vocabulary that maps each token's bytes to its rank."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Read a `.tiktoken` rank file. Executors do not need access to it."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets, widened to whole characters."""
        byte_lengths = self._token_bytes[
            self._encoding.encode_to_numpy(text, disallowed_special=())
        ]
        byte_ends = np.cumsum(byte_lengths)
        utf8_bytes = np.frombuffer(text.encode(), np.uint8)
        continuation_offsets = np.flatnonzero(utf8_bytes & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(
                continuation_offsets, byte_offsets, "right"
            )

        return (
            to_char_offsets(byte_ends - byte_lengths),
            to_char_offsets(byte_ends - 1) + 1,
        )

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        byte_lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        byte_lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        return byte_lengths


def lines(text: Column | str) -> Column:
    """Split text into one section per line for `count_tokens`, keeping trailing newlines."""
    return F.regexp_extract_all(readable(text), F.lit(r"[^\n]*+\n|[^\n]+|\A\z"), 0)


def fields(columns: Sequence[Column | str], separator: str = "\n") -> Column:
    """Build one section per column for `count_tokens`, appending `separator` to all but the last."""
    *leading, last = map(readable, columns)
    return F.array(*(F.concat(column, F.lit(separator)) for column in leading), last)


def count_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: ByteVocabulary,
    boundary_policy: BoundaryPolicy = BoundaryPolicy.LARGEST,
) -> DataFrame:
    """Count tokens per section, where `sections` is the array of strings that form a document.

    Returns one row per section with `doc_id`, `section_no` (zero-based), `start_char`, `end_char`
    (exclusive), `n_tokens`, `n_crossing` (the section's tokens that also overlap another section)
    and `doc_tokens`. Each token is counted once, so a document's `n_tokens` sum to `doc_tokens`.

    Null sections are treated as empty, and a null or empty document yields one section with no
    tokens. Texts are not truncated, and special tokens are encoded as ordinary text. Null ids and
    duplicate rows are processed normally, empty input returns no rows, and other columns are ignored.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array, section_lengths: pa.Array) -> pa.Array:
        doc_counts = [
            _count_section_tokens(
                *broadcast_vocab.value.spans(text), np.array(lengths), boundary_policy
            )
            for text, lengths in zip(texts.to_pylist(), section_lengths.to_pylist())
        ]
        offsets = np.cumsum(
            [0, *(counts.shape[1] for counts in doc_counts)], dtype=np.int32
        )
        rows = pa.StructArray.from_arrays(
            list(np.concatenate(doc_counts, axis=1)), _COUNT_COLUMNS
        )
        return pa.ListArray.from_arrays(offsets, rows)

    return_type = (
        f"array<struct<{', '.join(f'{name}: bigint' for name in _COUNT_COLUMNS)}>>"
    )
    section_counts = make_text_udf(docs.sparkSession, count_batch, return_type)(
        F.concat_ws("", "parts"),
        F.transform("parts", lambda section: F.length(section)),
    )
    clean_sections = F.when(
        F.size(sections) > 0, F.transform(sections, lambda section: readable(section))
    )
    return (
        docs.select(
            "doc_id", clean_sections.otherwise(F.array(F.lit(""))).alias("parts")
        )
        .select("doc_id", F.posexplode(section_counts).alias("section_no", "counts"))
        .select("doc_id", "section_no", "counts.*")
    )


def _count_section_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    lengths: np.ndarray,
    boundary_policy: BoundaryPolicy,
) -> np.ndarray:
    """Count one document's tokens per consecutive section. Result rows follow `_COUNT_COLUMNS`."""
    section_ends = np.cumsum(lengths)
    section_starts = section_ends - lengths
    first_section = np.searchsorted(section_ends, token_starts, "right")
    last_section = np.searchsorted(section_ends, token_ends - 1, "right")
    crossing_idx = np.flatnonzero(last_section > first_section)
    assigned_section = (
        last_section if boundary_policy is BoundaryPolicy.LAST else first_section
    )

    if boundary_policy is BoundaryPolicy.LARGEST and len(crossing_idx):
        n_spanned = last_section[crossing_idx] - first_section[crossing_idx] + 1
        token_idx = np.repeat(crossing_idx, n_spanned)
        section_idx = first_section[token_idx] + places(n_spanned)
        overlap = np.minimum(token_ends[token_idx], section_ends[section_idx])
        overlap -= np.maximum(token_starts[token_idx], section_starts[section_idx])
        overlap_order = np.lexsort((section_idx, -overlap, token_idx))
        assigned_section[crossing_idx] = section_idx[
            overlap_order[np.cumsum(n_spanned) - n_spanned]
        ]

    n_tokens = np.bincount(assigned_section, minlength=len(section_ends))
    n_crossing = np.bincount(
        assigned_section[crossing_idx], minlength=len(section_ends)
    )
    return np.array(
        [
            section_starts,
            section_ends,
            n_tokens,
            n_crossing,
            np.full(len(section_ends), len(assigned_section)),
        ]
    )
