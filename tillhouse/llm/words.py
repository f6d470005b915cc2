"""Hashed words and word n-grams of many texts at once, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# What a word is. Both patterns apply alike to characters and to UTF-8 bytes.
NON_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

CHUNK_BYTES = 1 << 18

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class HashLists(NamedTuple):
    """One list of 64-bit hashes per text: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def iter_text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about `size` bytes, so that memory does not follow the batch."""
    _, offsets = _to_utf8_buffer(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist() or [0]
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def hash_words(texts: pa.Array, word: str) -> HashLists:
    """The matches of the pattern `word` in each text, with A-Z lower-cased, as hashes."""
    data, offsets = _to_utf8_buffer(texts)
    word_bytes = bytes(
        bool(re.match(word.encode(), bytes([byte]))) for byte in range(256)
    )
    inside = np.frombuffer(data.translate(word_bytes), dtype=bool)
    joined = np.zeros(len(data) + 1, dtype=bool)
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lengths = np.flatnonzero(inside & ~joined[1:]) + 1 - starts
    return HashLists(
        _hash_spans(data.lower(), starts, lengths), np.searchsorted(starts, offsets)
    )


def hash_ngrams(words: HashLists, width: int) -> HashLists:
    """Every run of `width` words, in order. A text with fewer words is one run; none without."""
    sizes = words.sizes
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    # Zeros after each text keep a short text's run from reaching into the next text.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    runs = np.zeros(max(len(padded) - width + 1, 0), dtype=np.uint64)
    for shift in range(width):
        runs = runs * _GOLDEN_GAMMA + padded[shift : shift + len(runs)]
    firsts = words.offsets[:-1] + (width - 1) * np.arange(len(sizes))
    return HashLists(
        mix64(runs[np.repeat(firsts, counts) + places(counts)]),
        _sizes_to_offsets(counts),
    )


def sort_and_deduplicate(lists: HashLists) -> HashLists:
    """Each list sorted and without repeats."""
    values = lists.values.copy()
    bounds = lists.offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, dtype=bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[lists.offsets] = True
    kept = np.flatnonzero(is_new[:-1])
    return HashLists(values[kept], np.searchsorted(kept, lists.offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def places(sizes: np.ndarray) -> np.ndarray:
    """Each element's place in its own list, for consecutive lists of the given sizes."""
    offsets = _sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts as one run of bytes, and where each starts. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span as the sum of its scrambled 8-byte chunks, each keyed by the bytes left."""
    eight_from = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def chunk_hashes(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        chunks = eight_from[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        return mix64(mix64(chunks) + left.view(np.uint64))

    hashes = chunk_hashes(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    owners = np.repeat(longer, further)
    skipped = 8 * (places(further) + 1)
    np.add.at(
        hashes,
        owners,
        chunk_hashes(starts[owners] + skipped, lengths[owners] - skipped),
    )
    return hashes
