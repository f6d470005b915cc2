"""A SentencePiece BPE tokenizer that uses dynamic programming over prefixes instead of merging.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding their concatenation yields the same two pieces. Each prefix of a text thus has
exactly one valid last piece: the one ending there that is compatible with the last piece of the
preceding prefix. A single Aho-Corasick pass fills this table in linear time, and the token ids are
recovered by backtracking.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Callable, Collection
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
ID_TYPE = np.dtype("<u4")

# Maximum entries per cache. A full cache uses about 40 MB of worker memory.
_REMEMBERED = 1 << 18
_UNDECODABLE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")
# Detects unsupported normalizers and model types, which encode this text differently.
_PROBE_TEXT = "  Unbelievably ﬁne\tＴｅｘｔ,  1234 é\n"


class _MergeStep(NamedTuple):
    """A step in a piece's BPE merge sequence: its boundary symbols and the next merge's score."""

    first: str
    last: str
    next_score: float


class _BoundedCache(dict):
    """Memoization cache for a single-argument function. All entries are evicted when it is full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        result = self[key] = self._function(key)
        return result


class PieceModel:
    """Tokenizer whose encoding and decoding match the sentencepiece library.

    Requires a BPE model with byte fallback, a dummy prefix, no other normalization, and pieces that
    contain spaces only at the start. Other models raise `ValueError`.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self._size = processor.vocab_size()
        self._pieces = processor.id_to_piece(list(range(self._size)))
        self._begin = _pack_ids([processor.bos_id()])
        self._end = _pack_ids([processor.eos_id()])
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i
            for i in range(self._size)
            if not any(check(i) for check in special_checks)
        ]
        self._scores = {self._pieces[i]: processor.get_score(i) for i in normal_ids}
        self._surfaces = np.array(
            [_piece_to_bytes(processor, i) for i in range(self._size)], dtype=object
        )

        self._automaton = ahocorasick.Automaton()
        for i in normal_ids:
            self._automaton.add_word(self._pieces[i], (i, len(self._pieces[i])))
        self._automaton.make_automaton()
        self._segments = _build_segment_pattern(self._scores).findall
        self._steps = cache(self._replay_merges)
        self._compatible = _BoundedCache(
            lambda pair_key: self._are_compatible(*divmod(pair_key, self._size))
        )
        self._encoded = _BoundedCache(self._encode_segment)

        if (
            not all(map(processor.is_byte, self._byte_ids))
            or any(SPACE in piece.lstrip(SPACE) for piece in self._scores)
            or self.encode(_PROBE_TEXT)[1:-1].tolist() != processor.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                "Only BPE models with byte fallback and no normalizer are supported"
            )

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` as token ids, including the BOS and EOS ids."""
        segments = self._segments(SPACE + text.replace(" ", SPACE)) if text else ()
        packed_ids = b"".join(map(self._encoded.__getitem__, segments))
        return np.frombuffer(self._begin + packed_ids + self._end, ID_TYPE)

    def decode(self, ids: np.ndarray) -> str:
        """Decode `ids` to text, skipping control ids and mapping invalid UTF-8 bytes to U+FFFD."""
        data = b"".join(self._surfaces[ids].tolist())
        first_piece = next((self._pieces[i] for i in ids if self._surfaces[i]), "")
        data = data[1:] if first_piece.startswith(SPACE) else data
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(
                _UNDECODABLE_REPLACEMENTS
            )

    def _encode_segment(self, segment: str) -> bytes:
        if segment[-1] not in self._scores:
            return _pack_ids([self._byte_ids[byte] for byte in segment.encode()])
        # `last_ids[i]` is the piece ending at character i. `last_ids[-1]` is a "no piece" sentinel.
        vocab_size = self._size
        compatible = self._compatible
        last_ids = [None] * len(segment) + [vocab_size]
        for end, (piece_id, length) in self._automaton.iter(segment):
            if (
                last_ids[end] is None
                and compatible[last_ids[end - length] * vocab_size + piece_id]
            ):
                last_ids[end] = piece_id
        ids, end = [], len(segment) - 1
        while end >= 0:
            ids.append(last_ids[end])
            end -= len(self._pieces[last_ids[end]])
        return _pack_ids(ids[::-1])

    def _are_compatible(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE builds both pieces before any merge across their boundary."""
        right_steps = self._steps(right_id)
        if not right_steps or left_id == self._size:
            return bool(right_steps)
        left_iter = iter(self._steps(left_id))
        right_iter = iter(right_steps)
        left_step = next(left_iter)
        right_step = next(right_iter)
        while True:
            # The highest-scoring pair merges first, with ties going to the leftmost.
            boundary_score = self._scores.get(
                left_step.last + right_step.first, -math.inf
            )
            if (
                boundary_score > left_step.next_score
                and boundary_score >= right_step.next_score
            ):
                return False
            if left_step.next_score == right_step.next_score == -math.inf:
                return True
            if left_step.next_score >= right_step.next_score:
                left_step = next(left_iter)
            else:
                right_step = next(right_iter)

    def _replay_merges(self, piece_id: int) -> list[_MergeStep]:
        """Return the BPE steps that build a piece from its characters; empty if unreachable."""
        symbols, steps = list(self._pieces[piece_id]), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                return []
            steps.append(_MergeStep(symbols[0], symbols[-1], best_score))
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [*steps, _MergeStep(symbols[0], symbols[0], -math.inf)]


def _build_segment_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a regex that splits text into segments that can be encoded and cached independently.

    Text is split only at boundaries that no piece can span. Characters that co-occur in a piece are
    grouped into a script, such as Latin letters or punctuation. A segment is either leading spaces
    followed by a run of one script, or a single out-of-vocabulary character.
    """
    script_by_char: dict[str, frozenset[str]] = {}
    for piece in pieces:
        word = piece.lstrip(SPACE)
        if len(word) > 1 and not script_by_char.get(word[0], frozenset()).issuperset(
            word
        ):
            merged_script = frozenset().union(
                *(script_by_char.get(char, char) for char in word)
            )
            script_by_char.update(dict.fromkeys(merged_script, merged_script))
    scripts = (
        "".join(sorted(script)) for script in dict.fromkeys(script_by_char.values())
    )
    patterns = [f"[{re.escape(script)}]+" for script in scripts]
    if standalone_chars := {piece for piece in pieces if len(piece) == 1} - {
        SPACE,
        *script_by_char,
    }:
        patterns.append(f"[{re.escape(''.join(sorted(standalone_chars)))}]")
    return re.compile(f"{SPACE}*(?:{'|'.join(patterns)})|{SPACE}+|.", re.DOTALL)


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return piece.replace(SPACE, " ").encode()


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
