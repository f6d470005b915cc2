"""Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_SCORE_SHIFT_BITS = 32


class Alignment(NamedTuple):
    """An alignment score and the aligned word range `[start, end)` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end and then shortest length.

    Only one row of the scoring matrix is kept in memory. Each cell packs its score into the high
    bits and its start position into the low bits, so no traceback is needed. Horizontal gaps are
    computed with a cumulative maximum.
    """
    col_indices = np.arange(len(passage) + 1)
    gap_costs = col_indices * (-GAP << _SCORE_SHIFT_BITS)
    row, best = col_indices, Alignment(0, 0, 0)
    for word in query:
        match_scores = np.where(
            passage == word, MATCH << _SCORE_SHIFT_BITS, MISMATCH << _SCORE_SHIFT_BITS
        )
        cells = np.maximum(row + (GAP << _SCORE_SHIFT_BITS), col_indices)
        np.maximum(cells[1:], row[:-1] + match_scores, out=cells[1:])
        row = np.maximum.accumulate(cells + gap_costs) - gap_costs
        end = int(np.argmax(row >> _SCORE_SHIFT_BITS))
        score, start = divmod(int(row[end]), 1 << _SCORE_SHIFT_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
