"""Min-max hashing of shingle sets (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, the probability that two sets have the same maximum equals their Jaccard
similarity, just as it does for the minimum. Keeping both yields two signature values per pass over
the set. Since one element cannot be both, the estimate has lower variance than with two minima.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.words import HashLists, mix64


def compute_signatures(sets: HashLists, num_permutations: int, seed: int) -> np.ndarray:
    """Return one column per set: its per-permutation minima, then maxima. Empty sets get zeros."""
    non_empty = sets.sizes > 0
    starts = sets.offsets[:-1][non_empty]
    elements = sets.values.astype(np.uint32)
    permuted = np.empty_like(elements)
    extrema = np.empty((2, num_permutations, len(starts)), np.uint32)
    # The elements are already hashes, so multiplying by an odd number is an adequate permutation.
    keys = mix64(
        np.arange(1, num_permutations + 1, dtype=np.uint64)
        + (np.uint64(seed) << np.uint64(32))
    )
    for i, multiplier in enumerate(keys.astype(np.uint32) | np.uint32(1)):
        np.multiply(elements, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=extrema[0, i])
        np.maximum.reduceat(permuted, starts, out=extrema[1, i])
    signatures = np.zeros((2 * num_permutations, len(non_empty)), np.uint32)
    signatures[:, non_empty] = extrema.reshape(2 * num_permutations, len(starts))
    return signatures


def compute_band_keys(
    signatures: np.ndarray, num_bands: int, band_size: int
) -> HashLists:
    """Return each set's LSH keys, one hash per band of consecutive signature values.

    A permutation's minimum and maximum fall in different bands, so values within a band are
    independent and a band collides with probability `similarity ** band_size`, even for tiny sets.
    """
    num_sets = signatures.shape[1]
    banded = signatures[: num_bands * band_size].reshape(num_bands, band_size, num_sets)
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))[:, None]
    for row in range(band_size):
        keys = mix64(keys + banded[:, row])
    return HashLists(keys.T.ravel(), num_bands * np.arange(num_sets + 1))
