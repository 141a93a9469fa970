"""The perfect binary Golay code (23, 12, 7) as a fuzzy hash.

Every 23-bit word lies within 3 bits of exactly one of the 4,096 codewords, so
decoding maps a word to a 12-bit index that small errors rarely change. All
functions work on NumPy arrays.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each single bit, and the error pattern of each syndrome."""
    bits = np.zeros(LENGTH, np.int64)
    for i in range(LENGTH):
        rest = 1 << i
        for top in range(LENGTH - 1, CHECK_BITS - 1, -1):
            if rest >> top & 1:
                rest ^= GENERATOR << (top - CHECK_BITS)
        bits[i] = rest
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in (1, 2, 3):
        for places in combinations(range(LENGTH), weight):
            errors[np.bitwise_xor.reduce(bits[list(places)])] = sum(1 << p for p in places)
    return bits, errors


def syndromes(words: np.ndarray) -> np.ndarray:
    bits, _ = _tables()
    out = np.zeros(words.shape, np.int64)
    for i in range(LENGTH):
        out ^= np.where(words >> i & 1, bits[i], 0)
    return out


def near_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Codeword indices of each word and of its neighbours at one bit's distance.

    Only the lowest ``width`` bits can differ. Column 0 is the word's own index.
    """
    bits, errors = _tables()
    flips = np.concatenate([[0], 1 << np.arange(width)])
    changes = np.concatenate([[0], bits[:width]])
    errors_at = errors[syndromes(words)[:, None] ^ changes[None, :]]
    return (words[:, None] ^ flips[None, :] ^ errors_at) >> CHECK_BITS
