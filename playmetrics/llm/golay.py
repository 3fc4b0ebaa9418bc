"""Fuzzy hashing with the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4096 codewords.
If two words differ by one bit, each is therefore within distance 4 of the other's codeword, and no word has
more than six codewords within that distance. Their indices serve as hash keys that tolerate a single-bit error.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
CHECK_BITS = WORD_BITS - INDEX_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101
MAX_NEARBY_CODEWORDS = 6


def bit_masks(width: int, max_set_bits: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_set_bits`` bits set, in ascending Hamming weight order."""
    return [
        sum(1 << bit for bit in bits)
        for n in range(max_set_bits + 1)
        for bits in combinations(range(width), n)
    ]


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. Codewords give zero and are indexed by their top 12 bits."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (CHECK_BITS + shift)) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


class GolayDecoder:
    """List decoder that finds nearby codewords using a lookup table of error patterns keyed by syndrome."""

    def __init__(self):
        errors = np.array(bit_masks(WORD_BITS, 4))
        self._errors = np.full((2**CHECK_BITS, MAX_NEARBY_CODEWORDS), -1, np.int32)
        next_slot = [0] * 2**CHECK_BITS
        for error, syndrome in zip(errors, syndromes(errors), strict=True):
            self._errors[syndrome, next_slot[syndrome]] = error
            next_slot[syndrome] += 1

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return indices of codewords within distance 4 of each word, nearest first, padded with negative values."""
        return (words[:, None] ^ self._errors[syndromes(words)]) >> CHECK_BITS
