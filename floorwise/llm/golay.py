"""Fuzzy join keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096
codewords, its nearest (`home`) codeword. A word at distance exactly 3 also has five codewords at
distance 4. If two words differ in at most one bit, the nearest codeword of each is within distance
4 of the other.

When two fingerprints differ in at most three bits, at least one 16-bit quarter is identical, and
one of two disjoint 23-bit segments of the remaining bits differs in at most one bit. Keys built
from a quarter and a nearby codeword of a segment, over all eight combinations, therefore match
every pair of fingerprints within distance 3. With 28-bit keys, the false positive rate is about
one in six million unrelated pairs.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
LENGTH, CHECK_BITS = 23, 11
QUARTER_BITS = 16
MAX_DISTANCE = 3
NO_CODEWORD = -1


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is zero for a codeword."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, by ascending Hamming weight."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(LENGTH), weight)
    ]
    table = np.full((1 << CHECK_BITS, 6), NO_CODEWORD)
    pattern_counts = np.zeros(len(table), int)
    for pattern, syndrome in zip(patterns, compute_syndromes(np.array(patterns))):
        table[syndrome, pattern_counts[syndrome]] = pattern
        pattern_counts[syndrome] += 1
    return table


ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within Hamming distance 4 of each word.

    Each row has six columns, with the nearest codeword first, and is padded with `NO_CODEWORD`.
    """
    patterns = ERROR_PATTERNS[compute_syndromes(words)]
    return np.where(
        patterns == NO_CODEWORD, NO_CODEWORD, (words[:, None] ^ patterns) >> CHECK_BITS
    )


class FuzzyKeys(NamedTuple):
    """One row per fingerprint and key; `home` flags keys built from the nearest codeword."""

    key: np.ndarray
    fingerprint: np.ndarray
    home: np.ndarray


def compute_fuzzy_keys(fingerprints: np.ndarray) -> FuzzyKeys:
    """Compute up to 48 keys per fingerprint.

    They include at least one `home` key of every fingerprint within Hamming distance 3.
    """
    bits = fingerprints.view(np.uint64)
    key_parts = []
    for _ in range(64 // QUARTER_BITS):
        quarter = bits.view(np.int64) & (1 << QUARTER_BITS) - 1
        for shift in (QUARTER_BITS, QUARTER_BITS + LENGTH):
            codewords = find_nearby_codewords(
                bits.view(np.int64) >> shift & (1 << LENGTH) - 1
            )
            row, column = np.nonzero(codewords != NO_CODEWORD)
            prefix = len(key_parts) << QUARTER_BITS | quarter[row]
            key = prefix << LENGTH - CHECK_BITS | codewords[row, column]
            key_parts.append((key, fingerprints[row], column == 0))
        bits = bits >> np.uint64(QUARTER_BITS) | bits << np.uint64(64 - QUARTER_BITS)
    return FuzzyKeys(*map(np.concatenate, zip(*key_parts)))
