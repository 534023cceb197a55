"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Flipping one bit leaves it within
distance 4 of that codeword. Keying each word by all codewords within distance 4 (either one or six) therefore
guarantees that words differing in at most one bit share a key.

Each fingerprint is split into three segments. If two fingerprints differ in at most five bits, at least one segment
differs in at most one bit.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 5

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# Bit offset and width of each segment. Segments are zero-padded to the code length.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and 12-bit codeword index for every codeword within Hamming distance 4 of each word."""
    errors = _errors_by_syndrome()[_syndromes(words)]
    word_indices, slots = np.nonzero(errors >= 0)
    return (
        word_indices,
        (words[word_indices] ^ errors[word_indices, slots]) >> _CHECK_BITS,
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``fingerprints`` and their blocking keys, 3 to 18 per fingerprint.

    Any two fingerprints within Hamming distance :data:`MAX_DISTANCE` share at least one key.
    """
    indices, keys = [], []
    for segment, (bit_offset, width) in enumerate(_SEGMENTS):
        word_indices, codeword_indices = nearby_codewords(
            fingerprints >> bit_offset & (1 << width) - 1
        )
        indices.append(word_indices)
        keys.append(segment << _INDEX_BITS | codeword_indices)
    return np.concatenate(indices), np.concatenate(keys)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to four bits, padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_LENGTH), weight)
    ]
    table = np.full((1 << _CHECK_BITS, 6), -1)
    next_slot = [0] * len(table)
    for pattern, syndrome in zip(patterns, _syndromes(np.array(patterns)).tolist()):
        table[syndrome, next_slot[syndrome]] = pattern
        next_slot[syndrome] += 1
    return table
