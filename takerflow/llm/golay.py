"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords, whose 12-bit index can represent the word. Similar words may decode differently, but both
are near the codeword of their midpoint, so each word is assigned the indices of all nearby
codewords.
"""

from functools import cache
from itertools import combinations, product

import numpy as np

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
COVERING_RADIUS = 3
# A fingerprint is split into three segments; the last has 18 bits and is zero-padded.
SEGMENTS = 3


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys such that fingerprints within ``max_distance`` share a key.

    A key contains one codeword index per segment. If fewer bits differ than there are segments, at
    least one segment must match exactly. Each segment is then tried as the exact match and included
    in the key in full, which greatly reduces accidental collisions.
    """
    bits = fingerprints.view(np.uint64)
    segments = [
        (bits >> i * WORD_BITS & 2**WORD_BITS - 1).view(np.int64)
        for i in range(SEGMENTS)
    ]
    half_distance = (max_distance + 1) // 2
    key_columns = []
    for exact_index in range(SEGMENTS) if max_distance < SEGMENTS else [None]:
        prefix = (
            np.zeros_like(segments[0])
            if exact_index is None
            else segments[exact_index] * SEGMENTS + exact_index
        )
        fuzzy_segments = [
            segment for i, segment in enumerate(segments) if i != exact_index
        ]
        for slacks in product(range(half_distance + 1), repeat=len(fuzzy_segments)):
            if sum(slacks) == half_distance:
                keys = prefix[:, None]
                for segment, slack in zip(fuzzy_segments, slacks):
                    indices = find_nearby_codeword_indices(segment, slack)[:, None]
                    keys = (keys[:, :, None] << INDEX_BITS | indices).reshape(
                        len(bits), -1
                    )
                key_columns.append(keys)
    keys = np.sort(np.hstack(key_columns))
    distinct_mask = np.diff(keys, prepend=-1) != 0
    return distinct_mask.nonzero()[0], keys[distinct_mask]


def find_nearby_codeword_indices(words: np.ndarray, slack: int) -> np.ndarray:
    """Return indices of codewords within ``3 + slack`` bits, one row per word. Some may repeat."""
    return (
        words[:, None] ^ _build_syndrome_table(slack)[_syndromes(words)]
    ) >> CHECK_BITS


@cache
def bit_masks(width: int, most_bits: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``most_bits`` bits set, ordered by popcount."""
    bit_sets = (
        bits for n in range(most_bits + 1) for bits in combinations(range(width), n)
    )
    masks = [sum(1 << bit for bit in bits) for bits in bit_sets]
    return np.array(masks, np.uint64).view(np.int64)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> shift + CHECK_BITS & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_syndrome_table(slack: int) -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to ``3 + slack`` bits."""
    errors = bit_masks(WORD_BITS, COVERING_RADIUS + slack)
    syndromes = _syndromes(errors)
    counts = np.bincount(syndromes)
    groups = np.split(
        errors[np.argsort(syndromes, kind="stable")], np.cumsum(counts)[:-1]
    )
    return np.array([np.resize(group, counts.max()) for group in groups])
