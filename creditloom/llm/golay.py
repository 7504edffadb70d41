"""Fuzzy hashing with the binary Golay code: 64-bit fingerprints within Hamming distance 2 always share a key.

The Golay code is a perfect code: every 23-bit word is within distance 3 of exactly one of 4096 codewords, and
within distance 4 of at most five more. These *nearby* codewords therefore include the *nearest* codeword of
every word at distance 1.

A fingerprint is split into three segments, so two bit errors leave at least one segment unchanged. A key
combines the bits of the segment assumed to match exactly with a codeword index for each of the other two:
the nearest codeword for one, and any nearby codeword for the other. Two fingerprints within distance 2 thus
share the key built from the nearest codewords of an intermediate fingerprint.
"""

from itertools import combinations

import numpy as np

from creditloom.llm.arrays import run_start_mask

MAX_DISTANCE = 2
CODE_BITS = 23
INDEX_BITS = 12
CHECK_BITS = CODE_BITS - INDEX_BITS
NUM_NEARBY_CODEWORDS = 6
NUM_SEGMENTS = 3
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(CHECK_BITS, CODE_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def build_error_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of Hamming weight at most 4.

    The minimum-weight pattern comes first and is repeated to pad unused slots.
    """
    bit_combinations = (
        bits for weight in range(5) for bits in combinations(range(CODE_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    syndromes = compute_syndromes(patterns)
    return np.array(
        [
            np.resize(patterns[syndromes == syndrome], NUM_NEARBY_CODEWORDS)
            for syndrome in range(1 << CHECK_BITS)
        ]
    )


def decode_nearby_indices(words: np.ndarray, error_table: np.ndarray) -> np.ndarray:
    """Decode each word to the indices of its nearby codewords, nearest first."""
    return (words[:, None] ^ error_table[compute_syndromes(words)]) >> CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, error_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys: 3 to 33 distinct keys per fingerprint, each with at least 42 bits of information."""
    unsigned = fingerprints.view(np.uint64)
    mask = (1 << CODE_BITS) - 1
    segments = [
        (unsigned >> i * CODE_BITS & mask).astype(np.int64) for i in range(NUM_SEGMENTS)
    ]
    codeword_indices = [
        decode_nearby_indices(segment, error_table) for segment in segments
    ]
    key_blocks = []
    for exact_idx, segment in enumerate(segments):
        left, right = codeword_indices[:exact_idx] + codeword_indices[exact_idx + 1 :]
        prefix = (exact_idx << CODE_BITS | segment[:, None]) << 2 * INDEX_BITS
        key_blocks += [
            prefix | left << INDEX_BITS | right[:, :1],
            prefix | left[:, :1] << INDEX_BITS | right[:, 1:],
        ]
    keys = np.sort(np.hstack(key_blocks))
    row_indices = np.repeat(np.arange(len(keys)), keys.shape[1])
    keys = keys.ravel()
    distinct_mask = run_start_mask(row_indices, keys)
    return row_indices[distinct_mask], keys[distinct_mask]
