"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one codeword, and decodes to
that codeword's 12-bit index. A word and its 23 one-bit neighbours decode to either one or six distinct indices.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one segment is identical,
and in the other two some word within one bit of both decodes to a common index. They therefore share a key made of the
identical segment and an index for each of the others. Keys have at least 45 bits, so accidental collisions are rare.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 2
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build the XOR masks, per syndrome, that map a word's index bits to its six nearby codewords, nearest first."""
    bit_masks = 1 << np.arange(_WORD_BITS)
    patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    errors = patterns[np.argsort(_syndromes(patterns))]
    neighbours = (
        bit_masks ^ errors[_syndromes(errors[:, None] ^ bit_masks)]
    ) >> _CHECK_BITS
    nearest = (errors >> _CHECK_BITS).tolist()
    return np.array(
        [
            [mask, *(sorted(set(others) - {mask}) or [mask] * 5)]
            for mask, others in zip(nearest, neighbours.tolist())
        ],
        np.int16,
    )


_CORRECTIONS = _build_correction_table()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six indices per 23-bit word: its own, then those of its one-bit neighbours, padded with its own."""
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTIONS[_syndromes(words)]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return up to 33 keys per fingerprint, as parallel arrays of fingerprints and keys."""
    segments = [fingerprints >> start & (1 << bits) - 1 for start, bits in _SEGMENTS]
    indices = [nearby_indices(segment) for segment in segments]
    key_fingerprints, keys = [], []
    for exact_idx, segment in enumerate(segments):
        high_bits = indices[exact_idx - 1] << _INDEX_BITS
        low_bits = indices[exact_idx - 2]
        # A single bit flip affects only one of the two segments.
        decoded = np.hstack(
            [high_bits | low_bits[:, :1], high_bits[:, :1] | low_bits[:, 1:]]
        )
        is_distinct = decoded != decoded[:, :1]
        is_distinct[:, 0] = True
        keys.append(
            ((segment << 2 | exact_idx)[:, None] << 2 * _INDEX_BITS | decoded)[
                is_distinct
            ]
        )
        key_fingerprints.append(np.repeat(fingerprints, is_distinct.sum(axis=1)))
    return np.concatenate(key_fingerprints), np.concatenate(keys)
