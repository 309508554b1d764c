"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenised texts as flat arrays. Words are runs of lowercased ASCII letters, digits and non-ASCII characters.

    The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``. A *position* is an index into ``values``.
    """

    values: pa.LargeBinaryArray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        normalised = pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in texts], pa.large_binary()
        )
        token_lists = pc.ascii_split_whitespace(normalised.view(pa.large_string()))
        values = token_lists.flatten().view(pa.large_binary())
        is_nonempty = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_nonempty),
            np.append(0, np.cumsum(is_nonempty))[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rows(self, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the text index for each of ``positions``, or for every word if omitted."""
        if positions is None:
            return np.repeat(np.arange(len(self.counts)), self.counts)
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return pc.binary_length(self.values).to_numpy()

    def rough_hashes(self) -> np.ndarray:
        """Hash each word's length and first eight bytes. Fast and suitable for filters and features, not equality."""
        lengths = self.lengths()
        padded_bytes = self.values.buffers()[2].to_pybytes() + bytes(8)
        strided_view = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=1)
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        prefixes = (
            strided_view[np.cumsum(lengths) - lengths] << excess_bits >> excess_bits
        )
        return mix64(mix64(prefixes) + lengths.astype(np.uint64))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Join the words in each ``[start, end)`` range with spaces."""
        offsets = np.append(0, np.cumsum(ends - starts))
        positions = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], ends - starts
        )
        word_lists = pa.LargeListArray.from_arrays(offsets, self.values.take(positions))
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values."""
    product = hashes * _GOLDEN_RATIO
    return product ^ (product >> np.uint64(32))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` consecutive words, including shingles that cross text boundaries."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * _GOLDEN_RATIO + word_hashes[offset : offset + num_shingles]
    return mix64(hashes)
