"""Find token boundaries using content-defined chunking and cached chunk summaries.

A token is a word with its leading whitespace, or the trailing whitespace of a text. Tokens therefore end wherever
whitespace follows a non-whitespace character, and at the end of the text. Only ASCII whitespace is recognised.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import OrderedDict
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import xxhash

# A chunk ends where the top bits of the rolling hash of its last eight bytes are all set: every 512 bytes on average.
CHUNK_BITS = 9
MIN_CHUNK_BYTES = 32
MAX_CHUNK_BYTES = 8192
CACHE_BYTES = 32 << 20

_ENTRY_OVERHEAD_BYTES = 300
_HASH_WINDOW_BYTES = 8
_STEP_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITE_SPACE = b" \t\n\v\f\r"
_BYTE_CLASS_TABLE = bytes(
    ord(" " if byte in _WHITE_SPACE else "w") for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Summary(NamedTuple):
    """A chunk's content, counts and boundary flags, independent of the surrounding text."""

    content: bytes
    inner_ends: int
    code_points: int
    opens_with_space: bool
    closes_in_word: bool

    @classmethod
    def of(cls, chunk: bytes) -> Summary:
        byte_classes = chunk.translate(_BYTE_CLASS_TABLE)
        return cls(
            chunk,
            byte_classes.count(b"w "),
            _count_code_points(chunk),
            byte_classes.startswith(b" "),
            byte_classes.endswith(b"w"),
        )


class ChunkCache:
    """Memory-bounded LRU cache of chunk summaries.

    Entries are keyed by hash. Lookups also compare the content to guard against hash collisions.
    """

    def __init__(self, capacity: int = CACHE_BYTES):
        self._summaries: OrderedDict[int, Summary] = OrderedDict()
        self._room = capacity
        self.hits = self.misses = 0

    def summary(self, chunk: bytes) -> Summary:
        digest = xxhash.xxh3_64_intdigest(chunk)
        cached = self._summaries.get(digest)
        if cached and cached.content == chunk:
            self.hits += 1
            self._summaries.move_to_end(digest)
            return cached
        self.misses += 1
        summary = Summary.of(chunk)
        if not cached:
            self._summaries[digest] = summary
            self._room -= len(chunk) + _ENTRY_OVERHEAD_BYTES
            while self._room < 0:
                self._room += (
                    len(self._summaries.popitem(last=False)[1].content)
                    + _ENTRY_OVERHEAD_BYTES
                )
        return summary


class ChunkIndex:
    """A text's token count (``tokens``) and per-chunk prefix sums, computed from chunk summaries only."""

    def __init__(self, summaries: list[Summary]):
        self._summaries, self._before = summaries, []
        token_count = byte_offset = code_points = 0
        in_word = False
        for summary in summaries:
            # A token can also end at a chunk boundary.
            token_count += in_word and summary.opens_with_space
            self._before.append((token_count, byte_offset, code_points))
            token_count = token_count + summary.inner_ends
            byte_offset = byte_offset + len(summary.content)
            code_points = code_points + summary.code_points
            in_word = summary.closes_in_word
        self.tokens = token_count + bool(summaries)

    def cut_after(self, num_tokens: int) -> tuple[int, int]:
        """Return the byte and code point offsets after ``num_tokens`` tokens, scanning only the chunk at that point."""
        if not num_tokens:
            return 0, 0
        index = bisect_left(self._before, (num_tokens,)) - 1
        (token_offset, byte_offset, code_points), summary = (
            self._before[index],
            self._summaries[index],
        )
        if num_tokens > token_offset + summary.inner_ends:
            return byte_offset + len(summary.content), code_points + summary.code_points
        remainder = summary.content.translate(_BYTE_CLASS_TABLE).split(
            b"w ", num_tokens - token_offset
        )[-1]
        prefix = summary.content[: -len(remainder) - 1]
        return byte_offset + len(prefix), code_points + _count_code_points(prefix)


def chunk_texts(texts: list[bytes]) -> list[list[bytes]]:
    """Split each text into chunks. Boundaries depend only on the preceding bytes, so repeated passages share chunks."""
    content = b"".join(texts)
    candidates = [np.empty(0, np.int64)]
    for offset in range(0, len(content) - _HASH_WINDOW_BYTES + 1, _STEP_BYTES):
        # View the bytes as overlapping uint64 windows that slide one byte at a time.
        windows = np.ndarray(
            min(_STEP_BYTES, len(content) - _HASH_WINDOW_BYTES + 1 - offset),
            "<u8",
            content,
            offset,
            strides=1,
        )
        is_candidate = windows * _HASH_MULTIPLIER >= np.uint64(
            2**64 - 2 ** (64 - CHUNK_BITS)
        )
        candidates.append(np.flatnonzero(is_candidate) + offset + _HASH_WINDOW_BYTES)
    candidates = np.concatenate(candidates)
    text_offsets = np.cumsum([0, *map(len, texts)])
    boundaries = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= MIN_CHUNK_BYTES], text_offsets
    )
    oversized = np.flatnonzero(np.diff(boundaries) > MAX_CHUNK_BYTES)
    forced_boundaries = (
        np.arange(boundaries[i], boundaries[i + 1], MAX_CHUNK_BYTES) for i in oversized
    )
    boundaries = np.unique(np.concatenate([boundaries, *forced_boundaries]))
    chunks = [content[start:end] for start, end in pairwise(boundaries.tolist())]
    return [
        chunks[start:end]
        for start, end in pairwise(np.searchsorted(boundaries, text_offsets).tolist())
    ]


def _count_code_points(content: bytes) -> int:
    """Count the UTF-8 code points that start in ``content``. Counts are additive even if a character spans chunks."""
    return len(
        content if content.isascii() else content.translate(None, _CONTINUATION_BYTES)
    )
