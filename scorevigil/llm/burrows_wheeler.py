"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), it also computes longest common prefix (LCP)
lengths and skips rows whose order is final. It reads only the BWTs and never compares suffixes directly.

A BWT has one row per suffix, in sorted order, containing the preceding symbol. Bytes are encoded as their value plus
one. Symbol 0 terminates a string and each terminator is distinct, so the first rows are the terminators in input order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

END = 0
# Suffix sort keys pack two ranks and a position within the shard into 63 bits.
_POSITION_BITS = 21
MAX_SHARD_SYMBOLS = 1 << _POSITION_BITS
_STEPS_PER_BATCH = 64


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the BWT of one shard of strings, sorting suffixes by prefix doubling."""
    ends = np.cumsum([len(string) + 1 for string in strings]) - 1
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.uint16) + 1
    symbols[ends] = END
    if len(symbols) > MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SHARD_SYMBOLS} symbols")

    initial_ranks = symbols.astype(np.int64) + len(ends)
    initial_ranks[ends] = np.arange(len(ends))
    suffix_array, ranks = np.empty((2, len(symbols)), np.int64)
    rows = np.arange(len(symbols))
    keys = initial_ranks << _POSITION_BITS | np.arange(len(symbols))
    depth = 1
    while len(rows):
        keys.sort()
        positions = keys & (MAX_SHARD_SYMBOLS - 1)
        is_boundary = _changes(keys >> _POSITION_BITS)
        suffix_array[rows], ranks[positions] = positions, np.maximum.accumulate(
            rows * is_boundary[:-1]
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, positions = rows[tied], positions[tied]
        keys = (
            ranks[positions] << _POSITION_BITS | ranks[positions + depth]
        ) << _POSITION_BITS | positions
        depth *= 2
    return symbols[suffix_array - 1]


class BwtMerge:
    """Merged suffix order of several BWTs, sorted by the first ``depth`` bytes of each suffix.

    Rows and strings are indexed consecutively across all BWTs, in input order.

    Attributes:
        interleave: the input row at each position of the merged order.
        common_prefix: the LCP length in bytes of each suffix and its predecessor, capped at ``depth``.
    """

    def __init__(self, bwts: Sequence[np.ndarray], depth: int):
        self.depth = depth
        self.symbols = np.concatenate(bwts)
        starts = np.cumsum([0, *map(len, bwts)])
        self._ends = np.concatenate(
            [start + np.arange(np.sum(bwt == END)) for start, bwt in zip(starts, bwts)]
        )
        # LF mapping: the row, in the same BWT, of the suffix that starts one symbol earlier.
        self._longer = np.empty(len(self.symbols), np.int32)
        for start, bwt in zip(starts, bwts):
            self._longer[start + _argsort_symbols(bwt)] = np.arange(
                start, start + len(bwt)
            )
        self.interleave, self.common_prefix = self._refine()

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, byte offset and interval id of every suffix of at least ``depth`` bytes.

        An interval is a run of suffixes that share a ``depth``-byte prefix. Suffixes are located by following the
        LF mapping backwards from each terminator.
        """
        sentinel = len(self.symbols)
        string_ids, lengths, intervals = np.zeros((3, sentinel + 1), np.int64)
        intervals[self.interleave] = np.cumsum(self.common_prefix < self.depth)
        # A traversal that reaches the start of its string stays on the extra sentinel row.
        lf_mapping = np.append(
            np.where(self.symbols == END, sentinel, self._longer), sentinel
        ).astype(np.intp)
        active_ids = np.arange(len(self._ends))
        rows = self._ends
        sizes = np.zeros(len(self._ends), np.int64)
        while len(active_ids):
            visited = np.empty((_STEPS_PER_BATCH, len(rows)), np.intp)
            for step in range(_STEPS_PER_BATCH):
                visited[step] = rows = lf_mapping[rows]
            string_ids[visited], lengths[visited] = (
                active_ids,
                sizes[active_ids] + np.arange(1, _STEPS_PER_BATCH + 1)[:, None],
            )
            sizes[active_ids] += np.count_nonzero(visited != sentinel, axis=0)
            active_ids = active_ids[rows != sentinel]
            rows = rows[rows != sentinel]
        rows = np.flatnonzero(lengths[:sentinel] >= self.depth)
        return (
            string_ids[rows],
            sizes[string_ids[rows]] - lengths[rows],
            intervals[rows],
        )

    def _refine(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute the interleave and LCP arrays, sorting the concatenated BWT rows by one more byte in each pass.

        A block is a run of suffixes with the same prefix so far. Each pass stably sorts the rows by symbol, which
        orders the suffixes that start one byte earlier. Where adjacent rows come from different blocks, their target
        block splits and their LCP is known. A block always maps to the same target positions, in the same order unless
        it has just split. Only newly split blocks are therefore re-sorted, and a long repeat costs no more than a word.
        """
        num_rows = len(self.symbols)
        num_strings = len(self._ends)
        symbol_ranks = np.cumsum(np.bincount(self.symbols) > 0) - 1
        dense_symbols = symbol_ranks.astype(np.min_scalar_type(symbol_ranks[-1]))[
            self.symbols
        ]
        interleave, target_map = np.tile(np.arange(num_rows, dtype=np.int32), (2, 1))
        lcp = np.full(num_rows, self.depth, np.min_scalar_type(self.depth))
        positions = np.arange(num_rows)
        block_ids = np.zeros(num_rows, np.int32)
        for prefix_len in range(self.depth):
            rows = _take_unchecked(interleave, positions).astype(np.intp)
            symbols = _take_unchecked(dense_symbols, rows)
            order = _argsort_symbols(symbols)
            targets = np.sort(_take_unchecked(target_map, positions)).astype(np.intp)
            target_map[_take_unchecked(positions, order)] = targets
            interleave[targets] = _take_unchecked(
                _take_unchecked(self._longer, rows), order
            )

            was_boundary = _take_unchecked(lcp, targets) < prefix_len
            is_boundary = (
                was_boundary
                | _changes(
                    _take_unchecked(block_ids if prefix_len else symbols, order)
                )[:-1]
            )
            splits = np.flatnonzero(is_boundary != was_boundary)
            lcp[_take_unchecked(targets, splits)] = prefix_len
            interleave[:num_strings], lcp[:num_strings] = self._ends, 0
            is_boundary[: np.searchsorted(targets, num_strings)] = True

            parent_ids = np.cumsum(was_boundary)
            has_split = np.zeros(parent_ids[-1] + 1, bool)
            has_split[_take_unchecked(parent_ids, splits)] = True
            active = np.flatnonzero(_take_unchecked(has_split, parent_ids))
            if not len(active):
                break
            positions = _take_unchecked(targets, active)
            block_ids = np.cumsum(_take_unchecked(is_boundary, active), dtype=np.int32)
        return interleave, lcp


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` using NumPy's fastest ``take`` mode. Indices must be in bounds."""
    return values.take(indices, mode="wrap")


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``symbols``. NumPy uses radix sort for these narrow integer types."""
    return np.argsort(symbols, kind="stable")


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, with an extra trailing True."""
    changed = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:-1])
    return changed
