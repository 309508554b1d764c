"""Bin packing for a single group of bounded size: best-fit decreasing, refined by swap-based local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable
from itertools import combinations


def pack_best_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack items using best-fit decreasing: place each, longest first, in the fullest bin that fits it."""
    bins, bins_by_free_space = [], []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(bins_by_free_space, (length, 0))
        free_space, bin_index = (
            bins_by_free_space.pop(best_fit)
            if best_fit < len(bins_by_free_space)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        insort(bins_by_free_space, (free_space - length, bin_index))
    return bins


def consolidate_bins(
    initial_bins: Iterable[list[int]], capacity: int
) -> list[list[int]]:
    """Swap items between underfull bins and drop empty bins until the search cannot reduce the bin count further.

    A fuller bin swaps up to two items for one or two items from an emptier bin if that increases its load.
    Each move or swap increases the sum of squared loads, so the search terminates and concentrates free space.
    """
    bins = [_Bin(lengths, capacity) for lengths in initial_bins]
    changed = True
    while changed and sum(bin_.room for bin_ in bins) >= capacity:
        underfull = sorted(
            (bin_ for bin_ in bins if bin_.room), key=lambda bin_: -bin_.room
        )
        changed = False
        while underfull:
            target = underfull.pop()
            for donor in underfull:
                if target.wanted & donor.offered and target.room <= donor.room:
                    target.gain_from(donor)
                    changed = True
                    if not target.room:
                        break
        bins = [bin_ for bin_ in bins if bin_.lengths]
    return [bin_.lengths for bin_ in bins]


class _Bin:
    """A bin with bitsets of the subset sums it can swap out (``offered``) or swap in to raise its load (``wanted``)."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths = list(lengths)
        self.room = capacity - sum(lengths)
        self._trade((), ())

    def gain_from(self, other: _Bin) -> None:
        """Apply the swap with ``other`` that maximises this bin's load."""
        gain_mask = (1 << self.room) - 1
        gain, outgoing_sum = max(
            ((other.offered >> total + 1 & gain_mask).bit_length(), total)
            for total in self._picks
        )
        outgoing = self._picks[outgoing_sum]
        incoming = other._picks[outgoing_sum + gain]
        self._trade(outgoing, incoming)
        other._trade(incoming, outgoing)

    def _trade(self, outgoing: tuple[int, ...], incoming: tuple[int, ...]) -> None:
        for length in outgoing:
            self.lengths.remove(length)
        self.lengths.extend(incoming)
        self.room += sum(outgoing) - sum(incoming)
        candidates = [
            length
            for length, count in Counter(self.lengths).items()
            for _ in range(min(count, 2))
        ]
        subsets = (
            (subset for size in (2, 1, 0) for subset in combinations(candidates, size))
            if self.room
            else ()
        )
        self._picks = {sum(subset): subset for subset in subsets}
        self.offered = self.wanted = 0
        for total in self._picks:
            self.offered |= 1 << total
            self.wanted |= (1 << self.room) - 1 << total + 1
