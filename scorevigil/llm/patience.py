"""Patience diff of a short sequence of lines against a document of any length."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple


class MatchingBlock(NamedTuple):
    """A run of ``length`` matching lines, starting at index ``earlier`` in the source and ``later`` in the target."""

    earlier: int
    later: int
    length: int


def find_common_blocks(
    source: Sequence[Hashable],
    target: Sequence[Hashable],
    target_positions: Mapping[Hashable, list[int]],
) -> list[MatchingBlock]:
    """Return the matching blocks in the order they appear in both sequences.

    The longest common subsequence of lines that are unique on both sides anchors the alignment. Each anchor is
    extended over adjacent matching lines, and the gaps are aligned in the same way. ``target_positions`` maps
    candidate anchor lines to their indices in ``target``, so the cost does not grow with the length of ``target``.
    """
    blocks = []
    gaps = [(0, len(source), 0, len(target))]
    while gaps:
        source_low, source_high, target_low, target_high = gaps.pop()
        anchors = _find_anchors(
            source,
            range(source_low, source_high),
            target_positions,
            range(target_low, target_high),
        )
        for source_idx, target_idx in anchors:
            if source_idx < source_low or target_idx < target_low:
                continue
            shift = target_idx - source_idx
            start = source_idx
            end = source_idx + 1
            while (
                start > max(source_low, target_low - shift)
                and source[start - 1] == target[start - 1 + shift]
            ):
                start -= 1
            while (
                end < min(source_high, target_high - shift)
                and source[end] == target[end + shift]
            ):
                end += 1
            blocks.append(MatchingBlock(start, start + shift, end - start))
            gaps.append((source_low, start, target_low, start + shift))
            source_low, target_low = end, end + shift
        if anchors:
            gaps.append((source_low, source_high, target_low, target_high))
    return sorted(blocks)


def _find_anchors(
    source: Sequence[Hashable],
    source_range: range,
    target_positions: Mapping[Hashable, list[int]],
    target_range: range,
) -> list[tuple[int, int]]:
    """Return the longest common subsequence of unique lines, falling back to the first common line."""
    counts = Counter(source[source_range.start : source_range.stop])
    ambiguous_pairs, unique_pairs = [], []
    for source_idx in source_range:
        positions = target_positions.get(source[source_idx], [])
        first = bisect_left(positions, target_range.start)
        matches = [
            target_idx
            for target_idx in positions[first : first + 2]
            if target_idx in target_range
        ]
        if matches:
            (
                unique_pairs
                if len(matches) == counts[source[source_idx]] == 1
                else ambiguous_pairs
            ).append((source_idx, matches[0]))
    return _longest_increasing_subsequence(unique_pairs) or ambiguous_pairs[:1]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
