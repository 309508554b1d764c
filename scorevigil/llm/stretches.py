"""Split texts into overlapping byte spans so that identical windows always fall in spans with the same anchor.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings (Roberts et al., 2004). Adjacent
windows usually share an anchor, and a span is a run of such windows. A span is shorter than twice the window width.
"""

from __future__ import annotations

import numpy as np

# Number of windows hashed per batch. Batching keeps the arrays in the CPU cache regardless of text length.
_STEP = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_anchor_spans(
    texts: list[bytes], width: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return all spans in order as four arrays: text index, anchor, and start and end offsets within the text.

    Every window of ``width`` bytes belongs to exactly one span. A new span also starts where the anchor recurs,
    so no span contains the same window twice. A text's spans are independent of the adjacent texts.
    """
    content = b"".join([*texts, bytes(8)])
    offsets = np.cumsum([0, *map(len, texts)])
    # The texts are concatenated, so windows starting at or after a text's stop offset would cross into the next text.
    stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    boundaries = np.union1d(offsets, stops)
    num_windows = offsets[-1] - width + 1
    span_batches = [np.empty((2, 0), np.int64)]
    prev_anchor = None
    for batch_start in range(0, num_windows, _STEP):
        batch_size = min(_STEP, num_windows - batch_start)
        hashes = _substring_hashes(
            content, batch_start, batch_size + width - anchor_bytes, anchor_bytes
        )
        anchors = _sliding_min(hashes, width - anchor_bytes + 1)
        is_start = hashes[-batch_size:] == anchors
        is_start[1:] |= anchors[1:] != anchors[:-1]
        is_start[0] |= anchors[0] != prev_anchor
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [batch_start, batch_start + batch_size]
                    )
                )
            ]
            - batch_start
        ] = True
        positions = np.flatnonzero(is_start)
        prev_anchor = anchors[-1]
        span_batches.append(np.stack([positions + batch_start, anchors[positions]]))
    starts, anchors = np.hstack(span_batches)
    ends = np.append(starts, num_windows)[1:] + width - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    return tuple(
        values[starts < stops[rows]]
        for values in (rows, anchors, starts - offsets[rows], ends - offsets[rows])
    )


def _substring_hashes(
    content: bytes, start: int, count: int, length: int
) -> np.ndarray:
    """Hash the ``length``-byte substrings at ``count`` consecutive offsets, using prefix doubling from eight bytes."""
    hashed_bytes = min(length, 8)
    words = np.ndarray(count + length - hashed_bytes, "<u8", content, start, strides=1)
    hashes = (words << np.uint64(64 - 8 * hashed_bytes)) * _HASH_MULTIPLIER
    while hashed_bytes < length:
        step = min(hashed_bytes, length - hashed_bytes)
        left = hashes[:-step]
        hashes = ((left ^ left >> np.uint64(29)) + hashes[step:]) * _HASH_MULTIPLIER
        hashed_bytes += step
    return hashes.view(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
