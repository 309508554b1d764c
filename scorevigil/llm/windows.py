"""Hash sliding windows of words to detect duplicate passages that start or end mid-line.

Candidates are found by winnowing (Schleimer, Wilkerson and Aiken, 2003): a window's *anchor* is the minimum hash of
its half-length shingles. Identical windows have the same anchor, and adjacent windows usually share one. The anchors
(about one per 13 words for 50-word windows) therefore select a small set of candidates with no false negatives.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, inline
from pyspark.sql.pandas.types import from_arrow_type

from scorevigil.functions.sql import named_columns
from scorevigil.llm.corpus import TEXT_BYTES, map_texts
from scorevigil.llm.salting import salted_join, split_by_bloom_filter
from scorevigil.llm.units import SpanSelector, Span, TextUnits
from scorevigil.llm.words import mix64
from scorevigil.storage import store

WINDOW_UNIT = "window"

# Whitespace lookup table by code point. There is no whitespace above U+3000, so the last entry covers the rest.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
_BLANKS = re.compile(r"[^\S\r\n]*")
# Small enough for a block's arrays to fit in the CPU cache.
_BLOCK_BYTES = 1 << 17
_RUNS_TYPE = pa.list_(
    pa.struct(
        {
            "anchor": pa.int64(),
            "start": pa.int32(),
            "hashes": pa.list_(pa.int64()),
            "repeats": pa.bool_(),
        }
    )
)


def window_digests(
    ranked_df: DataFrame,
    width: int,
    evidence_df: DataFrame,
    unit: str,
    select_spans: SpanSelector,
) -> DataFrame:
    """Return ``doc_key``, ``rank``, ``index`` and ``digest`` for each candidate duplicate window of ``width`` words.

    ``index`` is the window's zero-based word offset. Windows fully covered by the spans that ``select_spans`` returns
    for the document's evidence are excluded, so duplicates of whole lines and documents add no rows.
    """
    texts_df = ranked_df.select("doc_key", "text")
    anchors_df = store(
        map_texts(
            texts_df, partial(_extract_anchors, width), "anchor bigint", _BLOCK_BYTES
        ),
        "anchors",
    )
    shared_anchors_df = (
        _filter_shared_anchors(anchors_df)
        .groupBy("doc_key")
        .agg(*named_columns(anchors="collect_set(anchor)"))
    )
    shared_anchors_df = store(
        shared_anchors_df.join(evidence_df, "doc_key", "left"), "shared-anchors"
    )

    def find_runs(
        texts: pa.Array, anchor_lists: pa.Array, evidence_lists: pa.Array
    ) -> pa.Array:
        results = []
        for text, shared_anchors, evidence in zip(texts, anchor_lists, evidence_lists):
            units = TextUnits(text.as_py(), unit)
            results.append(
                _group_candidate_windows(
                    units.text,
                    width,
                    shared_anchors.values.to_numpy(),
                    select_spans(units, evidence.as_py() or []),
                )
            )
        return pa.array(results, _RUNS_TYPE)

    runs_col = arrow_udf(find_runs, from_arrow_type(_RUNS_TYPE))(
        expr(TEXT_BYTES), "anchors", "evidence"
    )
    candidates_df = split_by_bloom_filter(ranked_df, shared_anchors_df, "doc_key")[
        0
    ].join(shared_anchors_df, "doc_key")
    runs_df = store(
        candidates_df.select("doc_key", "rank", inline(runs_col)), "window-runs"
    )
    windows_df = _filter_shared_anchors(runs_df, "1 + INT(repeats)").selectExpr(
        "*", "posexplode(hashes) AS (step, hash)"
    )
    return windows_df.selectExpr(
        "doc_key", "rank", "start + step AS index", "struct(anchor, hash) AS digest"
    )


def anchored_windows(text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and hash of every window. Words are split on whitespace and normalised like text units."""
    return _hash_windows(_word_hashes(text), width)[:2]


def with_word_spans(
    text: str, spans: list[Span], word_ranges: Iterable[tuple[int, int, int | None]]
) -> list[Span]:
    """Merge word ranges (first, last, source id) and their trailing blanks into ``spans``, trimming any overlap."""
    starts, ends = _word_bounds(text).T
    word_spans = [
        (
            int(starts[first]),
            _BLANKS.match(text, ends[last]).end(),
            source_id,
            WINDOW_UNIT,
        )
        for first, last, source_id in word_ranges
    ]
    merged, merged_end = [], 0
    for start, end, *origin in sorted(
        [*spans, *word_spans], key=lambda span: (span[0], -span[1], str(span[2]))
    ):
        if end > merged_end:
            extends_previous = (
                merged and start <= merged_end and list(merged[-1][2:]) == origin
            )
            merged.append(
                (
                    merged.pop()[0] if extends_previous else max(start, merged_end),
                    end,
                    *origin,
                )
            )
            merged_end = end
    return merged


def _word_hashes(text: str) -> np.ndarray:
    if text.isascii():
        words = text.lower().split()
    else:
        normalised = unicodedata.normalize("NFKC", "\n".join(text.split())).casefold()
        words = normalised.encode(errors="surrogateescape").splitlines()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_windows(
    word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's anchor, its hash, and whether its last shingle is a new occurrence of that anchor."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix64(left) + right

    half_width = (width + 1) // 2
    half_hashes = _widen_windows(word_hashes, 1, half_width, combine_hashes)
    anchors = _widen_windows(
        half_hashes.view(np.int64), 1, width - half_width + 1, np.minimum
    )
    ends_with_anchor = half_hashes.view(np.int64)[width - half_width :] == anchors
    return (
        anchors,
        _widen_windows(half_hashes, half_width, width, combine_hashes).view(np.int64),
        ends_with_anchor,
    )


def _widen_windows(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``current_width`` to ``width`` by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_anchors(width: int, texts: list[bytes]) -> dict:
    """Return each text's anchors, emitting an anchor twice if it recurs within that text.

    Texts are concatenated for hashing, and windows that cross a text boundary are dropped.
    """
    word_hashes = [
        _word_hashes(text.decode(errors="surrogateescape")) for text in texts
    ]
    anchors, _, ends_with_anchor = _hash_windows(np.concatenate(word_hashes), width)
    row_indices = np.repeat(np.arange(len(texts)), list(map(len, word_hashes)))
    valid_positions = np.flatnonzero(
        row_indices[: len(anchors)] == row_indices[width - 1 :]
    )
    row_indices = row_indices[valid_positions]
    anchors = anchors[valid_positions]
    is_new_occurrence = (
        (np.diff(row_indices, prepend=-1) != 0)
        | (np.diff(anchors, prepend=0) != 0)
        | ends_with_anchor[valid_positions]
    )
    occurrences = pa.table(
        {"row": row_indices[is_new_occurrence], "anchor": anchors[is_new_occurrence]}
    )
    anchor_counts = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    capped_counts = np.minimum(anchor_counts["count_all"].to_numpy(), 2)
    return {
        name: np.repeat(anchor_counts[name].to_numpy(), capped_counts)
        for name in occurrences.column_names
    }


def _filter_shared_anchors(df: DataFrame, count_expr: str = "1") -> DataFrame:
    shared_anchors_df = (
        df.groupBy("anchor")
        .agg(*named_columns(copies=f"sum({count_expr})"))
        .where("copies > 1")
    )
    return salted_join(
        df, store(shared_anchors_df, "anchor-counts"), ["anchor"], "copies", "left_semi"
    )


def _group_candidate_windows(
    text: str, width: int, shared_anchors: np.ndarray, removed_spans: list[Span]
) -> list[tuple]:
    """Group candidate windows into runs of consecutive windows with the same anchor.

    A candidate has an anchor in ``shared_anchors`` and at least one word outside ``removed_spans``.
    """
    if sum(end - start for start, end, *_ in removed_spans) == len(text):
        return []
    anchors, hashes, ends_with_anchor = _hash_windows(_word_hashes(text), width)
    is_candidate = np.isin(anchors, shared_anchors)
    if removed_spans:
        span_offsets = [
            offset for start, end, *_ in removed_spans for offset in (start, end)
        ]
        cumulative_retained = np.append(
            0,
            np.cumsum(
                np.searchsorted(span_offsets, _word_bounds(text)[:, 0], "right") % 2
                == 0
            ),
        )
        is_candidate &= cumulative_retained[width:] > cumulative_retained[:-width]
    positions = np.flatnonzero(is_candidate)
    run_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1)
        | (anchors[positions] != anchors[positions - 1])
    )
    runs = (
        positions[start:end] for start, end in pairwise([*run_starts, len(positions)])
    )
    return [
        (anchors[run[0]], run[0], hashes[run], bool(ends_with_anchor[run[1:]].any()))
        for run in runs
    ]


def _word_bounds(text: str) -> np.ndarray:
    """Return the start (inclusive) and end (exclusive) character offsets of each word."""
    code_points = np.frombuffer(
        f" {text} ".encode("utf-32-le", errors="surrogatepass"), "<u4"
    )
    is_space = _IS_SPACE.take(code_points, mode="clip")
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)
