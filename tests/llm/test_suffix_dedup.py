from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scorevigil.llm import suffix_dedup
from scorevigil.llm.burrows_wheeler import BwtMerge, transform
from scorevigil.llm.pieces import SEGMENT_BYTES, shared_pieces
from scorevigil.llm.queries import deduplicated_bytes
from scorevigil.llm.stretches import find_anchor_spans
from scorevigil.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import records
from tests.llm.corpora import make_df, make_edge_case_docs, prose, count_values

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=14).map(bytes),
    min_size=1,
    max_size=4,
)


def brute_force_dedup(texts: list[str | None], width: int) -> list[tuple[bytes, tuple]]:
    """Return each text's remaining bytes and removed spans, finding duplicates by counting every byte window."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [content[offset : offset + width] for offset in range(len(content) - width + 1)]
        for content in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        duplicate_mask = bytearray(len(content))
        for offset in (
            offset for offset, window in enumerate(doc_windows) if counts[window] > 1
        ):
            duplicate_mask[offset : offset + width] = b"x" * width
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                remaining_bytes,
                tuple(run.span() for run in re.finditer(b"x+", duplicate_mask)),
            )
        )
    return results


def assert_matches_brute_force(spark, docs, width, **options):
    docs_df = make_df(spark, docs).selectExpr(
        "*", "1 AS kept", "2 AS removed", "3 AS key", "4 AS copies", "5 AS spans"
    )
    actual = remove_repeated_bytes(docs_df, width, **options)
    assert actual.columns == docs_df.columns
    actual = records(actual)
    assert all(row["text"] == row["kept"].decode(errors="replace") for row in actual)
    expected = zip(docs, brute_force_dedup([text for _, text in docs], width))
    assert Counter(
        (
            row["doc_id"],
            row["kept"],
            tuple((span["start"], span["end"]) for span in row["removed"]),
        )
        for row in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in expected)


def sorted_suffixes(strings: list[bytes]) -> list[tuple[bytes, int, int]]:
    return sorted(
        (text[offset:], string_id, offset)
        for string_id, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )


@given(STRINGS)
def test_bwt_returns_symbol_preceding_each_sorted_suffix(strings):
    expected = [
        strings[string_id][offset - 1] + 1 if offset else 0
        for _, string_id, offset in sorted_suffixes(strings)
    ]
    assert transform(strings).tolist() == expected


@given(st.lists(STRINGS, min_size=1, max_size=4), st.sampled_from([1, 2, 5, 300]))
def test_bwt_merge_order_and_lcp_match_naive_suffix_sort(shards, depth):
    merge = BwtMerge(list(map(transform, shards)), depth)
    prefixes = [
        suffix[:depth] for shard in shards for suffix, _, _ in sorted_suffixes(shard)
    ]
    assert merge.interleave.tolist() == sorted(
        range(len(prefixes)), key=prefixes.__getitem__
    )
    assert merge.common_prefix.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(sorted(prefixes))),
    ]
    if depth == 300:
        assert (
            merge.symbols[merge.interleave].tolist()
            == transform(sum(shards, [])).tolist()
        )


def test_bwt_merge_supports_all_256_byte_values():
    strings = [bytes(range(256)), bytes(reversed(range(256))), bytes(range(100, 110))]
    string_ids, offsets, intervals = BwtMerge(
        [transform([string]) for string in strings], 10
    ).windows()
    interval_sizes = Counter(intervals.tolist())
    assert [
        window[:2]
        for window in zip(string_ids, offsets, intervals)
        if interval_sizes[window[2]] > 1
    ] == [(0, 100), (2, 0)]


@given(
    st.lists(st.text("ab", max_size=60).map(str.encode), max_size=5),
    st.integers(1, 20),
    st.integers(0, 9),
)
def test_anchor_spans_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes, extra_bytes
):
    width = anchor_bytes + extra_bytes
    positions = []
    anchors = {}
    for row, anchor, start, end in zip(*find_anchor_spans(texts, width, anchor_bytes)):
        windows = [
            texts[row][offset : offset + width]
            for offset in range(start, end - width + 1)
        ]
        assert len(set(windows)) == len(windows) <= extra_bytes + 1
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        positions += [(row, offset) for offset in range(start, end - width + 1)]
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - width + 1)
    ]


def test_long_text_anchor_spans_are_independent_of_other_texts_in_batch():
    text = prose("long", 30_000).encode()
    standalone, batched = (
        find_anchor_spans(texts, 200, 67)[1:] for texts in ([text], [b"short", text])
    )
    assert [values.tolist() for values in standalone] == [
        values.tolist() for values in batched
    ]


def test_edge_cases_and_duplicates_at_width_boundary_match_brute_force(spark):
    passage = prose("passage", 90)
    words = prose("near", 2000).split()
    docs = make_edge_case_docs(prose("odd", 60)) + [
        (1, f"A{passage[:200]}B"),
        (2, f"C{passage[:200]}D{passage[300:499]}E"),
        (3, f"F{passage[300:499]}G"),
        (4, "z" * 200),
        (5, "y" * 201),
        (6, "é" + "漢字" * 20 + prose(6, 20) + "é"),
        (7, "©" + "漢字" * 20 + prose(6, 20) + "è"),
        (8, prose(8, 60)[:150]),
        (9, prose(8, 60)[150:]),
        (10, prose(8, 60)[:300]),
        *(
            (
                20 + edit,
                " ".join([*words[: 20 * edit], "edited", *words[20 * edit + 1 :]]),
            )
            for edit in range(70)
        ),
    ]
    assert_matches_brute_force(spark, docs, 200)


def test_removes_duplicates_across_segment_boundaries(spark):
    text = random.Random(1).randbytes(SEGMENT_BYTES + 150).hex()
    boundary = SEGMENT_BYTES
    docs = [
        (1, text),
        (2, text[boundary - 1 : boundary + 200]),
        (3, text[2 * boundary :][:200]),
        (4, f"<{'-' * 3_000_000}>"),
    ]
    removed_spans_df = remove_repeated_bytes(make_df(spark, docs)).selectExpr(
        "doc_id", "inline(removed)"
    )
    assert sorted(removed_spans_df.collect()) == [
        (1, boundary - 1, boundary + 200),
        (1, 2 * boundary, 2 * boundary + 200),
        (2, 0, 201),
        (3, 0, 200),
        (4, 1, 3_000_001),
    ]


def test_oversized_buckets_are_split_until_within_limit(spark, monkeypatch):
    rng, anchor_sizes = random.Random(3), []
    monkeypatch.setattr(
        suffix_dedup,
        "shared_pieces",
        lambda *args: anchor_sizes.append(args[2]) or shared_pieces(*args),
    )
    docs = [
        (doc_id, "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 90))))
        for doc_id in range(900)
    ]
    assert_matches_brute_force(spark, docs, 40, bucket_bytes=100)
    assert anchor_sizes == [14, 38, 40]


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, text, (remaining_bytes, spans) in zip(
            docs["doc_id"], docs["text"], brute_force_dedup(docs["text"], 200)
        )
    )
    deduped_df = deduplicated_bytes(spark, str(data_dir / "sf0.001"))
    assert (
        count_values(
            deduped_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )
    assert any(n_removed for _, _, n_removed, _, _ in expected)


def test_accepts_empty_input_and_rejects_zero_width(spark):
    assert_matches_brute_force(spark, [], 200)
    with pytest.raises(ValueError, match="width"):
        remove_repeated_bytes(make_df(spark, []), 0)
