from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scorevigil.llm.line_dedup import remove_aligned_blocks
from scorevigil.llm.patience import find_common_blocks
from scorevigil.llm.queries import deduplicated_lines
from tests.compare import records
from tests.llm.corpora import make_df, make_edge_case_docs, prose, count_values

LINES = [prose(seed, 8) for seed in range(700)]


def align(earlier, later):
    line_positions = {
        line: [index for index, other in enumerate(later) if other == line]
        for line in later
    }
    return find_common_blocks(earlier, later, line_positions)


def cut(spark, docs: dict[int, list[str]]) -> dict[int, tuple[list[str], list[int]]]:
    """Deduplicate and return each document's remaining lines and the source document IDs of its removed spans."""
    result_df = remove_aligned_blocks(
        make_df(spark, [(doc_id, "\n".join(lines)) for doc_id, lines in docs.items()])
    )
    return {
        row["doc_id"]: (
            row["text"].splitlines(),
            [span["source_doc_id"] for span in row["removed"]],
        )
        for row in records(result_df)
    }


def brute_force_line_dedup(
    docs: list[tuple[int, str]], min_block_chars: int
) -> dict[int, list[str]]:
    """Deduplicate lines by searching every earlier document for the longest match starting at each line."""
    earlier_docs, remaining_lines = [], {}
    for doc_id, text in sorted(docs):
        lines = [line for line in text.split("\n") if line.strip()]
        normalized = [" ".join(line.casefold().split()) for line in lines]
        duplicate_indices = set(range(len(lines)) if normalized in earlier_docs else ())
        for other in earlier_docs:
            for start, offset in product(range(len(normalized)), range(len(other))):
                block = (
                    commonprefix([normalized[start:], other[offset:]])
                    if normalized[start] == other[offset]
                    else []
                )
                if sum(map(len, block)) >= min_block_chars:
                    duplicate_indices.update(range(start, start + len(block)))
        earlier_docs.append(normalized)
        remaining_lines[doc_id] = [
            line for index, line in enumerate(lines) if index not in duplicate_indices
        ]
    return remaining_lines


def collect_remaining_lines(df) -> dict[int, list[str]]:
    return {
        row["doc_id"]: [line for line in row["text"].split("\n") if line.strip()]
        for row in records(df)
    }


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_blocks_match_in_order_with_no_common_lines_in_gaps(earlier, later):
    blocks = align(earlier, later)
    assert all(
        earlier[a : a + length] == later[b : b + length] for a, b, length in blocks
    )
    for (a, b, length), (next_a, next_b, _) in pairwise(
        [(0, 0, 0), *blocks, (len(earlier), len(later), 0)]
    ):
        assert a + length <= next_a and b + length <= next_b
        assert not set(earlier[a + length : next_a]) & set(later[b + length : next_b])


@given(st.permutations(range(9)))
def test_unique_lines_align_as_longest_common_subsequence(later):
    lcs_lengths = []
    for value in later:
        lcs_lengths.append(
            1
            + max(
                (length for length, prev in zip(lcs_lengths, later) if prev < value),
                default=0,
            )
        )
    assert sum(block.length for block in align(list(range(9)), later)) == max(
        lcs_lengths
    )


def test_alignment_prefers_unique_line_over_repeated_lines():
    assert align("}}}u", "u}}}") == [(3, 0, 1)]


def test_removes_all_previously_seen_lines_without_min_block_size(spark):
    rng = random.Random(6)
    seen = set()
    docs = []
    expected = Counter()
    for doc_id in range(80):
        starts = rng.choices(
            range(700),
            [1 / (1 + start) for start in range(700)],
            k=rng.choice([2, 6, 60]),
        )
        lines = [
            line
            for start in starts
            for line in LINES[start : start + rng.randint(1, 6)]
        ]
        docs.append((doc_id, "\n".join(lines)))
        expected[doc_id, "\n".join(line for line in lines if line not in seen)] += 1
        seen.update(lines)
    assert (
        count_values(
            remove_aligned_blocks(make_df(spark, docs), min_block_chars=1),
            "doc_id",
            "text",
        )
        == expected
    )


def test_attributes_blocks_to_source_of_rarest_line_and_keeps_isolated_short_lines(
    spark,
):
    banner, a, b, c, d, e, *long_doc = LINES
    actual = cut(
        spark,
        {
            1: [banner, "}", a, a],
            2: [banner, b, "}", c],
            3: [d, banner, b, "}", c.upper()],
            4: [e, "}"],
            5: [*long_doc[:127], "ok", *long_doc[127:300]],
            6: [*long_doc[200:300], long_doc[400], "ok", long_doc[127]],
        },
    )
    assert actual[1] == ([banner, "}", a, a], [])
    assert actual[2] == ([b, "}", c], [1])
    assert actual[3] == ([d], [2])
    assert actual[4] == ([e, "}"], [])
    assert actual[6] == ([long_doc[400]], [5, 5])


@pytest.mark.parametrize("min_block_chars", [1, 10, 2000])
def test_dedup_matches_brute_force_on_random_short_lines(spark, min_block_chars):
    rng = random.Random(min_block_chars)
    line_pool = rng.choices(
        [prose(seed, 1)[: 1 + seed % 9] for seed in range(60)] + LINES[:9], k=700
    )
    starts_per_doc = (
        [rng.randrange(700) for _ in range(rng.randint(1, 3))] for _ in range(40)
    )
    texts = [
        "\n".join(
            line
            for i in starts
            for line in line_pool[i : i + rng.choice([1, 2, 9, 250])]
        )
        for starts in starts_per_doc
    ]
    docs = list(enumerate([*texts, *texts[::7]]))
    result_df = remove_aligned_blocks(make_df(spark, docs), min_block_chars)
    assert collect_remaining_lines(result_df) == brute_force_line_dedup(
        docs, min_block_chars
    )


def test_query_matches_brute_force(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    result_df = deduplicated_lines(spark, str(data_dir / "sf0.001"))
    assert collect_remaining_lines(result_df) == brute_force_line_dedup(
        list(zip(docs["doc_id"], docs["text"])), 10
    )


def test_removes_duplicate_block_whose_lines_first_appear_in_separate_documents(spark):
    menu = ["Home", "About us", "Contact", "Sign in"]
    actual = cut(
        spark,
        {
            **{doc_id: [line, LINES[doc_id]] for doc_id, line in enumerate(menu, 1)},
            10: menu,
            11: menu,
        },
    )
    assert (actual[10], actual[11]) == ((menu, []), ([], [10]))


def test_min_block_size_can_span_multiple_sections(spark):
    text = "\n".join(f"line {i:016d}" for i in range(300))
    result_df = remove_aligned_blocks(
        make_df(spark, [(1, text), (2, f"{text}\nmore")]), min_block_chars=2000
    )
    assert count_values(result_df, "doc_id", "text") == Counter(
        [(1, text), (2, "more")]
    )


def test_heavily_duplicated_block_is_kept_only_in_first_document(spark):
    actual = cut(
        spark, {doc_id: [f"own line {doc_id}", *LINES[:2]] for doc_id in range(3000)}
    )
    assert actual.pop(0) == (["own line 0", *LINES[:2]], [])
    assert actual == {
        doc_id: ([f"own line {doc_id}"], [0]) for doc_id in range(1, 3000)
    }


def test_handles_edge_case_rows_and_preserves_columns(spark):
    block = "\n".join(LINES[:3])
    docs = make_edge_case_docs(block)
    docs_df = make_df(spark, docs)
    result_df = remove_aligned_blocks(docs_df)
    changed_texts = {docs[4]: "", docs[-1]: docs[-1][1].removesuffix("\n" + block)}
    assert result_df.columns == [*docs_df.columns, "removed"]
    assert count_values(result_df, "doc_id", "text") == Counter(
        (doc[0], changed_texts.get(doc, doc[1])) for doc in docs
    )


def test_empty_input_returns_no_rows(spark):
    assert cut(spark, {}) == {}
