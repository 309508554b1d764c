from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from itertools import compress, groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scorevigil.llm.queries import deduplicated_passages
from scorevigil.llm.substring_dedup import remove_repeated_passages
from scorevigil.llm.units import TextUnits
from scorevigil.llm.windows import anchored_windows, with_word_spans
from tests.compare import records
from tests.llm.corpora import make_df, make_edge_case_docs, prose, count_values

PASSAGE = prose("passage", 60)


def mark_retained_lines(
    docs: list[tuple], min_words: int
) -> Iterator[tuple[int, list[tuple[str, bool]]]]:
    """Yield each document's ID and (line, keep) pairs, deduplicating in ID order. Assumes no blank lines."""
    seen = set()
    for doc_id, text in sorted(docs):
        flagged_lines, decisions = [], []
        for line in text.split("\n"):
            flagged_lines.append((tuple(line.casefold().split()) in seen, line))
            seen.add(tuple(line.casefold().split()))
        for is_duplicate, run in groupby(flagged_lines, lambda pair: pair[0]):
            lines = [line for _, line in run]
            keep = not is_duplicate or len(" ".join(lines).split()) < min_words
            decisions += [(line, keep) for line in lines]
        yield doc_id, decisions


def reference_line_dedup(docs: list[tuple], min_words: int) -> Counter:
    marked_docs = mark_retained_lines(docs, min_words)
    return Counter(
        (doc_id, "\n".join(line for line, keep in decisions if keep))
        for doc_id, decisions in marked_docs
    )


def reference_window_dedup(docs: list[tuple], width: int) -> dict[int, list[str]]:
    """Return each document's remaining words after line and exhaustive sliding-window deduplication."""
    seen, remaining_words = {}, {}
    for doc_id, decisions in mark_retained_lines(docs, width):
        words = [word for line, _ in decisions for word in line.split()]
        keep_mask = [keep for line, keep in decisions for _ in line.split()]
        starts = [
            start
            for start in range(len(words) - width + 1)
            if any(keep_mask[start : start + width])
        ]
        windows = [
            " ".join(words[start : start + width]).casefold() for start in starts
        ]
        for start, window in zip(starts, windows):
            source_doc_id, source_start = seen.setdefault(window, (doc_id, start))
            for index in range(
                max(start, source_start + width) if source_doc_id == doc_id else start,
                start + width,
            ):
                keep_mask[index] = False
        remaining_words[doc_id] = list(compress(words, keep_mask))
    return remaining_words


def assert_remaining_words(deduped_df, docs: list[tuple], width: int) -> None:
    rows, texts = records(deduped_df), dict(docs)
    assert {
        row["doc_id"]: row["text"].split() for row in rows
    } == reference_window_dedup(docs, width) and len(rows) == len(docs)
    for row in rows:
        text = texts[row["doc_id"]]
        boundaries = [
            0,
            *(span[field] for span in row["removed"] for field in ("start", "end")),
            len(text),
        ]
        assert boundaries == sorted(boundaries)
        assert row["text"] == "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )


@pytest.mark.parametrize("min_words", [0, 12])
def test_line_dedup_matches_reference_on_random_input(spark, min_words):
    rng = random.Random(4)
    lines = [prose(seed, seed % 9 + 1) for seed in range(300)]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 8))))
        for doc_id in range(120)
    ]
    deduped_df = remove_repeated_passages(make_df(spark, docs), min_words=min_words)
    assert count_values(deduped_df, "doc_id", "text") == reference_line_dedup(
        docs, min_words
    )


def test_query_matches_reference_on_sample_data(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.01/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    deduped_df = deduplicated_passages(spark, str(data_dir / "sf0.01"))
    assert_remaining_words(
        deduped_df.withColumnRenamed("removed_spans", "removed"),
        list(texts.items()),
        50,
    )
    for doc_id, remaining_text, removed_chars in count_values(
        deduped_df, "doc_id", "text", "removed_chars"
    ):
        assert len(remaining_text) + removed_chars == len(texts[doc_id])


def test_window_dedup_matches_reference_on_random_input(spark):
    rng = random.Random(5)
    phrases = [prose(seed, seed % 19 + 1) for seed in range(60)] + ["la " * 30 + "la"]
    samples = (rng.choices(phrases, k=rng.randint(1, 9)) for _ in range(150))
    docs = list(
        enumerate(
            "".join(phrase + rng.choice("  \n") for phrase in sample).strip()
            for sample in samples
        )
    )
    assert_remaining_words(
        remove_repeated_passages(make_df(spark, docs), min_words=12, window_words=12),
        docs,
        12,
    )


def test_removes_embedded_and_rewrapped_duplicates_unless_shorter_than_window(spark):
    words = PASSAGE.split()
    embedded = (9100, f"né {' '.join(words[3:53]).upper()}  after")
    rewrapped = (9101, "before\n" + "\n".join(words) + " after")
    docs = [
        *make_edge_case_docs(PASSAGE),
        embedded,
        rewrapped,
        (9102, f"ahead {' '.join(words[:49])} after"),
    ]
    long_doc = docs[-4]
    expected_changes = {
        docs[4]: "",
        long_doc: long_doc[1].removesuffix("\n" + PASSAGE),
        embedded: "né after",
        rewrapped: "before\nafter",
    }
    rows = records(remove_repeated_passages(make_df(spark, docs), window_words=50))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        (d[0], expected_changes.get(d, d[1])) for d in docs
    )
    (removed_spans,) = (row["removed"] for row in rows if row["doc_id"] == embedded[0])
    assert removed_spans == [
        {
            "start": 3,
            "end": len(embedded[1]) - 5,
            "source_doc_id": 9004,
            "unit": "window",
        }
    ]


def test_dedup_within_line_keeps_first_occurrence(spark):
    passage = prose("twice", 80)
    docs = [
        (1, f"{passage} and again {passage} end"),
        (2, "ha " * 51 + "end"),
        (3, "one two three " * 40 + "end"),
    ]
    deduped_df = remove_repeated_passages(make_df(spark, docs), window_words=50)
    expected = [
        f"{passage} and again end",
        "ha " * 50 + "end",
        "one two three " * 16 + "one two end",
    ]
    assert count_values(deduped_df, "doc_id", "text") == Counter(enumerate(expected, 1))


@given(
    st.text("aé \r\n", max_size=30), st.sampled_from(["line", "paragraph"]), st.data()
)
def test_span_removal_drops_only_selected_units(text, unit, data):
    units = TextUnits(text.encode(), unit)
    indices = range(len(units.bounds))
    sources = {
        index: source for index in indices if (source := data.draw(st.integers(0, 2)))
    }
    spans = units.spans(sources)
    remaining_bytes = units.without(spans)
    removed_offsets = {
        offset for start, end, *_ in spans for offset in range(start, end)
    }
    assert remaining_bytes.decode() == "".join(
        char for offset, char in enumerate(text) if offset not in removed_offsets
    )
    assert TextUnits(remaining_bytes, unit).digests() == [
        units.digests()[index] for index in indices if index not in sources
    ]


@given(st.text("aAé¨🙂 \u3000\x1c\n", max_size=40), st.integers(1, 7))
def test_window_hashes_match_iff_normalised_words_match(text, width):
    words, (anchors, hashes) = text.split(), anchored_windows(text, width)
    windows = [
        tuple(word.lower() for word in words[start : start + width])
        for start in range(len(words) - width + 1)
    ]
    assert (
        len(set(zip(windows, anchors, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert anchored_windows(text + " é", width)[1][:-1].tolist() == hashes.tolist()
    for index, word in enumerate(words):
        ((start, end, *_),) = with_word_spans(text, [], [(index, index, None)])
        assert text[start:end].rstrip() == word


def test_paragraph_dedup_normalises_text_and_keeps_top_ranked_copy(spark):
    docs = [
        (1, "né\n\nOne ﬁne\nday\n\nend", 0.1),
        (2, "one  fine day", 0.9),
        (0, "ONE FINE DAY\r\n", None),
    ]
    docs_df = make_df(spark, docs, "doc_id bigint, text string, score double")
    rows_by_id = {
        row["doc_id"]: row
        for row in records(
            remove_repeated_passages(docs_df, "paragraph", 0, rank="-score")
        )
    }
    assert [rows_by_id[doc_id]["text"] for doc_id in range(3)] == [
        "",
        "né\n\nend",
        "one  fine day",
    ]
    assert rows_by_id[1]["removed"] == [
        {"start": 4, "end": 17, "source_doc_id": 2, "unit": "paragraph"}
    ]


def test_edge_case_rows_preserve_columns(spark):
    docs = make_edge_case_docs(PASSAGE)
    docs_df = make_df(spark, docs).selectExpr("*", "'old' AS removed")
    deduped_df = remove_repeated_passages(docs_df)
    expected_changes = {docs[4]: "", docs[-1]: docs[-1][1].removesuffix("\n" + PASSAGE)}
    assert deduped_df.columns == docs_df.columns
    assert count_values(deduped_df, "doc_id", "text") == Counter(
        (doc[0], expected_changes.get(doc, doc[1])) for doc in docs
    )


def test_preserves_invalid_utf8_bytes(spark):
    # 0xFF is intentionally invalid UTF-8.
    docs_df = spark.range(2).selectExpr(
        "id AS doc_id", f"concat(STRING(X'FF'), id, '\\n{PASSAGE}') AS text"
    )
    assert (
        remove_repeated_passages(docs_df)
        .filter("doc_id = 1")
        .selectExpr("hex(text)")
        .first()[0]
        == "FF31"
    )


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_passages(make_df(spark, []), window_words=50)) == []
