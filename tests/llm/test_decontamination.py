from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from scorevigil.crosscheck import load_statement
from scorevigil.llm import decontamination
from scorevigil.llm.decontamination import MatchConfig, benchmark_overlap, decontaminate
from scorevigil.llm.queries import benchmark_contamination
from tests.compare import assert_same_rows, records
from tests.llm.corpora import (
    make_df,
    make_edge_case_docs,
    prose,
    count_values,
    words_of,
)

ITEM_SCHEMA = "item_id bigint, text string"
LEAKED_TEXT = prose("leak", 14)


def brute_force_overlap(
    text: str | None, items: list[tuple], matching: MatchConfig
) -> tuple:
    """Return the word count, matched word count and positions, and item IDs by comparing all pairs of windows."""
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words_of(item)
        window_size = min(len(item), matching.window_words)
        shingle_size = min(window_size, matching.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item) - window_size + 1 if item else 0):
            for start in range(len(words) - window_size + 1):
                doc_span, item_span = (
                    words[start : start + window_size],
                    item[item_start : item_start + window_size],
                )
                match_count = sum(
                    doc_span[i : i + shingle_size] == item_span[i : i + shingle_size]
                    for i in offsets
                )
                if match_count >= math.ceil(matching.containment * len(offsets)):
                    matched_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_ids - {None})),
    )


def collect_overlap(spark, docs, items, matching=MatchConfig()) -> Counter:
    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            tuple(
                position
                for span in row["spans"]
                for position in range(span["start"], span["end"])
            ),
            tuple(row["item_ids"]),
        )
        for row in records(
            benchmark_overlap(
                make_df(spark, docs), make_df(spark, items, ITEM_SCHEMA), matching
            )
        )
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(8, 2, 0.7)])
@pytest.mark.parametrize("filter_bytes", [8, decontamination.MAX_FILTER_BYTES])
def test_overlap_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, matching, filter_bytes
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", filter_bytes)
    rng = random.Random(3)

    def random_text(word_count):
        vocabulary = ["a", "A,", "b", "longer-than-8", "longerthan8", "longerthan9"]
        return " ".join(rng.choices(vocabulary, [9, 3, 9, 1, 1, 1], k=word_count))

    docs = [(doc_id, random_text(rng.randint(0, 60))) for doc_id in range(80)]
    items = [
        (item_id, random_text(word_count))
        for item_id, word_count in enumerate([6, 9, 10, 11, 15, 25])
    ]
    items += [
        (10, "longerthan8"),
        (11, "8 b a"),
        (None, "b b b b b"),
        (12, None),
        (13, "..."),
    ]
    items += [items[3], (14, items[3][1])]
    expected = Counter(
        (doc_id, *brute_force_overlap(text, items, matching)) for doc_id, text in docs
    )
    assert collect_overlap(spark, docs, items, matching) == expected


def test_contamination_threshold_is_ten_words(spark):
    words = LEAKED_TEXT.split()
    docs = [
        (1, " ".join(words[:9])),
        (2, " ".join(words[9:])),
        (3, "Then: " + ",\n".join(words[2:12]).upper() + " end"),
    ]
    expected = [
        (1, 9, 0, (), ()),
        (2, 5, 0, (), ()),
        (3, 12, 10, tuple(range(1, 11)), (7,)),
    ]
    assert collect_overlap(spark, docs, [(7, LEAKED_TEXT)]) == Counter(expected)


def test_edge_case_rows_are_dropped_only_if_contaminated(spark):
    docs_df = make_df(spark, make_edge_case_docs(LEAKED_TEXT))
    clean_df = decontaminate(docs_df, make_df(spark, [(1, LEAKED_TEXT)], ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert count_values(clean_df, "doc_id", "text") == Counter(
        doc
        for doc in make_edge_case_docs(LEAKED_TEXT)
        if LEAKED_TEXT not in (doc[1] or "")
    )


def test_items_sharing_a_prompt_are_split_across_rows_and_all_reported(
    spark, monkeypatch
):
    tables, original_store = {}, decontamination.store
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda df, name: tables.setdefault(name, original_store(df, name)),
    )
    monkeypatch.setattr(decontamination, "ITEMS_PER_ROW", 50)
    items = [(item_id, f"{LEAKED_TEXT} question{item_id}") for item_id in range(1000)]
    actual = collect_overlap(spark, [(1, LEAKED_TEXT), (2, "clean")], items)
    assert actual == Counter(
        [(1, 14, 14, tuple(range(14)), tuple(range(1000))), (2, 1, 0, (), ())]
    )
    assert tables["window-items"].selectExpr("max(size(item_ids))").first()[0] < 100


def test_query_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    make_df(spark, [(1, LEAKED_TEXT), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(
        spark, [(9, LEAKED_TEXT), (100, LEAKED_TEXT), (10, LEAKED_TEXT)], ITEM_SCHEMA
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = [
        (1, 3, sha256(b"10,100,9").hexdigest()),
        (2, 0, sha256(b"").hexdigest()),
    ]
    result_df = benchmark_contamination(spark, str(tmp_path))
    assert count_values(result_df, "doc_id", "n_items", "items_sha256") == Counter(
        expected
    )


def test_empty_tables(spark):
    assert collect_overlap(spark, [], [(1, LEAKED_TEXT)]) == Counter()
    assert collect_overlap(spark, [(1, LEAKED_TEXT), (None, None)], []) == Counter(
        [(1, 14, 0, (), ()), (None, 0, 0, (), ())]
    )


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/sf0.001/{table}.parquet").create_view(table)
        expected = conn.sql(load_statement("benchmark_contamination")).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        benchmark_contamination(spark, str(data_dir / "sf0.001")), expected
    )
