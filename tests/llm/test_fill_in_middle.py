from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from scorevigil.llm.chunks import (
    MAX_CHUNK_BYTES,
    ChunkCache,
    ChunkIndex,
    Summary,
    chunk_texts,
)
from scorevigil.llm.fill_in_middle import FimConfig, fill_in_middle, restore_text
from scorevigil.llm.queries import infilling_examples
from tests.compare import physical_plan
from tests.llm.corpora import make_df, make_edge_case_docs, prose, count_values

TOKEN_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fim_example(doc_id: int | None, text: str) -> tuple:
    tokens = TOKEN_PATTERN.findall(text)
    digest = sha256(f"42:{'' if doc_id is None else doc_id}")
    split_hash_a, split_hash_b, sample_hash, format_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 50:
        return len(tokens), "plain", None, None, text
    start, end = sorted(
        split_hash % (len(tokens) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:end], tokens[end:])
    )
    if format_hash % 100 < 80:
        return (
            len(tokens),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(tokens),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(st.text("wé🙂 \n\x0b\x1c\xa0", max_size=30), st.sets(st.integers(0, 60)))
def test_chunk_index_locates_tokens_for_any_chunk_boundaries(text, split_offsets):
    content = text.encode()
    tokens = TOKEN_PATTERN.findall(text)
    boundaries = sorted(
        {
            0,
            len(content),
            *(offset for offset in split_offsets if offset < len(content)),
        }
    )
    index = ChunkIndex(
        [Summary.of(content[start:end]) for start, end in pairwise(boundaries)]
    )
    prefixes = ["".join(tokens[:count]) for count in range(len(tokens) + 1)]
    assert index.tokens == len(tokens)
    assert list(map(index.cut_after, range(len(prefixes)))) == [
        (len(prefix.encode()), len(prefix)) for prefix in prefixes
    ]


def test_shifted_copy_hits_chunk_cache():
    passage = prose("shared", 10_000).encode()
    cache = ChunkCache()
    texts = [passage, b"", b"a new opening " + passage, b"x" * 100_000]
    original, empty, shifted, uniform = chunks = chunk_texts(texts)
    assert (
        list(map(b"".join, chunks)) == texts
        and not empty
        and max(map(len, uniform)) <= MAX_CHUNK_BYTES
    )
    for chunk in original + shifted:
        cache.summary(chunk)
    assert len(shifted) > 50 and cache.hits >= len(shifted) - 2


def test_chunk_cache_evicts_lru_entry_and_handles_hash_collisions(monkeypatch):
    cache = ChunkCache(capacity=700)
    for chunk in (b"a", b"b", b"a", b"c", b"a", b"b"):
        cache.summary(chunk)
    assert (cache.hits, cache.misses) == (2, 4)
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", len)
    assert [
        cache.summary(chunk).inner_ends for chunk in (b"a b c", b"abcde", b"a b c")
    ] == [2, 0, 2]


def test_edge_case_rows_match_reference_and_round_trip(spark):
    rng = random.Random(13)
    fragments = [
        "<",
        "<S",
        "P>",
        ">",
        "M",
        " ",
        "  \t",
        "\r\n",
        "é",
        "🙂",
        "\x00",
        " ",
        "word",
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.choice([1, 4, 30]))))
        for doc_id in range(-200, 200)
    ]
    docs += [
        (doc_id, " 漢字\n🙂 " * 9000) for doc_id in range(200, 210)
    ] + make_edge_case_docs(prose("odd", 300))
    docs_df = make_df(spark, docs).selectExpr("*", "1 AS form", "2 AS draws")
    result_df = fill_in_middle(docs_df)
    assert result_df.columns == [
        *docs_df.drop("text").columns,
        "n_tokens",
        "prefix_chars",
        "middle_chars",
        "output",
    ]
    result_df = result_df.selectExpr(
        "*", f"{restore_text('output', 'form')} AS restored"
    )
    expected = Counter(
        (doc_id, *reference_fim_example(doc_id, text or ""), text or "")
        for doc_id, text in docs
    )
    assert (
        count_values(
            result_df,
            "doc_id",
            "n_tokens",
            "form",
            "prefix_chars",
            "middle_chars",
            "output",
            "restored",
        )
        == expected
    )
    assert {example[2] for example in expected} == {"plain", "psm", "spm"}


def test_custom_sentinels_and_rates(spark):
    config = FimConfig(
        seed=7,
        percent=100,
        suffix_first_percent=0,
        sentinels=("<|pre|>", "<|suf|>", "<|it's|>"),
    )
    docs = [(doc_id, f"<P> {prose(doc_id, 20)}") for doc_id in range(20)]
    result_df = fill_in_middle(make_df(spark, docs), config)
    result_df = result_df.selectExpr(
        "doc_id", f"{restore_text('output', 'form', config)} AS text", "form"
    )
    assert count_values(result_df, *result_df.columns) == Counter(
        (*doc, "psm") for doc in docs
    )
    for sentinels in [("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("|P|", "|S|", "|M|")]:
        with pytest.raises(ValueError, match="sentinels"):
            FimConfig(sentinels=sentinels)


def test_query_matches_reference_without_shuffle(spark, data_dir):
    expected = Counter()
    for doc in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist():
        *metadata, output = reference_fim_example(doc["doc_id"], doc["text"])
        expected[doc["doc_id"], *metadata, sha256(output), sha256(doc["text"])] += 1
    result_df = infilling_examples(spark, str(data_dir / "sf0.01"))
    assert result_df.columns == [
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    ]
    assert count_values(result_df, *result_df.columns) == expected
    assert "Exchange" not in physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(make_df(spark, [])).collect() == []
