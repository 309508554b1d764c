from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from scorevigil.llm.queries import balanced_shards
from scorevigil.llm.sharding import assign_shards, write_shards
from tests.compare import physical_plan, records
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_df,
    make_edge_case_docs,
    count_values,
)


def reference_shard_layout(
    sizes: list[int], num_shards: int
) -> list[tuple[int, int, int]]:
    """Return the expected (shard, slot, byte offset) for each row size."""
    layout = []
    global_offset = 0
    total_bytes = sum(sizes)
    shard_rows = Counter()
    shard_bytes = Counter()
    for size in sizes:
        shard = (2 * global_offset + size) * num_shards // (2 * total_bytes)
        layout.append((shard, shard_rows[shard], shard_bytes[shard]))
        global_offset, shard_rows[shard], shard_bytes[shard] = (
            global_offset + size,
            shard_rows[shard] + 1,
            shard_bytes[shard] + size,
        )
    return layout


def test_query_matches_reference_on_sample_data(spark, data_dir):
    docs = (
        pq.read_table(data_dir / "sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    texts = [doc["text"].encode() for doc in docs]
    sharded_df = balanced_shards(spark, str(data_dir / "sf0.01"))
    expected = [
        (
            doc["doc_id"],
            len(text) + 16,
            zlib.crc32(text),
            "bytes",
            shard,
            slot,
            None,
            offset,
        )
        for doc, text, (shard, slot, offset) in zip(
            docs, texts, reference_shard_layout([len(text) + 16 for text in texts], 40)
        )
    ]
    assert count_values(sharded_df, *sharded_df.columns) == Counter(expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(sharded_df)
    )


def test_duplicate_and_null_keys_are_distributed_across_shards(spark):
    keys = sorted(random.Random(1).choices([3, 3, 3, 5, 8], k=600)) + [None] * 300
    sharded_df = assign_shards(
        make_df(spark, [(key, "abc") for key in keys]), 9, "octet_length(text)"
    )
    expected = Counter(
        (key, *position)
        for key, position in zip(keys, reference_shard_layout([3] * 900, 9))
    )
    assert (
        count_values(sharded_df, "doc_id", "shard", "slot", "byte_offset") == expected
    )


def test_edge_case_rows_preserve_columns_and_get_contiguous_slots(spark):
    docs_df = make_df(spark, make_edge_case_docs("some text")).selectExpr(
        "*", "'old' AS shard", "0 AS size", "0 AS place", "0 AS part"
    )
    sharded_df = assign_shards(docs_df, 4, "octet_length(text)")
    assert count_values(
        sharded_df, "doc_id", "text", "size", *CONFLICTING_COLUMNS
    ) == count_values(docs_df, "doc_id", "text", "size", *CONFLICTING_COLUMNS)
    slots = count_values(sharded_df, "shard", "slot")
    assert set(slots.values()) == {1} and all(
        slot == 0 or (shard, slot - 1) in slots for shard, slot in slots
    )


def test_sizes_near_int64_max_do_not_overflow(spark):
    sharded_df = assign_shards(spark.range(4).toDF("doc_id"), 100_000, str(2**59))
    assert sorted(count_values(sharded_df, "shard")) == [
        (12_500,),
        (37_500,),
        (62_500,),
        (87_500,),
    ]


def test_write_shards_preserves_row_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 3, "1"), f"{tmp_path}/out"
    )
    files = sorted((tmp_path / "out/shard=1").glob("*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(100, 200))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert records(assign_shards(make_df(spark, []), 3, "1")) == []
    with pytest.raises(ValueError):
        assign_shards(make_df(spark, []), 0, "1")
