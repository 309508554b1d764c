"""Exact byte-level substring deduplication (Lee et al., 2022) by merging suffix orders.

The suffix array of a large corpus does not fit on one machine, so the work is partitioned. Texts are split into chunks
such that all occurrences of a window share a partition key, ``home``, and these keys are hashed into small buckets.
Each shard of a bucket gets its own Burrows-Wheeler transform (BWT). The bucket's BWTs are then merged, and duplicates
are the intervals of the merged suffix order whose common prefix covers a full window.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, arrow_udf, col, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from scorevigil.functions.sql import named_columns
from scorevigil.llm.burrows_wheeler import MAX_SHARD_SYMBOLS, BwtMerge, transform
from scorevigil.llm.corpus import (
    DOC_KEY,
    TEXT_BYTES,
    with_pushdown_barrier,
    iter_text_blocks,
    wrap_with_doc_key,
)
from scorevigil.llm.pieces import SEGMENT_BYTES, SPANS_TYPE, shared_pieces
from scorevigil.llm.salting import salted_join, split_by_bloom_filter
from scorevigil.session import get_shuffle_partitions
from scorevigil.storage import store

BUCKET_BYTES = 1 << 18
SHARDS_PER_BUCKET = 4

_BUCKETS_PER_TASK = 16
_SHARD_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "transform": pa.binary(),
        "digests": pa.list_(pa.binary()),
        "copies": pa.list_(pa.int64()),
    }
)
_REPEATS_SCHEMA = pa.schema(
    {"digest": pa.binary(), "copies": pa.int64(), "spans": SPANS_TYPE}
)
_REMOVAL_RESULT_TYPE = pa.struct([("kept", pa.binary()), ("removed", SPANS_TYPE)])


def remove_repeated_bytes(
    docs: DataFrame, width: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that occurs more than once in the UTF-8 texts.

    All occurrences are removed, including the first. They may overlap or be in the same text, but never span two texts.
    Each row is a separate text, so repeated rows are duplicates. Null texts are treated as empty, and texts shorter
    than ``width`` bytes are kept whole.

    Returns all input rows and columns. ``kept`` holds the remaining bytes, and ``removed`` the maximal removed spans as
    ``start`` and ``end`` offsets in the original bytes; both overwrite existing columns with those names. ``text`` is
    ``kept`` decoded as UTF-8, with U+FFFD where a removal split a character.

    Each task merges about ``bucket_bytes`` of text at a time and needs roughly 100 times that much memory.
    """
    if min(width, bucket_bytes) < 1:
        raise ValueError("width and bucket_bytes must be at least 1")
    texts = docs.selectExpr(DOC_KEY, f"{TEXT_BYTES} AS text").where(
        f"length(text) >= {width}"
    )
    segments = texts.selectExpr(
        "*", f"explode(sequence(0, length(text) - {width}, {SEGMENT_BYTES})) AS at"
    ).selectExpr(
        "struct(doc_key, at) AS key",
        "1L AS copies",
        f"substring(text, at + 1, {SEGMENT_BYTES + width - 1}) AS text",
    )
    absolute_spans = "transform(spans, span -> struct(key.at + span.start AS start, key.at + span.end AS end))"
    by_document = _find_repeats(
        segments, width, (width + 2) // 3, bucket_bytes
    ).groupBy("key.doc_key")
    repeats = store(
        by_document.agg(
            *named_columns(spans=f"flatten(collect_list({absolute_spans}))")
        ),
        "repeated-spans",
    )

    candidates, unmatched = split_by_bloom_filter(
        wrap_with_doc_key(docs), repeats, "doc_key"
    )
    content = expr("BINARY(coalesce(STRING(original.text), ''))")
    removal_result = arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        content, "spans"
    )
    unchanged = struct(
        content.alias("kept"),
        array().cast(from_arrow_type(SPANS_TYPE)).alias("removed"),
    )
    deduplicated = candidates.join(repeats, "doc_key", "left").select(
        "original", with_pushdown_barrier(removal_result).alias("cut")
    )
    output_row = col("original").withField(
        "text", expr("make_valid_utf8(STRING(cut.kept))")
    )
    output_row = output_row.withField("kept", col("cut.kept")).withField(
        "removed", col("cut.removed")
    )
    return (
        deduplicated.union(unmatched.select("original", unchanged))
        .select(output_row.alias("changed"))
        .select("changed.*")
    )


def _find_repeats(
    texts: DataFrame, width: int, anchor_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return ``key``, ``copies`` and the repeated ``spans`` of each text that has any. A text counts ``copies`` times.

    Chunks of a hot partition key that would overflow its bucket are treated as texts and split recursively with longer
    anchors. Recursion ends at the latest when the anchor covers the full window, leaving one chunk per key.
    """
    chunks = store(shared_pieces(texts, width, anchor_bytes), "pieces")
    distinct_chunks = chunks.groupBy("home", "digest", "text").agg(
        *named_columns(copies="sum(copies * times)")
    )
    distinct_chunks = store(distinct_chunks, "distinct-pieces")
    max_key_bytes = 2 * bucket_bytes if anchor_bytes < width else "NULL"
    key_stats = distinct_chunks.groupBy("home").agg(
        *named_columns(load="sum(length(text))", members="count(*)")
    )
    key_stats = store(
        key_stats.selectExpr("*", f"(load > {max_key_bytes}) IS TRUE AS crowded"),
        "home-loads",
    )
    total_bytes, num_hot_keys = key_stats.selectExpr(
        "coalesce(sum(IF(crowded, 0, load)), 0)", "count_if(crowded)"
    ).first()

    results = []
    if num_hot_keys:
        flagged = salted_join(
            distinct_chunks, key_stats.where("crowded"), ["home"], "members", "left"
        )
        flagged = store(
            flagged.select(*distinct_chunks.columns, "crowded"), "marked-pieces"
        )
        hot_key_chunks = flagged.where("crowded").selectExpr(
            "digest AS key", "copies", "text"
        )
        results.append(
            _find_repeats(
                hot_key_chunks,
                width,
                width - (width - anchor_bytes) // 12,
                bucket_bytes,
            )
        )
        distinct_chunks = flagged.where("crowded IS NULL")
    results.append(
        _transform_and_merge(distinct_chunks, width, total_bytes // bucket_bytes + 1)
    )

    stored = (
        store(rows.toDF("digest", "demand", "spans"), "repeated-pieces")
        for rows in results
    )
    repeats = reduce(DataFrame.union, stored)
    joined = salted_join(
        chunks.select("key", "copies", "digest", "places"),
        repeats,
        ["digest"],
        "demand",
    )
    shifted_spans = "transform(spans, span -> struct(at.start + span.start AS start, at.end + span.end AS end))"
    collected_spans = (
        f"flatten(collect_set(flatten(transform(places, at -> {shifted_spans}))))"
    )
    return joined.groupBy("key", "copies").agg(*named_columns(spans=collected_spans))


def _transform_and_merge(pieces: DataFrame, width: int, buckets: int) -> DataFrame:
    """Compute the shards' BWTs in parallel, then merge them per bucket."""
    num_tasks = max(
        get_shuffle_partitions(pieces.sparkSession), buckets // _BUCKETS_PER_TASK
    )

    def group_round_robin(rows: DataFrame, id_col: str) -> GroupedData:
        # There are few groups and each is expensive, so hash partitioning would overload some tasks and idle others.
        partitioned = rows.selectExpr(
            "*", f"INT({id_col} % {num_tasks}) AS task"
        ).repartitionById(num_tasks, "task")
        return partitioned.groupBy("task", id_col)

    def merge(bucket: pa.Table) -> pa.Table:
        return _find_repeated_spans(width, bucket)

    bucketed = pieces.selectExpr(
        f"pmod(xxhash64(home), {buckets}) AS bucket", "digest", "copies", "text"
    )
    shard_expr = f"{SHARDS_PER_BUCKET} * bucket + pmod(xxhash64(digest), {SHARDS_PER_BUCKET}) AS shard"
    shards = group_round_robin(bucketed.selectExpr("*", shard_expr), "shard")
    transforms = shards.applyInArrow(_transform_shard, from_arrow_schema(_SHARD_SCHEMA))
    return group_round_robin(transforms, "bucket").applyInArrow(
        merge, from_arrow_schema(_REPEATS_SCHEMA)
    )


def _transform_shard(pieces: pa.Table) -> pa.Table:
    """Compute a shard's BWT, or several if the shard exceeds the size limit for one transform."""
    shards = [
        {
            "bucket": block["bucket"][0].as_py(),
            "transform": transform(block["text"].to_pylist()).tobytes(),
            "digests": block["digest"].to_pylist(),
            "copies": block["copies"].to_pylist(),
        }
        for block in iter_text_blocks(pieces, MAX_SHARD_SYMBOLS // 4)
    ]
    return pa.Table.from_pylist(shards, _SHARD_SCHEMA)


def _find_repeated_spans(width: int, shards: pa.Table) -> pa.Table:
    """Find repeated spans per chunk. A suffix starts a repeat if its merged interval has multiple corpus occurrences."""
    merge = BwtMerge(
        [
            np.frombuffer(symbols, np.uint16)
            for symbols in shards["transform"].to_pylist()
        ],
        width,
    )
    digests = pc.list_flatten(shards["digests"])
    copies = pc.list_flatten(shards["copies"]).to_numpy()
    chunk_ids, offsets, intervals = merge.windows()
    is_repeated = np.bincount(intervals, copies[chunk_ids])[intervals] > 1
    starts = chunk_ids[is_repeated] << 32 | offsets[is_repeated]
    starts, ends = _merge_spans(starts, starts + width)
    matched_ids, list_offsets = np.unique(starts >> 32, return_index=True)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(
        np.append(list_offsets, len(starts)).astype(np.int32), spans
    )
    return pa.table(
        [digests.take(matched_ids), copies[matched_ids], span_lists],
        schema=_REPEATS_SCHEMA,
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, text_spans in zip(texts.to_pylist(), spans):
        bounds = (
            _merge_spans(*map(np.asarray, text_spans.values.flatten()))
            if text_spans.is_valid
            else np.empty((2, 0))
        )
        starts, ends = (values.tolist() for values in bounds)
        remaining_bytes = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        results.append((remaining_bytes, list(zip(starts, ends))))
    return pa.array(results, _REMOVAL_RESULT_TYPE)
