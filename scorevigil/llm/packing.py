"""Bin-pack tokenized documents into training sequences, without splitting documents that fit in one sequence."""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from scorevigil.functions.sql import named_columns
from scorevigil.llm.bins import pack_best_fit, consolidate_bins
from scorevigil.llm.corpus import map_texts
from scorevigil.llm.tokens import Encoder, load_encoder
from scorevigil.storage import snapshot

GROUP_PIECES = 8192
_ID_TYPE = np.dtype("<u4")


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result into pieces only if it exceeds ``capacity``.

    All pieces except the first are full. Returns ``doc_id``, ``piece`` (0-based), ``start`` (the token offset in the
    document), ``length`` and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only
    ``end_id``. ``doc_id`` is just passed through, so duplicate rows and rows with a null id also produce pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenize_fn = partial(
        _tokenize_and_split, load_encoder(tokenizer_file), capacity, end_id
    )
    schema = "piece int, start bigint, length bigint, ids binary"
    return map_texts(docs.select("doc_id", "text"), tokenize_fn, schema)


def pack_pieces(
    pieces_df: DataFrame, capacity: int, group_size: int = GROUP_PIECES
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` in it, contiguous from 0.

    Rows are randomly partitioned into groups of about ``group_size``, regardless of their values. Each group is
    packed by best fit and refined by local search, so each group may end with a partially filled sequence.
    All columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError``
    if a length is null or not between 1 and ``capacity``.
    """
    keyed_df = pieces_df.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS original",
        "BIGINT(length) AS length",
        "xxhash64(monotonically_increasing_id()) AS lot",
    )
    keyed_df = snapshot(keyed_df)
    total_count, valid_count = keyed_df.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length between 1 and {capacity}"
        )
    num_groups = max(math.ceil(total_count / group_size), 1)

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(capacity, num_groups, group)

    schema = StructType(
        [
            keyed_df.schema["original"],
            *StructType.fromDDL("sequence_id bigint, offset bigint"),
        ]
    )
    packed_df = (
        keyed_df.withColumn("group", pmod("lot", lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack, schema)
    )
    return packed_df.select("original.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build one row per sequence with its ``length``, ``ids`` and ``pieces``, the boundaries for attention masking."""
    sorted_parts_expr = (
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids)))"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(*named_columns(length="sum(length)", parts=sorted_parts_expr))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts, BINARY(''), (so_far, part) -> concat(so_far, part.ids)) AS ids",
            "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.piece)) AS pieces",
        )
    )


def _tokenize_and_split(
    encoder: Encoder, capacity: int, end_id: int, texts: list[bytes]
) -> dict:
    ids, ends = encoder.encode(texts)
    ids = np.insert(ids, ends, end_id).astype(_ID_TYPE, copy=False)
    token_counts = np.diff(ends, prepend=0) + 1
    piece_counts = -(-token_counts // capacity)
    rows = np.repeat(np.arange(len(texts)), piece_counts)
    piece_indices = (
        np.arange(len(rows)) - (np.cumsum(piece_counts) - piece_counts)[rows]
    )
    piece_ends = (
        token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(piece_ends, capacity)
    byte_offsets = np.append(0, np.cumsum(lengths)) * _ID_TYPE.itemsize
    piece_tokens = pa.Array.from_buffers(
        pa.large_binary(),
        len(rows),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    return {
        "row": rows,
        "piece": piece_indices,
        "start": piece_ends - lengths,
        "length": lengths,
        "ids": piece_tokens,
    }


def _pack_group(capacity: int, num_groups: int, group: pa.Table) -> pa.Table:
    """Bin-pack the lengths, then assign each resulting slot to a row of the same length."""
    bins = consolidate_bins(
        pack_best_fit(group["length"].to_pylist(), capacity), capacity
    )
    slots = sorted(
        (length, bin_index, end - length)
        for bin_index, lengths in enumerate(bins)
        for length, end in zip(lengths, accumulate(lengths))
    )
    _, bin_indices, offsets = np.array(slots).T
    sorted_group = group.sort_by([("length", "ascending"), ("lot", "ascending")])
    sequence_ids = bin_indices * num_groups + group["group"][0].as_py()
    return pa.table(
        {
            "original": sorted_group["original"],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )
