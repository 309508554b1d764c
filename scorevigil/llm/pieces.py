"""Extract text pieces that may contain a duplicate window, with a partition key (``home``) shared by equal windows.

Equal windows always have the same anchor, so windows whose anchor occurs once are pruned. The remaining spans get a
partition key that depends only on their anchor, and adjacent spans with the same key are merged into one piece.
Anchors only determine partitioning: a hash collision costs time but never changes the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from scorevigil.functions.sql import named_columns
from scorevigil.llm.corpus import map_texts, iter_text_blocks
from scorevigil.llm.salting import salted_join, split_by_bloom_filter
from scorevigil.llm.stretches import find_anchor_spans
from scorevigil.storage import store

# Longer texts are processed in segments of this many windows, which bounds the size of intermediate rows and arrays.
SEGMENT_BYTES = 1 << 18
# An anchor's partition key is its region in its first text, so that a copied passage is shuffled as one piece.
REGION_BYTES = 4096
# More frequent anchors are their own partition key. Their spans stay unmerged and are deduplicated before the shuffle.
MAX_RARE_ANCHOR_SITES = 64
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

_REGION_BITS = (SEGMENT_BYTES // REGION_BYTES).bit_length()
_PIECES_SCHEMA = pa.schema(
    {
        "home": pa.int64(),
        "digest": pa.binary(),
        "text": pa.binary(),
        "times": pa.int32(),
        "places": SPANS_TYPE,
    }
)


def shared_pieces(texts: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Return the pieces covering all windows with a repeated anchor, with their count in each text (``times``).

    ``texts`` has a ``key``, the ``text`` of at most one segment as bytes, and the number of ``copies`` it represents.
    Each entry in a piece's ``places`` holds the first and last start offset of a run of overlapping occurrences.
    """
    texts = texts.selectExpr("*", f"xxhash64(key) >> {_REGION_BITS} AS holder")
    count_anchors = partial(_count_anchors_by_region, width, anchor_bytes)
    counts_schema = "anchor bigint, region int, times int"
    sites_df = map_texts(
        texts.select("holder", "copies", "text"),
        count_anchors,
        counts_schema,
        SEGMENT_BYTES,
    )
    sites_df = sites_df.selectExpr(
        "anchor",
        f"(holder << {_REGION_BITS}) + region AS site",
        "copies * times AS times",
    )
    sites_df = store(sites_df, "anchor-sites")
    partition_key_expr = (
        f"IF(sum(times) > {MAX_RARE_ANCHOR_SITES}, anchor, min(site))"
        if anchor_bytes < width
        else "anchor"
    )
    anchor_counts_df = sites_df.groupBy("anchor").agg(
        *named_columns(home=partition_key_expr, sites="count(*)", times="sum(times)")
    )
    shared_anchors_df = store(
        anchor_counts_df.where("times > 1").drop("times"), "shared-anchors"
    )
    routed_df = salted_join(
        sites_df.drop("times"), shared_anchors_df, ["anchor"], "sites"
    )
    grouped_by_text = routed_df.groupBy(
        *named_columns(holder=f"site >> {_REGION_BITS}")
    )
    routes_df = store(
        grouped_by_text.agg(*named_columns(routes="collect_set(struct(anchor, home))")),
        "routes",
    )

    candidates_df = (
        split_by_bloom_filter(texts, routes_df, "holder")[0]
        .join(routes_df, "holder")
        .drop("holder")
    )
    schema = StructType(
        [*texts.select("key", "copies").schema, *from_arrow_schema(_PIECES_SCHEMA)]
    )
    return candidates_df.mapInArrow(
        partial(_split_into_pieces, width, anchor_bytes), schema
    )


def _count_anchors_by_region(width: int, anchor_bytes: int, texts: list[bytes]) -> dict:
    """Count the occurrences (``times``) of each anchor in each region of each text."""
    rows, anchors, starts, _ = find_anchor_spans(texts, width, anchor_bytes)
    occurrences = pa.table(
        {"row": rows, "anchor": anchors, "region": starts // REGION_BYTES}
    )
    counts = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return {name: counts[name].to_numpy() for name in occurrences.column_names} | {
        "times": counts["count_all"].to_numpy()
    }


def _split_into_pieces(
    width: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        block for batch in batches for block in iter_text_blocks(batch, SEGMENT_BYTES)
    ):
        texts = block["text"].to_pylist()
        routes = block["routes"].flatten()
        rows, anchors, starts, ends = find_anchor_spans(texts, width, anchor_bytes)
        route_indices = pc.index_in(anchors, routes.field("anchor"))
        partition_keys = routes.field("home").take(route_indices.drop_null()).to_numpy()
        rows, anchors, starts, ends = (
            values[np.asarray(route_indices.is_valid())]
            for values in (rows, anchors, starts, ends)
        )

        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (
            starts[1:] + width - 1 != ends[:-1]
        )
        is_boundary[1:-1] |= (partition_keys[1:] != partition_keys[:-1]) | (
            partition_keys[1:] == anchors[1:]
        )
        first_span_values = (
            values[is_boundary[:-1]].tolist()
            for values in (rows, partition_keys, starts)
        )
        starts_by_piece = defaultdict(list)
        for row, partition_key, start, end in zip(
            *first_span_values, ends[is_boundary[1:]].tolist()
        ):
            starts_by_piece[row, partition_key, texts[row][start:end]].append(start)
        if starts_by_piece:
            rows, partition_keys, contents = zip(*starts_by_piece)
            digests = list(map(xxhash.xxh3_128_digest, contents))
            counts = list(map(len, starts_by_piece.values()))
            piece_columns = [
                partition_keys,
                digests,
                contents,
                counts,
                list(
                    map(
                        _merge_overlapping_occurrences,
                        starts_by_piece.values(),
                        map(len, contents),
                    )
                ),
            ]
            passthrough = block.select(["key", "copies"]).take(list(rows))
            columns = [
                *passthrough.columns,
                *map(pa.array, piece_columns, _PIECES_SCHEMA.types),
            ]
            yield pa.record_batch(
                columns, [*passthrough.schema.names, *_PIECES_SCHEMA.names]
            )


def _merge_overlapping_occurrences(
    starts: list[int], length: int
) -> list[tuple[int, int]]:
    """Return the first and last start of each run of overlapping occurrences, so a periodic text yields one pair."""
    runs = []
    for start in starts:
        runs.append(
            (runs.pop()[0] if runs and start - runs[-1][1] <= length else start, start)
        )
    return runs
