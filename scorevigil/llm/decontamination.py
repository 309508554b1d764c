"""Benchmark decontamination using a set containment join with prefix filtering.

Benchmark items are split into sliding *windows* of words. Each window is a set of (shingle, offset) pairs, and
it matches any document span of the same length that meets the containment threshold for that set.

1. Scan the texts once, keeping the shingles that may be in the benchmark along with their surrounding words.
2. Sort each window's shingles by ascending corpus frequency. If ``needed`` of its ``n`` shingles must match, at
   least one of the ``n - needed + 1`` rarest must match, so only this prefix is joined to the document shingles.
3. Prune candidates with length and positional filters, then verify the rest against the actual words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from scorevigil.functions.sql import named_columns
from scorevigil.llm.corpus import DOC_KEY, drop_documents, map_texts
from scorevigil.llm.salting import salted_join
from scorevigil.llm.words import Words, mix64, shingle_hashes
from scorevigil.storage import snapshot, store

ITEMS_PER_ROW = 1024
MAX_FILTER_BYTES = 32 << 20
_BLOOM_NUM_HASHES = 4


@dataclass(frozen=True)
class MatchConfig:
    """Window matching settings. A ``containment`` of 1 requires an exact match; lower values allow substitutions."""

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError("shingle_words must lie between 1 and window_words")
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find occurrences of windows from ``benchmark`` (``item_id``, ``text``) in each row of ``docs``.

    Returns ``doc_key``, ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a match), ``spans`` (those
    words as zero-based, half-open ``start``/``end`` ranges) and the sorted ``item_ids`` of the matched windows.

    An item shorter than the window size forms a single window. Null and empty texts have no words and never match.
    Duplicate items count once. Items with a null id still produce matches but are omitted from ``item_ids``.
    """
    raw_windows = map_texts(
        benchmark.select("item_id", "text"),
        partial(_extract_windows, matching),
        "window binary",
    )
    item_windows = store(raw_windows.distinct(), "window-owners")
    windows = store(
        item_windows.groupBy("window").agg(*named_columns(n_owners="count(*)")),
        "benchmark-windows",
    )
    scan_fn = partial(
        _scan_shingles, matching, _build_shingle_filter(windows, matching)
    )
    schema = "n_words bigint, position bigint, shingle binary, context binary, lead int, before int, after int"
    scanned = snapshot(map_texts(docs.selectExpr(DOC_KEY, "text"), scan_fn, schema))
    shingles = scanned.filter("shingle IS NOT NULL")
    prefixes = store(
        _select_prefix_shingles(windows, shingles, matching), "window-prefixes"
    )
    occurrences = store(
        _verified(salted_join(shingles, prefixes, ["shingle"], "frequency")),
        "window-occurrences",
    )
    overlap = store(
        _aggregate_by_document(
            occurrences, _build_item_lists(occurrences, windows, item_windows)
        ),
        "benchmark-overlap",
    )
    return (
        scanned.filter("shingle IS NULL")
        .join(overlap, "doc_key", "left")
        .selectExpr(
            "doc_key",
            "doc_key.doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark window, preserving all columns."""
    return drop_documents(
        docs, benchmark_overlap(docs, benchmark, matching), "n_hit > 0"
    )


def _extract_windows(matching: MatchConfig, texts: list[bytes]) -> dict:
    words = Words.of(texts)
    rows = words.rows()
    starts = np.arange(len(rows))
    ends = starts + np.minimum(words.counts, matching.window_words)[rows]
    in_bounds = ends <= words.bounds[rows + 1]
    return {
        "row": rows[in_bounds],
        "window": words.phrases(starts[in_bounds], ends[in_bounds]),
    }


def _build_shingle_filter(windows: DataFrame, matching: MatchConfig) -> Broadcast:
    """Broadcast the benchmark's shingle widths and a Bloom filter of its shingles, capped at ``MAX_FILTER_BYTES``.

    An oversized benchmark only raises the false positive rate; the downstream join is still exact.
    """
    width_expr = f"least(size(split(STRING(window), ' ')), {matching.shingle_words})"
    window_count, widths = windows.selectExpr(
        "count(*)", f"collect_set({width_expr})"
    ).first()
    cells = np.zeros(
        min(1 << (4 * window_count).bit_length(), MAX_FILTER_BYTES // 8), np.uint64
    )
    bloom_fn = partial(_compute_bloom_bits, matching.shingle_words, len(cells))
    bloom_bits = map_texts(
        windows.selectExpr("window AS text"), bloom_fn, "cell int, bits bigint"
    )
    merged = (
        bloom_bits.groupBy("cell").agg(*named_columns(bits="bit_or(bits)")).toArrow()
    )
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return windows.sparkSession.sparkContext.broadcast((widths, cells))


def _compute_bloom_bits(
    shingle_words: int, cell_count: int, windows: list[bytes]
) -> dict:
    words = Words.of(windows)
    rows = words.rows()
    word_hashes = words.rough_hashes()
    widths = np.minimum(words.counts, shingle_words)[rows]
    in_bounds = np.arange(len(rows)) + widths <= words.bounds[rows + 1]
    hashes = np.concatenate(
        [
            shingle_hashes(word_hashes, width)[
                np.flatnonzero(in_bounds & (widths == width))
            ]
            for width in np.unique(widths)
        ]
    )
    cells, bits = zip(
        *(
            _bloom_position(np.unique(hashes), seed, cell_count)
            for seed in range(_BLOOM_NUM_HASHES)
        )
    )
    return {"cell": np.concatenate(cells), "bits": np.concatenate(bits).view(np.int64)}


def _bloom_position(
    hashes: np.ndarray, seed: int, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell indices and bit masks for one of the Bloom filter's hash functions."""
    mixed = mix64(hashes + np.uint64(seed))
    return (mixed & np.uint64(cell_count - 1)).view(np.int64), np.uint64(1) << (
        mixed >> np.uint64(58)
    )


def _scan_shingles(
    matching: MatchConfig, shingle_filter: Broadcast, texts: list[bytes]
) -> dict:
    """Emit one row with a null shingle per text, plus one row per shingle that passes the Bloom filter."""
    widths, cells = shingle_filter.value
    words = Words.of(texts)
    word_hashes = words.rough_hashes()
    tables = [pa.table({"row": np.arange(len(texts)), "n_words": words.counts})]
    for width in widths or [matching.shingle_words]:
        hashes = shingle_hashes(word_hashes, width)
        starts = np.arange(len(hashes))
        for seed in range(_BLOOM_NUM_HASHES):
            cell_indices, bit_masks = _bloom_position(hashes, seed, len(cells))
            hits = np.flatnonzero(cells[cell_indices] & bit_masks)
            starts, hashes = starts[hits], hashes[hits]
        radius = matching.window_words - width if width == matching.shingle_words else 0
        tables.append(
            _with_context(
                words,
                starts[starts + width <= words.bounds[words.rows(starts) + 1]],
                width,
                radius,
            )
        )
    table = pa.concat_tables(tables, promote_options="default")
    return {name: table[name].combine_chunks() for name in table.column_names}


def _with_context(
    words: Words, places: np.ndarray, width: int, radius: int
) -> pa.Table:
    """Return shingles with up to ``radius`` context words per side and the candidate shingle count on each side."""
    rows = words.rows(places)
    starts = np.maximum(places - radius, words.bounds[rows])
    ends = np.minimum(places + width + radius, words.bounds[rows + 1])
    rank = np.arange(len(places))
    return pa.table(
        {
            "row": rows,
            "n_words": words.counts[rows],
            "position": places - words.bounds[rows],
            "shingle": words.phrases(places, places + width),
            "context": words.phrases(starts, ends),
            "lead": places - starts,
            "before": rank - np.searchsorted(places, starts),
            "after": np.searchsorted(places, ends - width, side="right") - 1 - rank,
        }
    )


def _select_prefix_shingles(
    windows: DataFrame, shingles: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select just enough of each distinct window's rarest shingles that every match must contain one."""
    window_shingles = (
        windows.selectExpr("window", "split(STRING(window), ' ') AS words")
        .selectExpr(
            "*",
            "size(words) AS length",
            f"least(size(words), {matching.shingle_words}) AS width",
        )
        .selectExpr("*", "length - width + 1 AS n")
        .selectExpr(
            "*",
            f"ceil(n * {matching.containment}BD) AS needed",
            "explode(sequence(0, n - 1)) AS offset",
        )
        .selectExpr(
            "*", "BINARY(array_join(slice(words, offset + 1, width), ' ')) AS shingle"
        )
    )
    frequencies = shingles.groupBy("shingle").agg(*named_columns(frequency="count(*)"))
    rarity_expr = "row_number() OVER (PARTITION BY window ORDER BY frequency NULLS FIRST, offset) AS rarity"
    ranked = (
        window_shingles.drop("words")
        .join(frequencies, "shingle", "left")
        .selectExpr("*", rarity_expr)
    )
    return ranked.filter("rarity <= n - needed + 1 AND frequency IS NOT NULL")


def _verified(candidates: DataFrame) -> DataFrame:
    """Return the candidates whose document span meets the window's containment threshold."""
    matches_expr = (
        "filter(sequence(1, n), i -> slice(stretch, i, width) = slice(words, i, width))"
    )
    return (
        candidates.filter("n_words >= length")
        .filter("position - offset BETWEEN 0 AND n_words - length")
        .filter("1 + least(before, offset) + least(after, n - 1 - offset) >= needed")
        .selectExpr(
            "*",
            "split(STRING(window), ' ') AS words",
            "slice(split(STRING(context), ' '), greatest(lead - offset, 0) + 1, length) AS stretch",
        )
        .filter(f"size({matches_expr}) >= needed")
        .selectExpr(
            "doc_key",
            "window",
            "position - offset AS start",
            "position - offset + length AS end",
        )
    )


def _build_item_lists(
    occurrences: DataFrame, windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return the ``item_ids`` and ``frequency`` of each matched window.

    A window shared by many items, such as a common prompt, is split into rows of about ``ITEMS_PER_ROW`` ids.
    """
    counts = occurrences.groupBy("window").agg(*named_columns(frequency="count(*)"))
    matched_windows = store(windows.join(counts, "window"), "occurring-windows")
    bucket_expr = f"pmod(xxhash64(item_id), ceil(n_owners / {ITEMS_PER_ROW})) AS part"
    bucketed = salted_join(
        item_windows, matched_windows, ["window"], "n_owners"
    ).selectExpr("*", bucket_expr)
    item_lists = bucketed.groupBy("window", "frequency", "part").agg(
        *named_columns(item_ids="collect_list(item_id)")
    )
    return store(item_lists.drop("part"), "window-items")


def _aggregate_by_document(occurrences: DataFrame, item_lists: DataFrame) -> DataFrame:
    """Merge each document's occurrences into spans and collect the matching item ids.

    Item lists are joined once per (document, window) pair, however often the window occurs in the document.
    """
    over_clause = "OVER (PARTITION BY doc_key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    with_span_ids = (
        occurrences.select("doc_key", "start", "end")
        .distinct()
        .selectExpr(
            "*", f"start > max(end) {over_clause.format('1 PRECEDING')} AS opens"
        )
        .selectExpr("*", f"count_if(opens) {over_clause.format('CURRENT ROW')} AS span")
    )
    spans = with_span_ids.groupBy("doc_key", "span").agg(
        *named_columns(start="min(start)", end="max(end)")
    )
    hits = spans.groupBy("doc_key").agg(
        *named_columns(
            n_hit="sum(end - start)",
            spans="sort_array(collect_list(struct(start, end)))",
        )
    )
    with_items = salted_join(
        occurrences.select("doc_key", "window").distinct(),
        item_lists,
        ["window"],
        "frequency",
    )
    items_by_doc = with_items.selectExpr(
        "doc_key", "explode(item_ids) AS item_id"
    ).groupBy("doc_key")
    return hits.join(
        items_by_doc.agg(*named_columns(item_ids="sort_array(collect_set(item_id))")),
        "doc_key",
        "left",
    )
