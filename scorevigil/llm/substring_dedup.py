"""Passage-level deduplication using line or paragraph hashes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from scorevigil.functions.sql import named_columns
from scorevigil.llm.corpus import DOC_KEY
from scorevigil.llm.salting import salted_join
from scorevigil.llm.units import (
    Span,
    TextUnits,
    group_consecutive,
    remove_units,
    unit_digests,
)
from scorevigil.llm.windows import window_digests, with_word_spans
from scorevigil.storage import snapshot, store


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 50,
    rank: str = "0",
    window_words: int | None = None,
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence of each normalised unit in the corpus.

    Occurrences are ordered by the SQL expression ``rank`` (ascending, nulls last), then by document, then by
    position, so duplicates within a document also count. A passage is a run of duplicate units. It is removed if it
    has at least ``min_words`` words, which preserves isolated headings or formulas; 0 removes every duplicate.

    Matching whole units misses passages that were pasted into a line or rewrapped. If ``window_words`` is set, each
    sliding window of that many words in the remaining text is also treated as a unit and deduplicated the same way.
    Where a duplicate overlaps its own first occurrence, the words of the first occurrence are kept.

    Returns all input rows and columns. ``text`` holds the remaining text, which may be empty; nulls are preserved.
    ``removed`` lists the removed spans as ``start`` and ``end`` character offsets in the original text, each with the
    ``source_doc_id`` of the first occurrence and the ``unit`` that matched, which may be "window". An existing
    ``removed`` column is overwritten.

    Only digests are grouped, and map-side aggregation reduces a frequent digest to one row per task before the shuffle.
    """
    if window_words is not None and window_words < 1:
        raise ValueError("window_words must be at least 1")
    ranked = docs.selectExpr(
        DOC_KEY,
        f"struct(({rank}) IS NULL AS unranked, ({rank}) AS value) AS rank",
        "text",
    )
    units = snapshot(unit_digests(ranked, unit)).selectExpr(
        "doc_key", "rank", "posexplode(digests) AS (index, digest)"
    )
    repeats = _find_repeat_occurrences(units).selectExpr(
        "doc_key", "source.doc_id", "index", "INT(NULL) AS last_word"
    )
    find_spans = partial(_find_passage_spans, min_words)
    if window_words:
        repeats = store(repeats, "later-units")
        windows = _find_repeat_occurrences(
            window_digests(
                ranked, window_words, _group_by_document(repeats), unit, find_spans
            )
        )
        removal_length = (
            f"least(IF(doc_key = source, index - source_index, NULL), {window_words})"
        )
        removals = windows.selectExpr(
            "*",
            f"{removal_length} AS reach",
            f"index + {window_words - 1} AS last_word",
        )
        # Spans whose ends are less than their length (``reach``) apart overlap, so merge them into one span.
        overlapping = removals.groupBy(
            "doc_key",
            "source.doc_id",
            "reach",
            *named_columns(block="last_word DIV reach"),
        )
        merged_spans = overlapping.agg(
            *named_columns(
                index="min(last_word - reach) + 1", last_word="max(last_word)"
            )
        )
        repeats = repeats.unionByName(merged_spans.drop("reach", "block"))
    return remove_units(docs, _group_by_document(repeats), unit, find_spans)


def _find_repeat_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest, with the first occurrence's document key in ``source``."""
    earliest = "min(struct(rank, doc_key AS source, index AS source_index))"
    grouped = (
        occurrences.groupBy("digest")
        .agg(*named_columns(first=earliest, copies="count(*)"))
        .filter("copies > 1")
    )
    first_occurrences = store(
        grouped.select("digest", "copies", "first.source", "first.source_index"),
        "first-occurrences",
    )
    joined = salted_join(
        occurrences.drop("rank"), first_occurrences, ["digest"], "copies"
    )
    return joined.filter("doc_key <> source OR index <> source_index")


def _group_by_document(repeats: DataFrame) -> DataFrame:
    """Collect repeats per document. Each is the unit at ``index``, or words ``index`` to ``last_word`` if that is set."""
    return repeats.groupBy("doc_key").agg(
        *named_columns(evidence="collect_set(struct(index, last_word, doc_id))")
    )


def _find_passage_spans(
    min_words: int, units: TextUnits, repeats: list[dict]
) -> list[Span]:
    sources = {
        repeat["index"]: repeat["doc_id"]
        for repeat in repeats
        if repeat["last_word"] is None
    }
    units_to_remove = {
        index: sources[index]
        for run in group_consecutive(sorted(sources))
        if sum(len(units.normalised(index).split()) for index in run) >= min_words
        for index in run
    }
    spans = units.spans(units_to_remove) if units_to_remove else []
    word_ranges = [
        tuple(repeat.values()) for repeat in repeats if repeat["last_word"] is not None
    ]
    return with_word_spans(units.text, spans, word_ranges) if word_ranges else spans
