"""Line deduplication by pairwise alignment.

Documents are aligned on runs. A run is the shortest sequence of one or more consecutive lines that meets the minimum
block length, so every common block consists of common runs, and every common run is itself a block.

Each run hash pairs a document only with the earliest document containing that run, so the number of pairs is linear
rather than quadratic in the run's frequency. A document is aligned first with the source of its rarest shared run, since
that is the most likely original. The source of a frequent run is used only if no rarer run's source has already covered
it, so no frequency cutoff is needed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame

from scorevigil.functions.sql import named_columns
from scorevigil.llm.corpus import DOC_KEY, map_texts
from scorevigil.llm.patience import find_common_blocks
from scorevigil.llm.salting import salted_join
from scorevigil.llm.units import Span, TextUnits, compute_digest, remove_units
from scorevigil.storage import snapshot, store

# However long a source is, only its sections with shared runs are joined. Section size does not affect the output text.
SECTION_RUNS = 16


def remove_aligned_blocks(docs: DataFrame, min_block_chars: int = 10) -> DataFrame:
    """Remove from each document the blocks of consecutive lines that also appear in an earlier document.

    Lines are normalised before comparison, and blank lines are skipped. A block is removed if it has at least
    ``min_block_chars`` characters or spans both documents entirely, so a lone brace or "Yes." is kept unless it is part
    of a duplicated block. Patience diff is rerun on the remaining lines to find moved or repeated blocks. Lines
    duplicated only within a single document are kept.

    Returns every row with all its columns. ``text`` holds the remaining text (empty for a full duplicate; null stays
    null). ``removed`` lists the deleted spans as ``start`` and ``end`` character offsets into the original text, each
    with the ``source_doc_id`` it was aligned with. An existing ``removed`` column is overwritten.
    """
    hash_fn = partial(_run_digests, min_block_chars)
    runs = map_texts(docs.selectExpr(DOC_KEY, "text"), hash_fn, "digests array<binary>")
    runs = snapshot(runs.filter("size(digests) > 0"))
    occurrences = runs.selectExpr("doc_key", "posexplode(digests) AS (index, digest)")
    first_expr = (
        f"min(struct(doc_key AS source, INT(index DIV {SECTION_RUNS}) AS section))"
    )
    run_stats = occurrences.groupBy("digest").agg(
        *named_columns(first=first_expr, frequency="count(*)", last="max(doc_key)")
    )
    shared_runs = store(
        run_stats.filter("last <> first.source").select(
            "digest", "frequency", "first.*"
        ),
        "shared-lines",
    )
    pairs = salted_join(occurrences, shared_runs, ["digest"], "frequency").filter(
        "doc_key <> source"
    )
    candidates = pairs.groupBy("doc_key", "source", "section").agg(
        *named_columns(frequency="min(frequency)")
    )
    evidence_expr = (
        "sort_array(collect_list(struct(frequency, source, section, digests)))"
    )
    with_digests = salted_join(
        candidates,
        _find_shared_sections(runs, shared_runs),
        ["source", "section"],
        "demand",
    )
    evidence = with_digests.groupBy("doc_key").agg(
        *named_columns(evidence=evidence_expr)
    )
    return remove_units(
        docs, evidence, "line", partial(_find_aligned_spans, min_block_chars)
    )


def _find_shared_sections(runs: DataFrame, shared_runs: DataFrame) -> DataFrame:
    """Return the hashes of each section where shared runs first occur, with their maximum frequency as ``demand``."""
    section_ids_expr = f"sequence(0, INT((size(digests) - 1) DIV {SECTION_RUNS}))"
    slices_expr = f"transform({section_ids_expr}, section -> slice(digests, section * {SECTION_RUNS} + 1, {SECTION_RUNS}))"
    sections = runs.selectExpr(
        "doc_key AS source", f"posexplode({slices_expr}) AS (section, digests)"
    )
    max_frequencies = shared_runs.groupBy("source", "section").agg(
        *named_columns(demand="max(frequency)")
    )
    shared_sections = sections.dropDuplicates(["source", "section"]).join(
        max_frequencies, ["source", "section"]
    )
    return store(shared_sections, "shared-sections")


def _hash_line_runs(
    units: TextUnits, min_block_chars: int
) -> tuple[list[tuple[int, int]], list[bytes]]:
    """Return the ranges and hashes of the shortest blocks starting or ending at each line. A shorter text is one run."""
    lines = [units.normalised(index) for index in range(len(units.bounds))]
    offsets = [0, *accumulate(map(len, lines))]
    min_chars = max(min_block_chars, 1)
    ranges = {
        (index, bisect_left(offsets, offsets[index] + min_chars))
        for index in range(len(lines))
    }
    ranges |= {
        (bisect_right(offsets, offsets[index + 1] - min_chars) - 1, index + 1)
        for index in range(len(lines))
    }
    ranges = sorted(
        (start, end) for start, end in ranges if start >= 0 and end <= len(lines)
    )
    if lines and not ranges:
        ranges = [(0, len(lines))]
    return ranges, [
        compute_digest("\n".join(lines[start:end])) for start, end in ranges
    ]


def _run_digests(min_block_chars: int, texts: list[bytes]) -> dict:
    return {
        "digests": [
            _hash_line_runs(TextUnits(text, "line"), min_block_chars)[1]
            for text in texts
        ]
    }


def _find_aligned_spans(
    min_block_chars: int, units: TextUnits, partners: list[dict]
) -> list[Span]:
    (ranges, digests), unmatched = _hash_line_runs(units, min_block_chars), defaultdict(
        list
    )
    for index, digest in enumerate(digests):
        unmatched[digest].append(index)

    matched, source_by_line = set(), {}
    for candidate in partners:
        while True:
            blocks = find_common_blocks(candidate["digests"], digests, unmatched)
            new_matches = {
                block.later + offset
                for block in blocks
                for offset in range(block.length)
            } - matched
            if not new_matches:
                break
            matched |= new_matches
            for index in new_matches:
                positions = unmatched[digests[index]]
                del positions[bisect_left(positions, index)]
                for line in range(*ranges[index]):
                    source_by_line.setdefault(line, candidate["source"]["doc_id"])
    return units.spans(source_by_line)
