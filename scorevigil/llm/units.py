"""Split text into lines or paragraphs (units), hash them, and remove selected units from documents."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Mapping
from functools import partial
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_type

from scorevigil.llm.corpus import with_pushdown_barrier, map_texts, wrap_with_doc_key
from scorevigil.llm.salting import split_by_bloom_filter
from scorevigil.storage import store

_LINE_PATTERN = r"^[^\S\n]*\S.*"
UNIT_PATTERNS = {
    "line": re.compile(_LINE_PATTERN, re.M),
    "paragraph": re.compile(rf"{_LINE_PATTERN}(?:\n{_LINE_PATTERN})*", re.M),
}

_SPAN_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("source_doc_id", pa.int64()),
        ("unit", pa.string()),
    ]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.binary()), ("removed", pa.list_(_SPAN_TYPE))]
)

# (start, end, source_doc_id, unit): a half-open character range, the id of the document with the earlier occurrence,
# and the unit type whose digests matched.
Span = tuple[int, int, int | None, str]


class TextUnits:
    """A text split into lines or blank-line-separated paragraphs. Blank lines are not units."""

    def __init__(self, content: bytes, unit: str):
        self.text = content.decode(errors="surrogateescape")
        self.unit = unit
        self.bounds = [
            match.span() for match in UNIT_PATTERNS[unit].finditer(self.text)
        ]

    def normalised(self, index: int) -> str:
        """Return the unit at ``index``, NFKC-normalised and case-folded, with whitespace collapsed."""
        start, end = self.bounds[index]
        return " ".join(
            unicodedata.normalize("NFKC", self.text[start:end]).casefold().split()
        )

    def digests(self) -> list[bytes]:
        """Return the digest of each normalised unit."""
        return [
            compute_digest(self.normalised(index)) for index in range(len(self.bounds))
        ]

    def spans(self, source_ids: Mapping[int, int | None]) -> list[Span]:
        """Return the character spans to remove, given a mapping from duplicate unit index to source document id.

        A span includes the unit's trailing line breaks, or its leading ones for units removed from the end of the text.
        """
        num_units = len(self.bounds)
        tail_start = max(
            (index + 1 for index in range(num_units) if index not in source_ids),
            default=0,
        )
        offsets = [start for start, _ in self.bounds[:tail_start]] + [
            end for _, end in self.bounds[max(tail_start - 1, 0) :]
        ]
        if not tail_start:
            offsets = [0, *offsets[:-1], len(self.text)]
        return [
            (offsets[indices[0]], offsets[indices[-1] + 1], source_id, self.unit)
            for run in group_consecutive(sorted(source_ids))
            for source_id, indices in (
                (source_id, list(group))
                for source_id, group in groupby(run, source_ids.get)
            )
        ]

    def without(self, spans: list[Span]) -> bytes:
        """Return the text with ``spans`` removed. The spans must be sorted and non-overlapping."""
        retained_ranges = zip(
            [0, *(end for _, end, *_ in spans)],
            [*(start for start, *_ in spans), len(self.text)],
        )
        return "".join(self.text[start:end] for start, end in retained_ranges).encode(
            errors="surrogateescape"
        )


SpanSelector = Callable[[TextUnits, list[dict]], list[Span]]


def compute_digest(text: str) -> bytes:
    """Return the 128-bit XXH3 hash of ``text``."""
    return xxhash.xxh3_128_digest(text.encode(errors="surrogateescape"))


def group_consecutive(indices: list[int]) -> list[list[int]]:
    """Group ascending indices into runs of consecutive values."""
    return [
        [index for _, index in run]
        for _, run in groupby(enumerate(indices), lambda pair: pair[1] - pair[0])
    ]


def unit_digests(df: DataFrame, unit: str) -> DataFrame:
    """Replace the ``text`` column with a ``digests`` array containing one digest per unit."""
    if unit not in UNIT_PATTERNS:
        raise ValueError(
            f"unknown unit {unit!r}; choose from {', '.join(UNIT_PATTERNS)}"
        )
    return map_texts(df, partial(_hash_units, unit), "digests array<binary>")


def _hash_units(unit: str, texts: list[bytes]) -> dict:
    return {"digests": [TextUnits(text, unit).digests() for text in texts]}


def remove_units(
    docs_df: DataFrame, evidence_df: DataFrame, unit: str, select_spans: SpanSelector
) -> DataFrame:
    """Remove units from the documents whose ``doc_key`` has an ``evidence`` list in ``evidence_df``.

    ``select_spans`` takes a document's units and evidence, and returns the spans to remove. All columns are preserved,
    ``text`` holds the remaining text, and ``removed`` lists the removed spans. A Bloom filter limits the shuffle to
    documents that may have evidence.
    """

    def remove_spans(texts: pa.Array, evidence_lists: pa.Array) -> pa.Array:
        results = []
        for text, evidence in zip(texts, evidence_lists):
            spans = (
                select_spans(units := TextUnits(text.as_py(), unit), evidence.as_py())
                if evidence.is_valid
                else None
            )
            results.append((units.without(spans), spans) if spans else (None, []))
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    removal_col = arrow_udf(remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        expr("BINARY(original.text)"), "evidence"
    )
    evidence_df = store(evidence_df.select("doc_key", "evidence"), "repeated-units")
    candidates_df, unmatched_df = split_by_bloom_filter(
        wrap_with_doc_key(docs_df), evidence_df, "doc_key"
    )
    joined_df = candidates_df.join(evidence_df, "doc_key", "left")
    result_df = joined_df.select(
        "original", with_pushdown_barrier(removal_col).alias("cut")
    )
    result_df = result_df.union(
        unmatched_df.select(
            "original",
            expr("struct(NULL, array())").cast(from_arrow_type(_REMOVAL_RESULT_TYPE)),
        )
    )
    remaining_text = expr("coalesce(STRING(cut.text), original.text)")
    updated_struct = (
        col("original")
        .withField("text", remaining_text)
        .withField("removed", col("cut.removed"))
    )
    return result_df.select(updated_struct.alias("changed")).select("changed.*")
