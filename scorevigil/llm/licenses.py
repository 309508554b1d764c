"""License detection using a positional inverted index of rare words.

Each template's words with the highest inverse document frequency (IDF) are indexed with their positions. When a
text contains an indexed word, its posting gives a candidate start offset for the template. The remaining words
are then matched at their relative positions, and the key phrases are verified. Texts are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scorevigil.llm.corpus import map_texts
from scorevigil.llm.license_templates import TEMPLATES, LicenseTemplate
from scorevigil.llm.words import Words

_NOTICES_TYPE = "array<struct<start: bigint, end: bigint, label: string, base: boolean, score: double>>"
_OOV_WORD_ID = -1
_CANDIDATE_BATCH_SIZE = 4096


def license_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all rows. Collects one count per word to the driver."""
    vocabulary = _build_vocabulary(templates)
    counts = map_texts(
        docs.select("text"),
        partial(_count_document_frequencies, vocabulary),
        "word int, texts bigint",
    )
    doc_freqs = defaultdict(int, counts.groupBy("word").sum("texts").collect())
    n_docs = doc_freqs[len(vocabulary)]
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs[word_id]))
        for word_id, word in enumerate(vocabulary)
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 2,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Scan each row's full text and return its ``doc_id``, ``n_words`` and license ``notices``, ordered by position.

    Each notice has its template's ``label`` and ``base``, and spans from the ``start`` of its first key phrase to
    the exclusive ``end`` of its last, as zero-based word offsets. Its ``score``, at least ``min_score``, is the
    IDF-weighted fraction of template words found within ``slack`` words of their expected position. Notices may overlap.

    Null and empty texts have no words and no notices. Ids are passed through unchanged, so they may be null or
    duplicated. Pass a precomputed ``idf`` to read the texts once instead of twice.
    """
    if not 0 < min_score <= 1 or slack < 0:
        raise ValueError(
            "min_score must be above 0 and at most 1, and slack must not be negative"
        )
    index = TemplateIndex(
        templates, idf or license_word_idf(docs, templates), min_score, slack
    )
    return map_texts(
        docs.select("doc_id", "text"),
        index.scan,
        f"n_words bigint, notices {_NOTICES_TYPE}",
    )


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as word ids, with each word's IDF weight and the word ranges of its key phrases."""

    template: LicenseTemplate
    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[tuple[int, int]]

    def rare_positions(self, min_score: float) -> np.ndarray:
        """Return the positions of the fewest highest-IDF words without which a match cannot reach ``min_score``."""
        order = np.argsort(-self.weights, kind="stable")
        remaining_weight = np.cumsum(self.weights[order][::-1])[::-1]
        return order[remaining_weight >= min_score * remaining_weight[0]]


class TemplateIndex:
    """An inverted index of the templates' rare words. Its size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[str, float],
        min_score: float,
        slack: int,
    ):
        self.vocabulary = _build_vocabulary(templates)
        self.min_score = min_score
        self.slack = slack
        weights = np.array([idf[word] for word in self.vocabulary])
        self.wordings: list[_EncodedTemplate] = []
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, template in enumerate(templates):
            segments = Words.of(re.split(rb"[\[\]]", template.wording.encode()))
            key_phrases = list(pairwise(segments.bounds.tolist()))[1::2]
            if not key_phrases or any(start == end for start, end in key_phrases):
                raise ValueError(
                    f"the template for {template.label} needs key phrases in square brackets"
                )
            word_ids = _to_word_ids(segments, self.vocabulary)
            self.wordings.append(
                _EncodedTemplate(template, word_ids, weights[word_ids], key_phrases)
            )
            for position in self.wordings[-1].rare_positions(min_score).tolist():
                self.postings[int(word_ids[position])].append((template_id, position))

    def scan(self, texts: list[bytes]) -> dict:
        """Return each text's word count and notices, keeping the best match per start offset, label and base flag."""
        words = Words.of(texts)
        word_ids = _to_word_ids(words, self.vocabulary)
        best_matches: dict[tuple, tuple] = {}
        for encoded, rows, offsets in self._candidates(words, word_ids):
            for row, start, end, score in self._verified(
                encoded, words, word_ids, rows, offsets
            ):
                key = (row, start, encoded.template.label, encoded.template.base)
                best_matches[key] = max(best_matches.get(key, ()), (score, end))
        notices = [[] for _ in texts]
        for (row, start, label, base), (score, end) in sorted(best_matches.items()):
            notices[row].append((start, end, label, base, score))
        return {"n_words": words.counts, "notices": notices}

    def _candidates(
        self, words: Words, word_ids: np.ndarray
    ) -> list[tuple[_EncodedTemplate, np.ndarray, np.ndarray]]:
        """Look up rare words in the index and return batches of candidate rows and start offsets per template."""
        positions = np.flatnonzero(np.isin(word_ids, list(self.postings)))
        rare_word_ids = word_ids[positions]
        candidates = defaultdict(list)
        for word_id in np.unique(rare_word_ids).tolist():
            hit_positions = positions[rare_word_ids == word_id]
            for template_id, position in self.postings[word_id]:
                candidates[template_id].append(
                    np.stack([words.rows(hit_positions), hit_positions - position])
                )
        batches = []
        for template_id, arrays in candidates.items():
            distinct = np.unique(np.hstack(arrays), axis=1)
            for start in range(0, distinct.shape[1], _CANDIDATE_BATCH_SIZE):
                batches.append(
                    (
                        self.wordings[template_id],
                        *distinct[:, start : start + _CANDIDATE_BATCH_SIZE],
                    )
                )
        return batches

    def _verified(
        self,
        encoded: _EncodedTemplate,
        words: Words,
        word_ids: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray,
    ) -> list[tuple[int, int, int, float]]:
        """Return (row, start, end, score) for each candidate that meets ``min_score`` and contains every key phrase."""
        length = len(encoded.words)
        shifts = np.array(sorted(range(-self.slack, self.slack + 1), key=abs))
        positions = offsets[:, None] + np.arange(-self.slack, length + self.slack)
        in_bounds = (positions >= words.bounds[rows, None]) & (
            positions < words.bounds[rows + 1, None]
        )
        context = np.where(
            in_bounds, word_ids.take(positions, mode="clip"), _OOV_WORD_ID
        )
        word_matches = np.stack(
            [context[:, i : i + length] == encoded.words for i in self.slack + shifts]
        )
        scores = 1 - ~word_matches.any(axis=0) @ encoded.weights / encoded.weights.sum()
        phrase_matches = np.stack(
            [
                word_matches[:, :, start:end].all(axis=2)
                for start, end in encoded.key_phrases
            ]
        )
        is_match = (scores >= self.min_score) & phrase_matches.any(axis=1).all(axis=0)
        aligned_offsets = (
            offsets - words.bounds[rows] + shifts[phrase_matches.argmax(axis=1)]
        )
        starts = aligned_offsets[0] + encoded.key_phrases[0][0]
        ends = aligned_offsets[-1] + encoded.key_phrases[-1][1]
        return list(
            zip(*(values[is_match].tolist() for values in (rows, starts, ends, scores)))
        )


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    words = Words.of([template.wording.encode() for template in templates])
    return sorted({word.decode() for word in words.values.to_pylist()})


def _to_word_ids(words: Words, vocabulary: list[str]) -> np.ndarray:
    vocabulary_array = pa.array(vocabulary, pa.large_binary())
    return (
        pc.index_in(words.values, vocabulary_array).fill_null(_OOV_WORD_ID).to_numpy()
    )


def _count_document_frequencies(vocabulary: list[str], texts: list[bytes]) -> dict:
    """Return the document frequency of each vocabulary word, followed by the total number of texts."""
    words = Words.of(texts)
    doc_term_matrix = np.zeros((len(texts), len(vocabulary) + 1), bool)
    doc_term_matrix[words.rows(), _to_word_ids(words, vocabulary)] = True
    doc_term_matrix[:, -1] = True
    return {
        "word": np.arange(len(vocabulary) + 1),
        "texts": doc_term_matrix.sum(axis=0),
    }
