"""Brute-force reference implementations in pure Python, used to verify the Spark code."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction
from statistics import mean

from tests.lending import NEW_KEY, OLD_KEY


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def auc_roc(samples: list[tuple[int, float]]) -> float | None:
    """Return the fraction of (fraud, non-fraud) pairs in which fraud scores higher, counting ties as half."""
    positives, negatives = (
        [score for label, score in samples if label == target] for target in (1, 0)
    )
    twice_u_statistic = sum(
        (pos > neg) + (pos >= neg) for pos in positives for neg in negatives
    )
    return (
        twice_u_statistic / (2 * len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def auc_pr(samples: list[tuple[int, float]]) -> float | None:
    """Return average precision, using each fraud sample's score as an inclusive threshold."""
    flagged = [
        [label for label, score in samples if score >= cutoff]
        for is_fraud, cutoff in samples
        if is_fraud
    ]
    return (
        float(mean(Fraction(sum(labels), len(labels)) for labels in flagged))
        if flagged
        else None
    )


def document_scores(text: str | None) -> dict[str, float] | None:
    """Return a document's finite or NaN scores by key, or None if it is not a valid JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def keep_first_per_key(pairs: list[tuple]) -> dict:
        return dict(reversed(pairs))

    try:
        members = json.loads(
            text or "",
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
            object_pairs_hook=keep_first_per_key,
        )
    except ValueError:
        return None
    if not isinstance(members, dict):
        return None
    raw_scores = {
        key: member.get("score")
        for key, member in members.items()
        if isinstance(member, dict)
    }
    number_re = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN", re.ASCII)
    scores = {
        key: float(raw)
        for key, raw in raw_scores.items()
        if isinstance(raw, str) and number_re.fullmatch(raw)
    }
    return {key: score for key, score in scores.items() if not math.isinf(score)}


def model_score(text: str | None) -> float | None:
    """Return the monitored model's score from a document, or None if it is missing or invalid."""
    scores = document_scores(text) or {}
    score = scores.get(OLD_KEY, scores.get(NEW_KEY))
    return None if score is None or math.isnan(score) else score
