"""A pure-Python evaluator for prediction-label correlation, score-amount correlation and flagged-state entropy.

It can run on a cluster or locally on a list of rows: ``finish(summarise(rows))``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple


class Moments(NamedTuple):
    """Means and centred sums of squares and cross-products of (x, y) pairs. The sums stay 0 for constant input."""

    count: int = 0
    mean_x: float = 0.0
    mean_y: float = 0.0
    xx: float = 0.0
    yy: float = 0.0
    xy: float = 0.0

    def joined(self, other: Moments) -> Moments:
        """Merge the moments of two sets of pairs (Chan, Golub and LeVeque, 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        fraction = other.count / (self.count + other.count)
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        weight = self.count * fraction
        return Moments(
            self.count + other.count,
            self.mean_x + dx * fraction,
            self.mean_y + dy * fraction,
            self.xx + other.xx + dx * dx * weight,
            self.yy + other.yy + dy * dy * weight,
            self.xy + other.xy + dx * dy * weight,
        )

    def correlation(self) -> float | None:
        """Return the Pearson correlation, or None if either variable has zero variance."""
        return (
            self.xy / math.sqrt(self.xx) / math.sqrt(self.yy)
            if self.xx and self.yy
            else None
        )


def summarise(rows: Sequence[Mapping]) -> tuple[Counter, tuple, Counter]:
    """Return the confusion matrix counts, the moments of score and amount, and the flagged row counts by state."""
    row_moments = (
        Moments(1, row["score_5"], float(row["loan_amount"]))
        for row in rows
        if row["loan_amount"] is not None
    )
    return (
        Counter((row["suspected_fraud"], row["prediction"]) for row in rows),
        tuple(reduce(Moments.joined, row_moments, Moments())),
        Counter(row["state"] for row in rows if row["prediction"] == 1),
    )


def combine(first: tuple, second: tuple) -> tuple[Counter, tuple, Counter]:
    """Merge two partial summaries."""
    return (
        first[0] + second[0],
        tuple(Moments(*first[1]).joined(Moments(*second[1]))),
        first[2] + second[2],
    )


def finish(summary: tuple) -> dict[str, float | None]:
    """Return the row count, the Matthews and score-amount correlations, and the flagged-state entropy in nats."""
    confusion_counts, score_amount_moments, state_counts = summary
    outcome_moments = reduce(
        Moments.joined,
        (Moments(count, *outcome) for outcome, count in confusion_counts.items()),
        Moments(),
    )
    num_flagged = state_counts.total()
    return {
        "row_count": confusion_counts.total(),
        "matthews": outcome_moments.correlation() or 0.0,
        "score_amount_correlation": Moments(*score_amount_moments).correlation(),
        "flagged_state_entropy": (
            sum(n * math.log(num_flagged / n) for n in state_counts.values())
            / num_flagged
            if num_flagged
            else None
        ),
    }
