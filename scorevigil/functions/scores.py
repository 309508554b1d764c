"""Expressions for thresholding, binning and transforming model scores."""

from __future__ import annotations

from collections.abc import Sequence

from scorevigil.functions.sql import literal

# Upper edges of the fixed score bands used in risk reports.
RISK_BAND_EDGES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5)


def predict_label(score: str, threshold: float) -> str:
    """Return 1 for a score strictly above the threshold, else 0; null for a null or NaN score."""
    return f"CAST(nanvl({score}, NULL) > {literal(float(threshold))} AS INT)"


def clip_probability(score: str) -> str:
    """Clip a score to [1e-6, 1 - 1e-6] so that log(p) and log(1 - p) are finite."""
    return f"least(greatest({score}, 0.000001D), 0.999999D)"


def log_odds(score: str) -> str:
    """Compute the log odds (logit) of a score, treating it as a probability."""
    return f"ln({clip_probability(score)} / (1 - {clip_probability(score)}))"


def count_edges_below(value: str, edges: Sequence[float]) -> str:
    """Count the ``edges`` strictly below a value, using binary search."""
    edges = sorted(edges)

    def build_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({value} > {literal(float(edges[mid]))}, {build_search(mid + 1, high)}, {build_search(low, mid)})"

    return build_search(0, len(edges))


def log_odds_band(score: str, bands_per_unit: int) -> str:
    """Map a score to a monotonically non-decreasing band index.

    Bands have equal width in log odds between 0 and 1 and in log magnitude outside that range, so they are narrow
    where classifier scores concentrate, and the band count is bounded for any finite scores.
    """

    def signed_log(distance: str) -> str:
        return f"signum({distance}) * log1p(least(abs({distance}), 1E290D) * 1E15D)"

    return f"floor(({signed_log(score)} + {signed_log(f'{score} - 1')}) * {bands_per_unit})"
