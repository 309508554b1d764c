"""Approximate ranking metrics from binned score counts, with guaranteed error bounds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from scorevigil.config import PER_LOAN, Roles
from scorevigil.functions.scores import log_odds_band
from scorevigil.functions.sql import literal, named_columns, quoted
from scorevigil.operators.joins import null_safe_join
from scorevigil.operators.metrics import CLASS_COUNT_EXPRS, evaluate, with_role_columns
from scorevigil.storage import snapshot

_BANDS_PER_LOG_ODDS = 64
_METRICS = ["row_count", "fraud_rows", "auc_roc", "auc_pr"]


def binned_aucs(
    df: DataFrame,
    keys: Sequence[str],
    roles: Roles = PER_LOAN,
    roc_tolerance: float = 0.005,
    pr_tolerance: float = 0.02,
) -> DataFrame:
    """Compute exact ``row_count`` and ``fraud_rows`` per group, plus ``auc_roc`` and ``auc_pr`` within the tolerances.

    Only counts per score band are shuffled, and the number of bands does not grow with the input. The counts
    also bound the estimation error, regardless of the ordering within each band. Groups whose error bound
    exceeds a tolerance fall back to exact evaluation. The required columns are materialised first, so the
    upstream plan runs only once in either case. At least one grouping key is required.
    """
    group_cols = [quoted(key) for key in keys]
    required_cols = dict.fromkeys(
        filter(None, [*keys, roles.label, roles.prediction, roles.score, roles.weight])
    )
    df = snapshot(df.select(*map(quoted, required_cols)))
    roles = replace(roles, amount=None)
    estimates_df = snapshot(
        _count_by_band(df, group_cols, roles)
        .groupBy(*group_cols)
        .agg(*_estimates_and_errors())
    )
    exceeds_tolerance = f"(roc_error > {literal(roc_tolerance)} OR pr_error > {literal(pr_tolerance)}) IS TRUE"
    within_tolerance_df = estimates_df.filter(f"NOT {exceeds_tolerance}").select(
        *group_cols, *_METRICS
    )
    fallback_df = estimates_df.filter(exceeds_tolerance)
    if fallback_df.isEmpty():
        return within_tolerance_df
    return within_tolerance_df.union(
        evaluate(
            null_safe_join(df, fallback_df, keys, "left_semi"), keys, _METRICS, roles
        )
    )


def _count_by_band(df: DataFrame, group_cols: Sequence[str], roles: Roles) -> DataFrame:
    """Compute per-band and cumulative class counts in descending score order.

    ``blurred`` flags bands that contain more than one distinct score.
    """
    agg_exprs = named_columns(
        fraud=f"sum({CLASS_COUNT_EXPRS['fraud_rows']})",
        clean=f"sum({CLASS_COUNT_EXPRS['clean_rows']})",
        blurred="min(_score) < max(_score)",
    )
    bands_df = (
        with_role_columns(df, roles)
        .groupBy(
            *group_cols,
            *named_columns(_band=log_odds_band("_score", _BANDS_PER_LOG_ODDS)),
        )
        .agg(*agg_exprs)
    )
    window_clause = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _band DESC)"
    return bands_df.select(
        "*",
        *named_columns(
            fraud_through=f"sum(fraud) {window_clause}",
            clean_through=f"sum(clean) {window_clause}",
        ),
    )


def _estimates_and_errors() -> list[Column]:
    """Build aggregates over bands that estimate each AUC as the midpoint of its bounds, with half the gap as error."""
    # Precision at a fraud row is highest if it is the band's last fraud row and ranks above all the band's clean rows,
    # and lowest if it is the band's first fraud row and ranks below them all.
    max_precision = "try_divide(fraud_through, fraud_through + clean_through - IF(blurred, clean, 0))"
    min_true_positives = "IF(blurred, fraud_through - fraud + 1, fraud_through)"
    min_precision = (
        f"try_divide({min_true_positives}, {min_true_positives} + clean_through)"
    )
    pair_count = "DOUBLE(sum(fraud)) * sum(clean)"
    return named_columns(
        row_count="sum(fraud + clean)",
        fraud_rows="sum(fraud)",
        auc_roc=f"try_divide(sum(clean * (fraud_through - fraud / 2)), {pair_count})",
        roc_error=f"try_divide(sum(IF(blurred, DOUBLE(fraud) * clean / 2, 0)), {pair_count})",
        auc_pr=f"try_divide(sum(fraud * ({max_precision} + {min_precision}) / 2), sum(fraud))",
        pr_error=f"try_divide(sum(fraud * ({max_precision} - {min_precision}) / 2), sum(fraud))",
    )
