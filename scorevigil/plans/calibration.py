"""Reports that measure how well scores are calibrated as fraud probabilities, and fit recalibration models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, WEIGHTED_BY_COPIES, Settings
from scorevigil.functions.scores import (
    RISK_BAND_EDGES,
    clip_probability,
    count_edges_below,
)
from scorevigil.operators.calibration import fit_isotonic, fit_logistic
from scorevigil.operators.metrics import evaluate
from scorevigil.operators.periods import with_time_bucket
from scorevigil.plans.scoring import COPIES, LABEL, scored_loans
from scorevigil.sources.tables import Source

_LOAN_COLUMN_NAMES = {"row_count": "loan_count", "fraud_rows": "fraud_loans"}


def calibration_table(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    edges: Sequence[float] = RISK_BAND_EDGES,
) -> DataFrame:
    """Compute the mean score, observed fraud rate, Brier score and log loss per month and score band."""
    loans_df = with_time_bucket(
        scored_loans(spark, source, settings, LABEL, COPIES), "created_month", "month"
    )
    banded_df = loans_df.selectExpr(
        "*", f"{count_edges_below('score_5', edges)} AS score_band"
    )
    loss_exprs = {
        "brier": f"{COPIES} * pow(score_5 - {LABEL}, 2)",
        "log_loss": f"{COPIES} * -ln(IF({LABEL} = 1, {clip_probability('score_5')}, 1 - {clip_probability('score_5')}))",
    }
    metrics = ["row_count", "avg_score", "fraud_rate", *loss_exprs]
    return evaluate(
        banded_df,
        ["created_month", "score_band"],
        metrics,
        WEIGHTED_BY_COPIES,
        loss_exprs,
    ).selectExpr(
        "* EXCEPT (brier, log_loss)",
        *(f"{loss} / row_count AS {loss}" for loss in loss_exprs),
    )


def logistic_recalibration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a logistic recalibration per product. Intercept 0 and slope 1 mean the score needs no correction."""
    loans_df = scored_loans(spark, source, settings, LABEL)
    return fit_logistic(
        loans_df, ["product_type"], "score_5", LABEL
    ).withColumnsRenamed(_LOAN_COLUMN_NAMES)


def isotonic_recalibration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a non-decreasing step function from score to observed fraud rate, and return it as a lookup table."""
    steps_df = fit_isotonic(
        scored_loans(spark, source, settings, LABEL), "score_5", LABEL
    )
    return steps_df.selectExpr(
        "*", "fraud_rows / row_count AS calibrated_rate"
    ).withColumnsRenamed(_LOAN_COLUMN_NAMES)
