"""Compare the monitored model (version 5) with its predecessor (version 4) on loans both scored in the same decision."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, WEIGHTED_BY_COPIES, Settings
from scorevigil.functions.scores import predict_label
from scorevigil.operators.delong import compare_aucs
from scorevigil.operators.metrics import evaluate
from scorevigil.operators.periods import with_time_bucket
from scorevigil.plans.reports import METRICS_WITH_COUNT
from scorevigil.plans.scoring import COPIES, LABEL, PREVIOUS_SCORE, scored_loans
from scorevigil.sources.tables import Source


def model_version_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly metrics per model version, including the true and false positives unique to that version."""
    loans_df = scored_loans(
        spark, source, settings, LABEL, COPIES, PREVIOUS_SCORE
    ).filter("score_4 IS NOT NULL")
    v4_prediction = predict_label("score_4", settings.threshold)
    stacked_df = with_time_bucket(loans_df, "created_month", "month").selectExpr(
        "*",
        f"stack(2, 4, score_4, {v4_prediction}, prediction, 5, score_5, prediction, {v4_prediction})"
        " AS (model_version, score, flag, other_flag)",
    )
    sum_exprs = {
        "sole_catches": f"IF(flag > other_flag AND {LABEL} = 1, {COPIES}, 0)",
        "sole_false_alarms": f"IF(flag > other_flag AND {LABEL} = 0, {COPIES}, 0)",
    }
    roles = replace(WEIGHTED_BY_COPIES, score="score", prediction="flag")
    return evaluate(
        stacked_df,
        ["created_month", "model_version"],
        [*METRICS_WITH_COUNT, *sum_exprs],
        roles,
        sum_exprs,
    )


def auc_difference_test(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run DeLong's test per product; a ``z_score`` above 1.96 means version 5 ranks fraud better than version 4."""
    loans_df = scored_loans(spark, source, settings, LABEL, PREVIOUS_SCORE).filter(
        "score_4 IS NOT NULL"
    )
    result_df = compare_aucs(loans_df, ["product_type"], LABEL, "score_4", "score_5")
    return result_df.toDF(
        "product_type",
        "fraud_loans",
        "clean_loans",
        "auc_4",
        "auc_5",
        "standard_error",
        "z_score",
    )
