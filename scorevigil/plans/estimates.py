"""Cheaper approximations of exact metrics, and confidence intervals to distinguish real change from noise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorevigil.config import DEFAULTS, WEIGHTED_BY_COPIES, Settings
from scorevigil.functions.sql import named_columns
from scorevigil.operators.binned import binned_aucs
from scorevigil.operators.bootstrap import bootstrap
from scorevigil.operators.periods import with_time_bucket
from scorevigil.plans.decisions import decision_scores
from scorevigil.plans.scoring import COPIES, LABEL, scored_loans
from scorevigil.sources.tables import Source
from scorevigil.storage import snapshot

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 5000

# 2 ** 14 registers per sketch give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def approx_auc(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate ROC AUC (within 0.005) and average precision (within 0.02) per quarter and overall (``all``)."""
    quarter_expr = "concat(year(created_date), '-Q', quarter(created_date))"
    loans_df = scored_loans(spark, source, settings, LABEL, COPIES)
    periods_df = loans_df.selectExpr(
        "*", f"explode(array({quarter_expr}, 'all')) AS period_name"
    )
    return binned_aucs(periods_df, ["period_name"], WEIGHTED_BY_COPIES)


def approx_score_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate weekly score percentiles for every model in the score documents. Count, min and max are exact."""
    scores_df = decision_scores(spark, source).filter("created_at IS NOT NULL")
    weekly_df = (
        with_time_bucket(scores_df, "decision_week", "week", "created_at")
        .groupBy("model_key", "decision_week")
        .agg(
            *named_columns(
                score_count="count(*)",
                min_score="min(score)",
                max_score="max(score)",
                quantiles=f"percentile_approx(score, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
            )
        )
    )
    return weekly_df.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def approx_distinct_customers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct counts of scored, flagged and false-positive customers, per ``month`` and ``to_date``.

    Each month is aggregated into fixed-size HyperLogLog sketches, which are merged for the cumulative counts.
    """
    customer_id_exprs = {
        "scored_customers": "customer_id",
        "flagged_customers": "IF(prediction = 1, customer_id, NULL)",
        "wrongly_flagged_customers": f"IF(prediction = 1 AND {LABEL} = 0, customer_id, NULL)",
    }
    sketch_exprs = {
        name: f"hll_sketch_agg({id_expr}, {SKETCH_BITS})"
        for name, id_expr in customer_id_exprs.items()
    }
    loans_df = with_time_bucket(
        scored_loans(spark, source, settings, LABEL), "month", "month"
    )
    monthly_df = snapshot(
        loans_df.groupBy("month").agg(*named_columns(loans="count(*)", **sketch_exprs))
    )
    all_months = (
        monthly_df.selectExpr("collect_list(month)").scalar().alias("all_months")
    )
    span_sketches_df = (
        monthly_df.select("*", all_months)
        .selectExpr(
            "*", "explode(filter(all_months, other -> other >= month)) AS created_month"
        )
        .selectExpr(
            "*",
            "explode(IF(created_month = month, array('month', 'to_date'), array('to_date'))) AS span",
        )
    )
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in customer_id_exprs
    }
    return span_sketches_df.groupBy("created_month", "span").agg(
        *named_columns(loan_count="sum(loans)", **estimate_exprs)
    )


def bootstrap_intervals(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    resamples: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Compute quarterly recall and ROC AUC with 95% bootstrap confidence intervals, deterministic for a given seed."""
    loans_df = with_time_bucket(
        scored_loans(spark, source, settings, LABEL), "created_quarter", "quarter"
    )
    return bootstrap(loans_df, ["created_quarter"], resamples=resamples, seed=seed)
